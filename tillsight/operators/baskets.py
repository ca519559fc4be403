"""Products: which are bought together, and which spellings of a name are one product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.identity import nfc
from tillsight.operators.materialize import materialize, work_folder
from tillsight.operators.orders import ORDER_KEYS, completed_order_lines

# Products of one order that are paired within a task; larger orders are cut into blocks.
BLOCK_PRODUCTS = 500


def _in_blocks(items: DataFrame, block: int) -> DataFrame:
    """``items`` (one row per order and product) with the pairs of blocks each product goes to.

    An order of up to ``block`` products is one block. A larger one is cut into blocks of about
    that size by the product's hash, and every two blocks (``first``, ``second``) meet once, so that
    its pairs are made by many tasks while a product is copied only once for each block.
    """
    large = (
        items.groupBy(*ORDER_KEYS)
        .agg(F.count("*").alias("products"))
        .where(F.col("products") > block)
        .select(*ORDER_KEYS, F.ceil(F.col("products") / F.lit(block)).cast("int").alias("blocks"))
    )
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("product"), blocks).cast("int")
    return (
        items.join(large, ORDER_KEYS, "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            *ORDER_KEYS,
            F.least("own", "other").alias("first"),
            F.greatest("own", "other").alias("second"),
            "own",
            "product",
        )
    )


def products_bought_together(
    lines: DataFrame, orders: DataFrame, block: int = BLOCK_PRODUCTS
) -> DataFrame:
    """Pairs of products that share a completed order, per merchant, with their lift.

    A product is a description as stored, and counts once per order however often its line or the
    order repeats. Lines without a description are left out. ``product_a`` comes before
    ``product_b`` by code point. ``lift`` is ``orders_both * n / (orders_a * orders_b)`` with the
    merchant's ``n`` orders: above 1 the products meet more often than by chance.
    """
    # Written once, since pairs and counts all read it.
    items = materialize(
        completed_order_lines(lines, orders)
        .where(F.col("description").isNotNull())
        .select(*ORDER_KEYS, F.col("description").alias("product"))
        .distinct(),
        work_folder(lines.sparkSession, "products_in_orders"),
    )
    blocks = _in_blocks(items, block)
    place = [*ORDER_KEYS, "first", "second"]
    left = blocks.withColumnsRenamed({"own": "own_a", "product": "product_a"})
    right = blocks.withColumnsRenamed({"own": "own_b", "product": "product_b"})
    # Two products of one block meet only where the block is paired with itself.
    met = (F.col("first") == F.col("second")) | (F.col("own_a") != F.col("own_b"))
    pairs = (
        left.join(right, place)
        .where((F.col("product_a") < F.col("product_b")) & met)
        .groupBy("merchant_id", "product_a", "product_b")
        .agg(F.count("*").alias("orders_both"))
    )
    order_counts = (
        items.select(*ORDER_KEYS).distinct().groupBy("merchant_id").agg(F.count("*").alias("orders"))
    )
    of_product = items.groupBy("merchant_id", "product").agg(F.count("*").alias("n"))
    of_a = of_product.withColumnsRenamed({"product": "product_a", "n": "orders_a"})
    of_b = of_product.withColumnsRenamed({"product": "product_b", "n": "orders_b"})
    lift = (
        F.col("orders_both").cast("double") * F.col("orders")
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return (
        pairs.join(of_a, ["merchant_id", "product_a"])
        .join(of_b, ["merchant_id", "product_b"])
        .join(order_counts, "merchant_id")
        .select(
            "merchant_id",
            "product_a",
            "product_b",
            "orders_both",
            "orders_a",
            "orders_b",
            lift.alias("lift"),
        )
    )


def product_name_catalogue(lines: DataFrame) -> DataFrame:
    """For each description on a merchant's order lines, the one name of its product.

    Descriptions are one product if they differ only in case, white space around or between words,
    or in how accents are encoded. The most frequent spelling names it, the lowest of equals.
    ``lines`` counts the description's lines and ``product_lines`` the product's. Descriptions of
    white space alone are left out.
    """
    blanks = r"\p{IsWhite_Space}+"
    words = F.trim(F.regexp_replace(nfc(F.col("description")), blanks, " "))
    spellings = (
        lines.where(F.col("merchant_id").isNotNull() & F.col("description").isNotNull())
        .groupBy("merchant_id", "description")
        .agg(F.count("*").alias("lines"))
        .withColumn("key", F.upper(words))
        .where("key <> ''")
    )
    products = spellings.groupBy("merchant_id", "key").agg(
        F.min_by("description", F.struct(-F.col("lines"), "description")).alias("product"),
        F.sum("lines").alias("product_lines"),
    )
    return spellings.join(products, ["merchant_id", "key"]).select(
        "merchant_id", "description", "product", "lines", "product_lines"
    )

"""Customer identities: approved payments linked by a shared tax document or a shared name.

Within a merchant every approved row carries up to two keys: the document with non-digits
removed, and the customer name normalised (Unicode NFC, white space collapsed, upper case).
Rows sharing either key belong to one identity, transitively, so identities are the connected
components of the graph whose vertices are keys and whose edges join the two keys of a row.

Most names go with one document, and such a name links nothing. So a name first gives way to
the smallest document it was used with; what is left are links between documents that share a
name, and only these need rounds.

Components are found on DataFrames by contraction. In a round every vertex moves to the first
vertex among its neighbours and itself, in an order drawn anew each round; links follow their
ends, and those that became loops or repeats are dropped. About half of the linked vertices go
in each round, so all rounds together move a small multiple of the links, however long a chain
is. Each round's tables are written once to the shared checkpoint folder and read back, which
keeps the plan short and lets a lost executor recompute from the last round only. The loop ends
when no link is left; the moves, followed from the last round to the first, give the labels.

Names are composed to NFC with ICU's normaliser, which Spark ships, called through
``reflect`` so the work stays in the JVM.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.expressions import NO_CUSTOMER_LABEL
from tillsight.operators.materialize import materialize, remove_written, work_folder
from tillsight.operators.sales import approved_rows


def nfc(col: Column) -> Column:
    """Unicode NFC composition of a string column (null stays null)."""
    composed = F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), col, F.lit(False)
    )
    return F.when(col.isNotNull(), composed)


def name_key(col: str = "customer_name") -> Column:
    """Normalised customer name, or null when it is empty, ``NONE`` or the no-customer label."""
    collapsed = F.regexp_replace(nfc(F.col(col)), r"(?U)\s+", " ")
    key = F.upper(F.regexp_replace(collapsed, r"^ | $", ""))
    return F.when(~key.isin("", "NONE", NO_CUSTOMER_LABEL), key)


def document_key(col: str = "customer_document") -> Column:
    """The document's digits, or null when it has none."""
    digits = F.regexp_replace(F.col(col), r"[^0-9]", "")
    return F.when(digits != "", digits)


def keyed_combinations(transactions: DataFrame) -> DataFrame:
    """Distinct (merchant_id, doc, name) of approved rows with a key, and their row count.

    The keys are made before the one shuffle, so each combination is moved once. The result is
    written once because several branches of the job read it.
    """
    keyed = approved_rows(transactions).select(
        "merchant_id", document_key().alias("doc"), name_key().alias("name")
    ).where(F.col("doc").isNotNull() | F.col("name").isNotNull())
    combined = keyed.groupBy("merchant_id", "doc", "name").agg(F.count("*").alias("rows"))
    return materialize(combined, work_folder(transactions.sparkSession, "identity_keys"))


def vertex_ids(vertices: DataFrame, folder: str) -> tuple[DataFrame, bool]:
    """A unique ``bigint`` id for every vertex, and whether that id is the vertex's hash.

    The 64-bit hash is used when it is injective on the actual vertex set, checked with one
    aggregate; then edges map to ids without a join. On a collision every vertex instead gets
    an id from ``monotonically_increasing_id``, written once so it stays fixed. Either way
    the ids are exact, never a probabilistic stand-in.
    """
    distinct = vertices.select("node").distinct()
    hashed = distinct.withColumn("id", F.xxhash64("node"))
    check = hashed.agg(F.count("*").alias("n"), F.count_distinct("id").alias("ids")).first()
    if check["n"] == check["ids"]:
        return hashed, True
    assigned = distinct.withColumn("id", F.monotonically_increasing_id())
    return materialize(assigned, f"{folder}/ids"), False


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label of every vertex: the id of one vertex of its component.

    ``vertices`` has a ``node`` column; ``edges`` has ``src`` and ``dst``, undirected. The rounds
    run over unique 64-bit vertex ids (:func:`vertex_ids`), which keeps the joins on fixed-width
    keys, and over the links that are left. Returns ``node`` and ``label`` (a ``bigint``).
    """
    spark = vertices.sparkSession
    folder = work_folder(spark, "connected_components")
    ids, by_hash = vertex_ids(vertices, folder)
    if by_hash:
        pairs = edges.select(F.xxhash64("src").alias("src"), F.xxhash64("dst").alias("dst"))
    else:
        src_ids = ids.select(F.col("node").alias("src"), F.col("id").alias("s"))
        dst_ids = ids.select(F.col("node").alias("dst"), F.col("id").alias("d"))
        pairs = edges.join(src_ids, "src").join(dst_ids, "dst").select(
            F.col("s").alias("src"), F.col("d").alias("dst")
        )
    links = materialize(_distinct_links(pairs), f"{folder}/links=0")
    rounds = []
    for round_no in count(1):
        if links.isEmpty():
            break
        moves = materialize(_hook(links, round_no), f"{folder}/moves={round_no}")
        rounds.append(moves)
        links = materialize(_contract(links, moves), f"{folder}/links={round_no}")
        # The previous round's links are no longer read by anything.
        remove_written(spark, f"{folder}/links={round_no - 1}")
    if not rounds:
        return ids.select("node", F.col("id").alias("label"))
    labels = rounds.pop()
    for moves in reversed(rounds):
        labels = _follow(moves, labels)
    labels = materialize(labels, f"{folder}/labels")
    return ids.join(labels.withColumnRenamed("node", "id"), "id", "left").select(
        "node", F.coalesce("label", "id").alias("label")
    )


def _distinct_links(pairs: DataFrame) -> DataFrame:
    """Each undirected link between two different vertices once."""
    return pairs.where("src != dst").select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def _hook(links: DataFrame, round_no: int) -> DataFrame:
    """Where each linked vertex moves in a round (node, label); some stay where they are.

    The order differs from round to round, so that no chain of ids makes every round slow.
    """

    def place(vertex: str) -> Column:
        return F.struct(F.hash(F.lit(round_no), F.col(vertex)).alias("place"), F.col(vertex).alias("id"))

    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    first = both.groupBy("src").agg(F.min(place("dst")).alias("first"))
    return first.select(
        F.col("src").alias("node"), F.least("first", place("src")).getField("id").alias("label")
    )


def _contract(links: DataFrame, moves: DataFrame) -> DataFrame:
    """The links between the places that the vertices moved to."""
    for end in ("src", "dst"):
        to = moves.select(F.col("node").alias(end), F.col("label").alias("to"))
        links = links.join(to, end).drop(end).withColumnRenamed("to", end)
    return _distinct_links(links)


def _follow(moves: DataFrame, labels: DataFrame) -> DataFrame:
    """The labels of a round's vertices, given those of the vertices left after it."""
    later = labels.select(F.col("node").alias("label"), F.col("label").alias("last"))
    return moves.join(later, "label", "left").select("node", F.coalesce("last", "label").alias("label"))


def _linking_names(rows: DataFrame) -> DataFrame:
    """Names that link documents or stand on payments without one, with what replaces them.

    ``doc`` is the smallest document used with the name at the merchant (null if none), ``shared``
    tells whether there are others, and ``rows`` counts the name's payments without a document.
    """
    names = rows.where(F.col("name").isNotNull()).groupBy("merchant_id", "name").agg(
        F.min("doc").alias("doc"),
        F.max("doc").alias("last"),
        F.sum(F.when(F.col("doc").isNull(), F.col("rows"))).alias("rows"),
    )
    shared = F.coalesce(F.col("doc") != F.col("last"), F.lit(False))
    linking = names.select("merchant_id", "name", "doc", shared.alias("shared"), "rows").where(
        F.col("shared") | F.col("rows").isNotNull()
    )
    return materialize(linking, work_folder(rows.sparkSession, "identity_names"))


def customer_identity_groups(transactions: DataFrame) -> DataFrame:
    """Per merchant: keyed approved rows, identities and rows in the largest identity."""
    rows = keyed_combinations(transactions)
    names = _linking_names(rows)
    document = F.struct("merchant_id", "doc")
    edges = (
        rows.join(
            names.where("shared").select("merchant_id", "name", document.alias("dst")),
            ["merchant_id", "name"],
        )
        .select(document.alias("src"), "dst")
        .where(F.col("doc").isNotNull() & (F.col("src") != F.col("dst")))
    )
    edges = materialize(edges.distinct(), work_folder(rows.sparkSession, "identity_links"))
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    labels = connected_components(vertices, edges).select("node.merchant_id", "node.doc", "label")
    # Each payment counts for its document, else for the document of its name, else for its name.
    nameless = F.lit(None).cast("string").alias("name")
    counted = rows.where(F.col("doc").isNotNull()).select("merchant_id", "doc", nameless, "rows").unionByName(
        names.where(F.col("rows").isNotNull()).select(
            "merchant_id", "doc", F.when(F.col("doc").isNull(), F.col("name")).alias("name"), "rows"
        )
    )
    sizes = (
        counted.join(labels, ["merchant_id", "doc"], "left")
        .groupBy("merchant_id", "label", F.when(F.col("label").isNull(), F.col("doc")).alias("doc"), "name")
        .agg(F.sum("rows").alias("rows"))
    )
    return sizes.groupBy("merchant_id").agg(
        F.sum("rows").cast(T.LongType()).alias("keyed_rows"),
        F.count("*").alias("identities"),
        F.max("rows").cast(T.LongType()).alias("largest_identity_rows"),
    )

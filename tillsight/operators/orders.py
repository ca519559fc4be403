"""Order management: payment states of orders, payouts, and revenue of completed orders' lines.

Order lines carry their merchant under another name in the warehouse; after conforming, both
views use ``merchant_id``, and every line-to-order join matches on ``(merchant_id, order_id)``
so one merchant's order can never complete another merchant's line. Duplicate order rows are
kept: a line whose completed order was sent twice is counted twice, as the warehouse says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.expressions import (
    MONEY_SUM,
    ORDER_COMPLETED,
    ORDER_PARTLY_PAID,
    count_where,
    flag_enabled,
    has_merchant_and_time,
    money0,
    month_of,
    ratio,
    sum_money,
)
from tillsight.functions.periods import Period
from tillsight.operators.joins import left_join_spreading_null_keys
from tillsight.operators.ranking import number_rows
from tillsight.operators.scans import scan_order_lines, scan_orders

ORDER_KEYS = ["merchant_id", "order_id"]


def _order_state_figures() -> list:
    status = F.col("status")
    completed = status == ORDER_COMPLETED
    partial = status == ORDER_PARTLY_PAID
    return [
        count_where(completed).alias("completed_count"),
        sum_money("value", completed).alias("completed_value"),
        count_where(partial).alias("partial_count"),
        sum_money("value_paid", partial).alias("partial_paid"),
        sum_money("value_pending", partial).alias("partial_pending"),
        sum_money("total_split", completed | partial).alias("payout_total"),
    ]


def order_enabled_merchants(profiles: DataFrame) -> DataFrame:
    """Merchants whose profile switches the order report on (flag exactly ``'S'``)."""
    return profiles.where(flag_enabled("order_control")).select("merchant_id")


def order_summary(
    orders: DataFrame, period: Period, enabled_merchants: DataFrame | None = None
) -> DataFrame:
    """Completed and partly paid counts and values, and the payout total, per merchant.

    Only merchants with an order row in ``period`` appear; when ``enabled_merchants`` is
    given, only those of them (a semi join, so profile duplicates cannot multiply rows).
    """
    rows = scan_orders(orders, period)
    summary = rows.groupBy("merchant_id").agg(*_order_state_figures())
    if enabled_merchants is not None:
        summary = summary.join(enabled_merchants, "merchant_id", "left_semi")
    return summary


def order_summary_monthly(orders: DataFrame) -> DataFrame:
    """The order report's figures per merchant and month over the whole history."""
    return (
        orders.where(has_merchant_and_time())
        .groupBy("merchant_id", month_of().alias("month"))
        .agg(*_order_state_figures())
    )


def payout_gap_monthly(orders: DataFrame) -> DataFrame:
    """Money received on completed and partly paid orders against money paid out, per month."""
    return (
        orders.where(
            has_merchant_and_time() & F.col("status").isin(ORDER_COMPLETED, ORDER_PARTLY_PAID)
        )
        .groupBy("merchant_id", month_of().alias("month"))
        .agg(
            F.count("*").alias("orders"),
            sum_money("value_paid").alias("paid"),
            sum_money("total_split").alias("payout"),
        )
        .withColumn("retained", F.col("paid") - F.col("payout"))
        .withColumn("payout_rate", ratio(F.col("payout"), F.col("paid")))
    )


def order_status_mix_monthly(orders: DataFrame) -> DataFrame:
    """Order count, gross and net value per merchant, month and status as stored (null is a group)."""
    return (
        orders.where(has_merchant_and_time())
        .groupBy("merchant_id", month_of().alias("month"), "status")
        .agg(
            F.count("*").alias("orders"),
            sum_money("total_amount").alias("gmv"),
            sum_money("value").alias("value"),
        )
    )


def gmv_monthly(orders: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """Order count and gross order value per merchant and month; all statuses unless narrowed."""
    rows = orders.where(has_merchant_and_time())
    if statuses is not None:
        rows = rows.where(F.col("status").isin(*statuses))
    return rows.groupBy("merchant_id", month_of().alias("month")).agg(
        F.count("*").alias("orders"), sum_money("total_amount").alias("gmv")
    )


def lines_with_order_status(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order line with its order's status as ``order_status``; unmatched lines keep a null."""
    statuses = orders.select(*ORDER_KEYS, F.col("status").alias("order_status"))
    return left_join_spreading_null_keys(lines, statuses, ORDER_KEYS)


def completed_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines paired with each completed row of their order (same merchant and id)."""
    completed = orders.where(F.col("status") == ORDER_COMPLETED).select(*ORDER_KEYS)
    return lines.join(completed, ORDER_KEYS, "inner").select(*lines.columns)


def lines_with_professional(lines: DataFrame, professionals: DataFrame) -> DataFrame:
    """Adds ``alias_name``; a person listed twice doubles the line, an unknown one gives null."""
    return left_join_spreading_null_keys(
        lines, professionals.select("person_id", "alias_name"), ["person_id"]
    )


def period_completed_lines(
    lines: DataFrame, orders: DataFrame, professionals: DataFrame, period: Period
) -> DataFrame:
    """Lines of ``period`` with their professional, paired with completed orders of ``period``.

    Lines and orders are cut to the period separately, so a line whose order lies outside
    it earns nothing.
    """
    scoped = lines_with_professional(scan_order_lines(lines, period), professionals)
    return completed_order_lines(scoped, scan_orders(orders, period))


def revenue_rankings(
    lines: DataFrame,
    orders: DataFrame,
    professionals: DataFrame,
    period: Period,
    enabled_merchants: DataFrame | None = None,
) -> DataFrame:
    """Revenue of completed orders' lines by professional name and by product, ranked per merchant.

    Both dimensions come out of one aggregation over ``(merchant, dimension, label)``; names
    merge namesakes. Product descriptions are free text, so one merchant may hold very many
    labels; the rank therefore uses the skew-safe numbering rather than a window that would
    sort a merchant's labels in one task.
    """
    pairs = period_completed_lines(lines, orders, professionals, period)
    labelled = pairs.select(
        "merchant_id",
        money0("net_value").alias("net_value"),
        F.explode(
            F.array(
                F.struct(F.lit("professional").alias("dimension"), F.col("alias_name").alias("label")),
                F.struct(F.lit("product").alias("dimension"), F.col("description").alias("label")),
            )
        ).alias("part"),
    ).where(F.col("part.label").isNotNull())
    revenue = labelled.groupBy(
        "merchant_id", F.col("part.dimension").alias("dimension"), F.col("part.label").alias("label")
    ).agg(F.sum("net_value").cast(MONEY_SUM).alias("revenue"))
    if enabled_merchants is not None:
        revenue = revenue.join(enabled_merchants, "merchant_id", "left_semi")
    ranked = number_rows(
        revenue, ["merchant_id", "dimension"], [F.col("revenue").desc(), F.col("label").asc()], "rank"
    )
    return ranked.withColumn("rank", F.col("rank").cast(T.IntegerType()))


# Accuracy of the lag percentile sketches: rank error at most lines / accuracy.
LAG_PERCENTILE_ACCURACY = 1_000


def order_fulfilment_lag(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """How long after a completed order its lines are delivered, per merchant and order month.

    Each line is paired with the completed rows of its order (same merchant and id) and its
    lag is the line's time minus the order's time, in hours. Per merchant and month of the
    order: line count, mean lag, approximate median and 90th percentile lag, the share of
    lines delivered within 24 hours, and lines stamped before their order (a data issue).
    """
    completed = orders.where(
        (F.col("status") == ORDER_COMPLETED) & F.col("created_at").isNotNull()
    ).select(*ORDER_KEYS, F.col("created_at").alias("ordered_at"))
    pairs = lines.where(F.col("created_at").isNotNull()).join(completed, ORDER_KEYS, "inner")
    # Wall-clock times read in the UTC session map to instants one to one.
    micros = F.unix_micros(F.col("created_at").cast("timestamp")) - F.unix_micros(
        F.col("ordered_at").cast("timestamp")
    )
    lag = micros / F.lit(3_600_000_000.0)
    q = F.percentile_approx(F.col("lag_hours"), [0.5, 0.9], LAG_PERCENTILE_ACCURACY)
    order_month = F.trunc(F.to_date("ordered_at"), "month")
    return (
        pairs.select("merchant_id", order_month.alias("month"), lag.alias("lag_hours"))
        .groupBy("merchant_id", "month")
        .agg(
            F.count("*").alias("lines"),
            F.avg("lag_hours").alias("mean_lag_hours"),
            q.alias("q"),
            (count_where(F.col("lag_hours") < 24) / F.count("*")).alias("within_24h_share"),
            count_where(F.col("lag_hours") < 0).alias("lines_before_order"),
        )
        .select(
            "merchant_id",
            "month",
            "lines",
            "mean_lag_hours",
            F.col("q")[0].alias("p50_lag_hours"),
            F.col("q")[1].alias("p90_lag_hours"),
            "within_24h_share",
            "lines_before_order",
        )
    )


def professional_monthly_revenue(
    lines: DataFrame, orders: DataFrame, professionals: DataFrame
) -> DataFrame:
    """Completed-order line revenue per merchant, professional name and month (namesakes merge)."""
    pairs = completed_order_lines(lines, orders).join(
        professionals.select("person_id", "alias_name"), "person_id", "inner"
    )
    return (
        pairs.where(has_merchant_and_time() & F.col("alias_name").isNotNull())
        .groupBy("merchant_id", "alias_name", month_of().alias("month"))
        .agg(F.count("*").alias("lines"), sum_money("net_value").alias("revenue"))
    )


def product_monthly_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed-order line revenue per merchant, product description (as stored) and month."""
    return (
        completed_order_lines(lines, orders)
        .where(has_merchant_and_time() & F.col("description").isNotNull())
        .groupBy("merchant_id", "description", month_of().alias("month"))
        .agg(F.count("*").alias("lines"), sum_money("net_value").alias("revenue"))
    )


def professional_revenue_ranking(
    lines: DataFrame, orders: DataFrame, professionals: DataFrame, period: Period, top: int = 100
) -> DataFrame:
    """Professionals ranked across all merchants by completed-order line revenue in ``period``.

    Grouped by person, not display name; the name shown is the smallest one on file for that
    person. The top-k plans as ``TakeOrderedAndProject``, keeping ``top`` rows per task.
    """
    pairs = completed_order_lines(scan_order_lines(lines, period), scan_orders(orders, period))
    per_person = (
        pairs.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.count("*").alias("lines"), sum_money("net_value").alias("revenue"))
    )
    names = professionals.groupBy("person_id").agg(F.min("alias_name").alias("alias_name"))
    leaders = per_person.orderBy(F.col("revenue").desc(), F.col("person_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("person_id").asc()))
    return leaders.join(names, "person_id", "left").select(
        rank.cast(T.IntegerType()).alias("rank"),
        F.col("person_id").alias("people_id"),
        "alias_name",
        "lines",
        "revenue",
    )


def professional_namesakes(professionals: DataFrame) -> DataFrame:
    """Display names held by two or more distinct people, with people and row counts."""
    return (
        professionals.where(F.col("alias_name").isNotNull())
        .groupBy("alias_name")
        .agg(F.countDistinct("person_id").alias("people"), F.count("*").alias("rows"))
        .where(F.col("people") >= 2)
    )


def order_line_integrity(
    lines: DataFrame, orders: DataFrame, professionals: DataFrame
) -> DataFrame:
    """Per merchant, lines that point to no order of the merchant or to no known professional.

    The order and professional keys are reduced to distinct values first, so the flags come
    from left joins that cannot multiply lines.
    """
    order_keys = (
        orders.where(F.col("order_id").isNotNull() & F.col("merchant_id").isNotNull())
        .select(*ORDER_KEYS)
        .distinct()
        .withColumn("has_order", F.lit(True))
    )
    people = professionals.select("person_id").distinct().withColumn("known_person", F.lit(True))
    flagged = left_join_spreading_null_keys(
        left_join_spreading_null_keys(lines.where(F.col("merchant_id").isNotNull()), order_keys, ORDER_KEYS),
        people,
        ["person_id"],
    )
    orphan = F.col("has_order").isNull()
    return flagged.groupBy("merchant_id").agg(
        F.count("*").alias("lines"),
        count_where(orphan).alias("orphan_lines"),
        count_where(F.col("person_id").isNull()).alias("no_professional_lines"),
        count_where(F.col("person_id").isNotNull() & F.col("known_person").isNull()).alias(
            "unknown_professional_lines"
        ),
        sum_money("net_value", orphan).alias("orphan_value"),
    )


# Lifecycle order of order statuses: a later state supersedes an earlier one when an order
# is sent again under the same id.
ORDER_STATUS_PROGRESSION = ["PGPEN", "PGPAG", "PGCON", "CANCE"]


def _status_rank(col: str = "status"):
    upper = F.upper(F.trim(F.col(col)))
    expr = F.lit(0)
    for i, code in enumerate(ORDER_STATUS_PROGRESSION, start=1):
        expr = F.when(upper == code, F.lit(i)).otherwise(expr)
    return expr


def orders_current_state(orders: DataFrame) -> DataFrame:
    """Collapse re-sent order rows into one current row per (merchant, order id).

    The current row is the one furthest along the status lifecycle, then the one with most
    paid, then most paid out; ``versions`` counts the rows merged. Applying it to the union of
    a current table and newly arrived rows gives the merged table, so it doubles as the upsert.
    Rows without an order id or merchant cannot be keyed and are left out.
    """
    keyed = orders.where(F.col("order_id").isNotNull() & F.col("merchant_id").isNotNull())
    payload = [c for c in orders.columns if c not in ORDER_KEYS]
    if "versions" not in payload:
        keyed = keyed.withColumn("versions", F.lit(1).cast(T.LongType()))
    else:
        payload.remove("versions")
    ordering = F.struct(
        _status_rank().alias("r"),
        money0("value_paid").alias("p"),
        money0("total_split").alias("s"),
        F.col("created_at").alias("t"),
        money0("value").alias("v"),
        F.col("status").alias("st"),
        # Rows that still tie differ in these alone or not at all.
        F.col("total_amount").alias("g"),
        F.col("value_pending").alias("w"),
        *[F.col(c).isNull().alias(f"no_{c}") for c in ("value_paid", "total_split", "value")],
    )
    collapsed = keyed.groupBy(*ORDER_KEYS).agg(
        F.max_by(F.struct(*payload), ordering).alias("current"),
        F.sum("versions").alias("versions"),
    )
    return collapsed.select(*ORDER_KEYS, *[F.col(f"current.{c}").alias(c) for c in payload], "versions")

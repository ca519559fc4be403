"""Monthly targets: flatten the nested profile documents into a long table and audit them.

A profile holds ``kpis``, a list whose first element alone is in use, with a ``GMV`` and a
``TPV`` list of single- or multi-key maps from ``MM/YYYY`` to a target. Entries are read in
list order, then map key order; the last valid entry of a month wins. A malformed key or a
null target is skipped rather than failing the job, so one bad profile cannot stop the others.
All work is per merchant on its own small document: ``posexplode`` and a ``max_by`` per
(merchant, metric, month).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.expressions import flag_enabled

METRICS = ("GMV", "TPV")

# A valid month key: month 1 to 12 with an optional leading zero, '/', a four-digit year, and
# nothing after it (\z, unlike $, does not accept a trailing line break).
MONTH_KEY_PATTERN = r"^(0?[1-9]|1[0-2])/([0-9]{4})\z"


def target_entries(profiles: DataFrame) -> DataFrame:
    """Every map entry of the first ``kpis`` element, one row each, with its read order.

    Columns: merchant_id, kpi_enabled, metric, list_pos, key_pos, month_key, target, month
    (null for an invalid key).
    """
    first = F.get(F.col("kpis"), 0)
    per_metric = profiles.select(
        "merchant_id",
        flag_enabled("kpi_control").alias("kpi_enabled"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), first[m].alias("maps")) for m in METRICS])
        ).alias("m"),
    )
    per_map = per_metric.select(
        "merchant_id",
        "kpi_enabled",
        F.col("m.metric").alias("metric"),
        F.posexplode(F.col("m.maps")).alias("list_pos", "entries"),
    )
    per_entry = per_map.select(
        "merchant_id",
        "kpi_enabled",
        "metric",
        "list_pos",
        F.posexplode(F.col("entries")).alias("key_pos", "month_key", "target"),
    )
    valid = F.col("month_key").rlike(MONTH_KEY_PATTERN)
    month = F.make_date(
        F.regexp_extract("month_key", MONTH_KEY_PATTERN, 2).cast(T.IntegerType()),
        F.regexp_extract("month_key", MONTH_KEY_PATTERN, 1).cast(T.IntegerType()),
        F.lit(1),
    )
    return per_entry.withColumn("month", F.when(valid, month))


def flatten_targets(profiles: DataFrame) -> DataFrame:
    """One row per KPI-enabled merchant, metric and month with the month's winning target."""
    entries = target_entries(profiles.where(flag_enabled("kpi_control")))
    usable = entries.where(F.col("month").isNotNull() & F.col("target").isNotNull())
    return usable.groupBy("merchant_id", "metric", "month").agg(
        F.max_by("target", F.struct("list_pos", "key_pos")).alias("target")
    )


def target_entry_audit(profiles: DataFrame) -> DataFrame:
    """Per profile, how many target entries are used, malformed, empty or overridden."""
    entries = target_entries(profiles)
    valid = F.col("month").isNotNull()
    usable = valid & F.col("target").isNotNull()
    later_usable = F.count_if(usable).over(
        Window.partitionBy("merchant_id", "metric", "month")
        .orderBy("list_pos", "key_pos")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    flagged = entries.select(
        "merchant_id",
        F.lit(1).alias("entry"),
        (~valid).cast("int").alias("bad_key"),
        (valid & F.col("target").isNull()).cast("int").alias("null_target"),
        (usable & (later_usable > 0)).cast("int").alias("overridden"),
    )
    counts = flagged.groupBy("merchant_id").agg(
        F.sum("entry").alias("entries"),
        F.sum("bad_key").alias("bad_key"),
        F.sum("null_target").alias("null_target"),
        F.sum("overridden").alias("overridden"),
    )
    return profiles.select("merchant_id", flag_enabled("kpi_control").alias("kpi_enabled")).join(
        counts, "merchant_id", "left"
    ).select(
        "merchant_id",
        "kpi_enabled",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast(T.LongType()).alias(c)
            for c in ("entries", "bad_key", "null_target", "overridden")
        ],
    ).withColumn(
        "used", F.col("entries") - F.col("bad_key") - F.col("null_target") - F.col("overridden")
    )


def merge_targets(current: DataFrame, changed_profiles: DataFrame) -> DataFrame:
    """Upsert by merchant: replace the rows of every merchant in ``changed_profiles``.

    A changed merchant that lost its KPIs (or its targets) ends with no rows; other merchants'
    rows are kept as they are.
    """
    changed = changed_profiles.select("merchant_id").distinct()
    kept = current.join(changed, "merchant_id", "left_anti")
    return kept.unionByName(flatten_targets(changed_profiles))


def cumulative_targets(targets: DataFrame, reset_yearly: bool) -> DataFrame:
    """Running sum of each merchant and metric's targets, within each year or over all years."""
    keys = ["merchant_id", "metric"] + ([F.year("month")] if reset_yearly else [])
    frame = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return targets.withColumn("cum_target", F.sum("target").over(frame))


def target_month_menu(targets: DataFrame, today: date) -> DataFrame:
    """GMV target months per merchant, newest first, marking the month shown by default.

    The default is the month of ``today`` when it has a target, else the newest month.
    """
    current = F.lit(today.replace(day=1))
    gmv = targets.where(F.col("metric") == "GMV")
    per_merchant = Window.partitionBy("merchant_id")
    position = F.row_number().over(per_merchant.orderBy(F.col("month").desc()))
    has_current = F.max((F.col("month") == current).cast("int")).over(per_merchant) > 0
    return gmv.select(
        "merchant_id",
        "month",
        position.cast(T.IntegerType()).alias("position"),
        has_current.alias("has_current"),
    ).select(
        "merchant_id",
        "month",
        "position",
        F.when(F.col("has_current"), F.col("month") == current)
        .otherwise(F.col("position") == 1)
        .alias("is_default"),
    )

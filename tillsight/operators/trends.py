"""How approved sales move: unusual days of a merchant, and what drives the platform's months.

Payments are first summed by merchant and day or month. The windows run over those sums, of which a
merchant has no more than the calendar has days or months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.expressions import MONEY_SUM
from tillsight.functions.periods import Period
from tillsight.operators.sales import daily_approved_sales, monthly_approved_sales

# Days that make a merchant's usual amount, and how many spreads off it is unusual.
USUAL_DAYS = 28
UNUSUAL_SPREADS = 3
# With k silent days among the usual ones, their mean is at most sqrt((USUAL_DAYS - k) / k) spreads off 0,
# whatever was sold on the others. So a further silent day can be unusual only after this many or fewer.
MOST_SILENT_DAYS = (USUAL_DAYS - 1) // (UNUSUAL_SPREADS**2 + 1)

_CENTS = T.DecimalType(19, 0)
_EXACT = T.DecimalType(38, 0)


def _times(a: Column, b: Column) -> Column:
    """The exact product of two whole numbers, or null where it needs over 38 digits."""
    return F.call_function("try_multiply", a, b)


def with_telling_silence(daily: DataFrame, last_day: date) -> DataFrame:
    """The days with sales up to ``last_day``, and with an amount of 0 those silent ones that can be unusual.

    These follow within days on a time in which the merchant sold nearly every day.
    """
    order = Window.partitionBy("merchant_id").orderBy(F.unix_date("day"))
    sold_days = F.count("*").over(order.rangeBetween(1 - USUAL_DAYS, Window.currentRow))
    next_sale = F.lead("day").over(order)
    silent_until = F.least(F.date_add("day", MOST_SILENT_DAYS + 1), F.date_sub(next_sale, 1), F.lit(last_day))
    until = F.when(sold_days >= USUAL_DAYS - MOST_SILENT_DAYS, silent_until).otherwise(F.col("day"))
    return (
        daily.select("merchant_id", F.col("day").alias("sale_day"), F.col("amount").alias("sold"), until.alias("until"))
        .select("merchant_id", "sale_day", "sold", F.explode(F.sequence("sale_day", "until")).alias("day"))
        .select(
            "merchant_id",
            "day",
            F.when(F.col("day") == F.col("sale_day"), F.col("sold")).otherwise(F.lit(0)).cast(MONEY_SUM).alias("amount"),
        )
    )


def daily_sales_anomalies(transactions: DataFrame, last_day: date) -> DataFrame:
    """Days on which a merchant's approved sales were far from those of the 28 days before.

    A merchant's series has every day from its first approved one to ``last_day``, with 0 where
    it sold nothing, so that silence counts too. ``usual_amount`` is the mean of the 28 days before
    and ``spread`` their population standard deviation. A day is unusual when the spread is above 0
    and the amount is more than three spreads off. Days with fewer than 28 before them are skipped.

    The comparison is made in whole cents, squared and without dividing, so that amounts on the
    limit are judged alike whatever their size. Only sums too large for that use doubles.
    """
    daily = daily_approved_sales(transactions, Period(date(1, 1, 1), last_day))
    cents = (F.col("amount") * 100).try_cast(_CENTS)
    order = Window.partitionBy("merchant_id").orderBy(F.unix_date("day"))
    # Days left out sold nothing, so they add nothing to these sums.
    before = order.rangeBetween(-USUAL_DAYS, -1)

    def sum_before(name: str) -> Column:
        # Two running sums take each row once, where a moving frame would add up all its rows for each day.
        until = lambda day: F.sum(name).over(order.rangeBetween(Window.unboundedPreceding, day))
        return until(-1) - F.coalesce(until(-USUAL_DAYS - 1), F.lit(0))

    moving = (
        with_telling_silence(daily, last_day)
        .withColumns({"cents": cents, "square": _times(cents, cents).cast(_EXACT)})
        .select(
            "merchant_id",
            "day",
            "amount",
            "cents",
            F.min("day").over(order).alias("first"),
            sum_before("amount").alias("total"),
            sum_before("cents").alias("sum"),
            # Over a whole history these could be too large for 38 digits.
            F.call_function("try_sum", F.col("square")).over(before).alias("squares"),
            F.count("*").over(before).alias("days"),
            F.var_pop(F.col("amount").cast("double")).over(before).alias("days_variance"),
        )
        .where((F.col("day") >= F.date_add("first", USUAL_DAYS)) & (F.col("days") > 0))
    )
    n = F.lit(USUAL_DAYS).cast(T.DecimalType(4, 0))
    off = n * F.col("cents") - F.col("sum")
    # The variance and the distance from the mean, both times 28 squared.
    variance = F.call_function("try_subtract", _times(n, F.col("squares")), _times(F.col("sum"), F.col("sum")))
    limit = F.lit(UNUSUAL_SPREADS**2).cast(T.DecimalType(4, 0))
    exact = (F.col("variance") > 0) & (_times(off, off) > _times(limit, F.col("variance")))
    usual = F.col("total").cast("double") / USUAL_DAYS
    rough = (F.col("spread") > 0) & (
        F.abs(F.col("amount").cast("double") - F.col("usual_amount")) > UNUSUAL_SPREADS * F.col("spread")
    )
    # The variance of the days that are there, and what those left out add to it.
    left_out = (USUAL_DAYS - F.col("days")) / F.col("days") * F.pow(usual, F.lit(2))
    rough_spread = F.sqrt(F.col("days_variance") * F.col("days") / USUAL_DAYS + left_out)
    spread = F.coalesce(F.sqrt(F.col("variance").cast("double")) / (100 * USUAL_DAYS), rough_spread)
    return (
        moving.withColumn("variance", variance)
        .withColumns({"usual_amount": usual, "spread": spread})
        .where(F.coalesce(exact, rough))
        .select(
            "merchant_id",
            "day",
            "amount",
            "usual_amount",
            "spread",
            F.when(F.col("amount") > F.col("usual_amount"), F.lit("high")).otherwise(F.lit("low")).alias("direction"),
        )
    )


def platform_growth_monthly(transactions: DataFrame) -> DataFrame:
    """What moved the platform's approved sales each month: merchants gained, lost, up and down.

    Each merchant is followed from one of its active months to the next. A month in which it sold
    counts it as new, returned (it skipped the month before) or continuing; a gap after the month
    counts it as lost in the following month. Every month from the first to the last active one has
    a row, also without sales. The amount's change from the month before is always new + returned
    + growth - decline - lost.
    """
    history = Window.partitionBy("merchant_id").orderBy("month")
    months = monthly_approved_sales(transactions).select(
        "month",
        "amount",
        F.lag("month").over(history).alias("last_month"),
        F.lag("amount").over(history).alias("last_amount"),
        F.lead("month").over(history).alias("next_month"),
    )
    goes_on = F.col("last_month") == F.add_months("month", -1)
    state = (
        F.when(F.col("last_month").isNull(), F.lit("new"))
        .when(goes_on, F.lit("continuing"))
        .otherwise(F.lit("returned"))
    )
    after = F.add_months("month", 1)
    is_lost = F.coalesce(F.col("next_month") != after, F.lit(True))
    zero = F.lit(0).cast(MONEY_SUM)
    event = "struct<month: date, state: string, now: decimal(28,2), before: decimal(28,2)>"
    active = F.struct("month", state, "amount", F.when(goes_on, F.col("last_amount")).otherwise(zero))
    lost = F.struct(after, F.lit("lost"), zero, F.col("amount"))
    events = months.select(
        F.inline(F.array_compact(F.array(active.cast(event), F.when(is_lost, lost).cast(event))))
    )

    def count_of(name: str) -> Column:
        return F.count_if(F.col("state") == name)

    def sum_of(value: Column, when: Column) -> Column:
        return F.sum(F.when(when, value).otherwise(zero)).cast(MONEY_SUM)

    now, prior, is_in = F.col("now"), F.col("before"), F.col("state")
    continuing = is_in == "continuing"
    figures = {
        "active_merchants": F.count_if(is_in != "lost"),
        "new_merchants": count_of("new"),
        "returned_merchants": count_of("returned"),
        "lost_merchants": count_of("lost"),
        "new_amount": sum_of(now, is_in == "new"),
        "returned_amount": sum_of(now, is_in == "returned"),
        "growth_amount": sum_of(now - prior, continuing & (now > prior)),
        "decline_amount": sum_of(prior - now, continuing & (prior > now)),
        "lost_amount": sum_of(prior, is_in == "lost"),
        "amount": sum_of(now, is_in != "lost"),
    }
    by_month = events.groupBy("month").agg(*[f.alias(name) for name, f in figures.items()])
    # One row for each month of the calendar: few enough to hold in a map and fill the gaps from.
    whole = by_month.groupBy().agg(
        F.min("month").alias("first"),
        F.max(F.when(F.col("active_merchants") > 0, F.col("month"))).alias("last"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct(*figures)))).alias("by_month"),
    )
    every = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
    types = {f.name: f.dataType for f in by_month.schema.fields}
    found = F.col("by_month")[F.col("month")]
    return whole.select("by_month", every.alias("month")).select(
        "month", *[F.coalesce(found[name], F.lit(0)).cast(types[name]).alias(name) for name in figures]
    )

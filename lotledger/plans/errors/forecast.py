"""A week-ahead forecast of each manufacturer's daily rejected records.

The forecast is a weekly level times a weekday share. The level is an exponentially weighted mean
of past weeks. Each manufacturer's share is shrunk towards the pooled share of all manufacturers,
because small manufacturers have too few records to estimate weekly seasonality.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from lotledger.functions.columns import or_zero
from lotledger.plans.errors.kpis import count_daily_records
from lotledger.workspace import materialize

DAYS_PER_WEEK = 7
HISTORY_WEEKS = 8
WEEKLY_DECAY = 0.9

# Prior strength: at this many weighted records, the manufacturer and pooled shares count equally.
PRIOR_RECORDS = 300


def forecast_week(daily_counts: DataFrame, start_date: date) -> DataFrame:
    """Forecast seven days from `start_date`, using only data from before that date.

    `daily_counts` is the output of `count_daily_records`. Manufacturers with no records in the
    last `HISTORY_WEEKS` weeks are omitted.
    """
    offset = datediff("error_date", lit(start_date))
    weighted_records = col("records") * F.pow(
        WEEKLY_DECAY, floor((-offset - 1) / DAYS_PER_WEEK)
    )
    weekday_sums = (
        F.sum(when(pmod(offset, DAYS_PER_WEEK) == day, weighted_records))
        for day in range(DAYS_PER_WEEK)
    )
    history = daily_counts.filter(offset.between(-HISTORY_WEEKS * DAYS_PER_WEEK, -1))
    totals = struct(
        array(*map(or_zero, weekday_sums)).alias("by_weekday"),
        F.sum(weighted_records).alias("total"),
    )
    day = col("day")
    pooled_share = get("pooled.by_weekday", day) / col("pooled.total")
    share = (get("own.by_weekday", day) + PRIOR_RECORDS * pooled_share) / (
        col("own.total") + PRIOR_RECORDS
    )
    level = col("own.total") / sum(WEEKLY_DECAY**age for age in range(HISTORY_WEEKS))
    return (
        history.groupBy("manufacturer")
        .agg(totals.alias("own"))
        .withColumn("pooled", history.agg(totals).scalar())
        .withColumn("day", explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1))))
        .select(
            "manufacturer",
            date_add(lit(start_date), day).alias("forecast_date"),
            (level * share).alias("forecast"),
        )
    )


def backtest_last_week(log: DataFrame, run_date: date) -> DataFrame:
    """Forecast the week ending on `run_date`, and join the `actual` counts for comparison.

    `baseline` is the seasonal naive forecast: the count on the same weekday one week earlier.
    """
    daily_counts = materialize(count_daily_records(log))
    start_date = run_date - timedelta(days=DAYS_PER_WEEK - 1)
    recent_counts = daily_counts.filter(
        col("error_date").between(start_date - timedelta(days=DAYS_PER_WEEK), run_date)
    )
    join_keys = ["manufacturer", "forecast_date"]

    def get_lagged_counts(name: str, lag_days: int) -> DataFrame:
        shifted_date = date_add("error_date", lag_days)
        return recent_counts.select("manufacturer", shifted_date, "records").toDF(
            *join_keys, name
        )

    return (
        forecast_week(daily_counts, start_date)
        .join(get_lagged_counts("actual", 0), join_keys, "left")
        .join(get_lagged_counts("baseline", DAYS_PER_WEEK), join_keys, "left")
        .select(
            *join_keys,
            *(or_zero(name).alias(name) for name in ("actual", "baseline")),
            "forecast",
        )
    )

"""Time series reports on the prediction log.

Each report first aggregates the log by hour or day. Window functions run only on those aggregates,
whose row count depends on the time range rather than the size of the log.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from talante.functions import periods, sketches
from talante.functions.polarity import NEGATIVE, POSITIVE, predicted
from talante.operators.statistics import volume_from_subtotals, compute_subtotals


def volume_over_time(
    log_df: DataFrame, grains: Sequence[str] = periods.GRAINS
) -> DataFrame:
    """Aggregate volume and confidence by `grain`, `period_start` and label in a single scan."""
    hour = periods.period_start(F.col("scored_at"), "hour").alias("hour")
    period_structs = [
        F.struct(
            F.lit(grain).alias("grain"),
            periods.period_start(F.col("hour"), grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        compute_subtotals(_drop_null_timestamps(log_df), hour, "predicted_label")
        .select("*", F.inline(F.array(*period_structs)))
        .groupBy("grain", "period_start", "predicted_label")
        .agg(*volume_from_subtotals())
    )


def net_sentiment_by_day(
    log_df: DataFrame, positive_label: str = POSITIVE, negative_label: str = NEGATIVE
) -> DataFrame:
    """Compute daily and rolling 7-day net sentiment and a running count, filling date gaps."""
    day = F.col("scored_on")
    active_day = F.col("busy_day")
    daily_df = (
        _drop_null_timestamps(log_df)
        .groupBy(periods.utc_date(F.col("scored_at")).alias("busy_day"))
        .agg(
            F.count("*").alias("rows"),
            (
                F.count_if(predicted(positive_label))
                - F.count_if(predicted(negative_label))
            ).alias("net"),
        )
    )
    # Fill date gaps by expanding each active day to cover the missing dates before the next one.
    fill_end = F.coalesce(
        F.lead(active_day).over(Window.orderBy(active_day)) - 1, active_day
    )
    gap_filled_df = (
        daily_df.withColumn("until", fill_end)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.datediff("until", active_day)))
        )
        .withColumn("scored_on", F.date_add(active_day, F.col("offset")))
        .select(
            day,
            F.when(day == active_day, F.col("rows")).otherwise(0).alias("predictions"),
            F.when(day == active_day, F.col("net")).otherwise(0).alias("net"),
        )
    )
    window_7d = _day_range_window(-6, 0)
    sentiment_7d = F.try_divide(
        F.sum("net").over(window_7d), F.sum("predictions").over(window_7d)
    )
    return gap_filled_df.select(
        day,
        "predictions",
        F.try_divide("net", "predictions").alias("net_sentiment"),
        sentiment_7d.alias("net_sentiment_7d"),
        F.sum("predictions")
        .over(_day_range_window(Window.unboundedPreceding, 0))
        .alias("running_total"),
    )


def detect_negative_spikes(
    log_df: DataFrame,
    negative_label: str = NEGATIVE,
    baseline_days: int = 14,
    min_negatives: int = 10,
    min_lift: float = 1.25,
) -> DataFrame:
    """Compute each day's lift in negative share over a trailing baseline and flag any `spike`."""
    baseline_window = _day_range_window(-baseline_days, -1)
    baseline = F.sum("negatives").over(baseline_window) / F.sum("predictions").over(
        baseline_window
    )
    negative_share = F.col("negatives") / F.col("predictions")
    is_spike = (F.col("negatives") >= min_negatives) & (F.round("lift", 6) >= min_lift)
    return (
        _drop_null_timestamps(log_df)
        .groupBy(periods.utc_date(F.col("scored_at")).alias("scored_on"))
        .agg(
            F.count("*").alias("predictions"),
            F.count_if(predicted(negative_label)).alias("negatives"),
        )
        .withColumn("baseline_share", baseline)
        .withColumn("lift", F.try_divide(negative_share, "baseline_share"))
        .withColumn("spike", F.coalesce(is_spike, F.lit(False)))
    )


def gaps(log_df: DataFrame, minutes: int = 60) -> DataFrame:
    """Find gaps longer than `minutes` between consecutive writes.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last write of
    each bucket are needed.
    """
    seconds = minutes * 60
    buckets_df = (
        _drop_null_timestamps(log_df)
        .groupBy(periods.slot(F.col("scored_at"), seconds).alias("slot"))
        .agg(
            F.min("scored_at").alias("gap_end"), F.max("scored_at").alias("last_write")
        )
    )
    return (
        buckets_df.select(
            F.lag("last_write").over(Window.orderBy("slot")).alias("gap_start"),
            "gap_end",
        )
        .withColumn(
            "gap_seconds", periods.seconds_between(F.col("gap_start"), F.col("gap_end"))
        )
        .filter(F.col("gap_seconds") > seconds)
    )


def distinct_texts(log_df: DataFrame) -> DataFrame:
    """Return prediction counts and approximate distinct text counts per day, per week and overall.

    Texts are never shuffled: one sketch is built per day, and these are merged for longer periods.
    """
    day = F.col("day")
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "all": F.lit(None).cast("date"),
    }
    period_structs = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        _drop_null_timestamps(log_df)
        .filter(F.col("text").isNotNull())
        .groupBy(periods.utc_date(F.col("scored_at")).alias("day"))
        .agg(F.count("*").alias("rows"), sketches.sketch(F.col("text")).alias("sketch"))
        .select("rows", "sketch", F.inline(F.array(*period_structs)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("rows").alias("predictions"),
            sketches.estimate_distinct(F.col("sketch")).alias("distinct_texts"),
        )
    )


def completeness_by_day(log_df: DataFrame) -> DataFrame:
    """Count scoring failures (zero confidence) and null fields per day, including null dates."""
    fields = {"text": "text", "label": "predicted_label", "confidence": "confidence"}
    return log_df.groupBy(periods.utc_date(F.col("scored_at")).alias("scored_on")).agg(
        F.count("*").alias("predictions"),
        F.count_if(F.col("confidence") == 0).alias("failures"),
        *[
            F.count_if(F.isnull(column)).alias(f"without_{name}")
            for name, column in fields.items()
        ],
    )


def _drop_null_timestamps(log_df: DataFrame) -> DataFrame:
    return log_df.filter(F.col("scored_at").isNotNull())


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    return Window.orderBy(F.unix_date("scored_on")).rangeBetween(
        start_offset, end_offset
    )

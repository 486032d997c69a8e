"""Detect batches that a non-idempotent sink wrote more than once.

Legacy rows have no batch ID, concurrent writers share timestamps, and identical texts also occur
legitimately. A replay is identified by rows that were written together all recurring after the
same delay, with the same text, predicted label and confidence. Each candidate is scored by how
unlikely it is to occur by chance, and assigned a `grade`:

- 'certain': two or more distinct rows, too rare to recur together by chance. These are purged.
- 'likely': everything written at one time recurs, with two or more distinct but common rows.
- 'undecided': equally significant, but with only one distinct row (possibly a retry) or after a
  long delay (possibly a resubmitted file).

Recurring rows at most `pause_ms` apart form a burst. Two bursts are compared row by row if they are
identical, or if their shared content could qualify for a grade at that delay. A row is therefore
matched to its original however often its content was written in between. Any two large batches
share some common texts, so the overlap is scored inside the join, before the pair is emitted.

Most rows never recur and matter only as background traffic (`crowd`) around those that do, so they
are counted and dropped. The few timestamps that a candidate needs are re-read from the log.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talante.cluster import prepare_lookup, materialize
from talante.functions.vectors import once
from talante.operators.statistics import SUBTOTAL_COLUMNS, compute_subtotals

# The origins of the library's own writers, which never write a batch twice.
EXACTLY_ONCE_ORIGINS = ("stream", "request", "backfill")

_SECOND_MS = 1000
_MINUTE_MS = 60_000
_HOUR_MS = 3_600_000
_DAY_MS = 86_400_000
# Tolerated expected number of false positives graded 'certain' in a whole log.
_FALSE_POSITIVE_RATE = 0.01
# Maximum writes listed per row for pruning candidate pairs. Above this, the pairs are compared.
_MAX_LISTED_WRITES = 64
# In nats. Keeps floating-point summation order from pushing an upper bound below the true value.
_ROUNDING_TOLERANCE = 1e-6
_LOWER_BOUNDS = ("started", "first_started", "min_delay")
_UPPER_BOUNDS = ("ended", "first_ended", "max_delay")
_BOUNDS = (*_LOWER_BOUNDS, *_UPPER_BOUNDS)


@dataclass(frozen=True)
class ReplaySettings:
    """The maximum gap between consecutive writes of a batch, and the maximum restart delay."""

    pause_ms: int = 2
    max_delay_minutes: int = 30


def find_replay_candidates(
    log: DataFrame, settings: ReplaySettings = ReplaySettings()
) -> DataFrame:
    """Return candidate replays with their `grade`, `evidence` in nats and `matched` row count.

    Each candidate spans `started` to `ended`, between `min_delay` and `max_delay` after an original
    that spans `first_started` to `first_ended`. All of these are in milliseconds.
    """
    eligible = _select_eligible_rows(log).drop("prediction_id")
    total, duration = eligible.agg(F.count("*"), F.max("at") - F.min("at")).first()
    total, pause_ms = total or 1, settings.pause_ms
    write_rate = total / (duration or 1)
    min_evidence = math.log(total) - 1
    rarities = prepare_lookup(_compute_rarities(eligible, total))
    bursts = _sessionize_writes(
        _count_recurring_writes(eligible, rarities, pause_ms), pause_ms
    )
    session_pairs = _find_candidate_session_pairs(
        bursts, pause_ms, min_evidence, write_rate, duration or 1
    )
    candidate_pairs = _find_candidate_burst_pairs(
        bursts, materialize(session_pairs), min_evidence, write_rate
    )
    burst_pairs = materialize(
        candidate_pairs.union(_find_identical_bursts(bursts, pause_ms)).distinct()
    )
    delay_penalty = F.log(F.greatest(F.col("min_delay") * write_rate, F.lit(1)))
    runs = (
        _runs(_match_recurring_writes(bursts, burst_pairs, pause_ms), pause_ms)
        .filter(F.col("started") - F.col("first_ended") > 2 * pause_ms)
        .filter(
            (F.col("matched") > 1)
            | (F.col("rarity") - delay_penalty >= math.log(total) / 2)
        )
        .select("family", *_BOUNDS)
    )
    scored = _with_match_counts(materialize(runs), eligible, rarities, pause_ms)
    scored = scored.withColumn("evidence", F.col("rarity") - delay_penalty)

    # More rows around the replay and its original mean more ways to match by chance.
    match_ratio = F.least(F.col("matched") / F.col("crowd"), F.lit(1.0))
    selection_penalty = F.col("crowd") * _binary_entropy(match_ratio)
    evidence = (
        F.col("evidence")
        - (F.col("contents") - 1) * F.log("first_crowd")
        - selection_penalty
    )
    is_full_match = F.col("matched") >= F.greatest("crowd", "first_crowd", F.lit(2))
    is_batch = F.col("varied") & (
        F.col("min_delay") <= settings.max_delay_minutes * _MINUTE_MS
    )
    grade = (
        F.when(
            is_batch & (evidence >= math.log(total / _FALSE_POSITIVE_RATE)), "certain"
        )
        .when(is_batch & is_full_match, "likely")
        .when(is_full_match | (evidence >= min_evidence), "undecided")
    )
    graded = scored.withColumns({"grade": grade, "evidence": evidence}).dropna(
        subset="grade"
    )
    # Common rows from other writers match at similar delays, so penalize a variable delay.
    delay_varies = F.col("min_delay") < F.col("max_delay")
    cost = F.when(delay_varies, -math.log(_FALSE_POSITIVE_RATE)).otherwise(0) - F.col(
        "evidence"
    )
    best_delay_varies = F.min_by(
        delay_varies, F.struct("grade", ~is_full_match, cost, delay_varies)
    )
    graded = graded.withColumn(
        "chosen", best_delay_varies.over(Window.partitionBy("family"))
    )
    graded = graded.filter(delay_varies == F.col("chosen")).drop("family", "chosen")
    # A third copy matches both earlier ones, so keep the best match. Grades rank alphabetically.
    best_match = F.min_by(
        F.struct(*graded.columns), F.struct("grade", "min_delay", "max_delay")
    )
    return graded.groupBy("started").agg(best_match.alias("best")).select("best.*")


def find_duplicate_rows(
    log: DataFrame, replays: DataFrame, settings: ReplaySettings = ReplaySettings()
) -> DataFrame:
    """Return the `prediction_id` of each duplicate in `replays`, with its replay's `started` time.

    Rows from concurrent writers have no counterpart in the original batch and are excluded.
    """
    timestamps = _explode_run_timestamps(replays, settings.pause_ms).select(
        "started", "at", "is_replay", "moment"
    )
    match_keys = ["started", "content", "moment"]
    nearby_rows = _select_eligible_rows(log).join(prepare_lookup(timestamps), "at")
    nearby_rows = materialize(
        nearby_rows.select(*match_keys, "is_replay", "prediction_id")
    )
    counts = nearby_rows.groupBy(*match_keys).agg(
        F.count_if("is_replay").alias("again"),
        F.count_if(~F.col("is_replay")).alias("originals"),
    )
    # Identical rows only need to share a window partition when some of them will be kept.
    salt = F.when(F.col("again") <= F.col("originals"), F.col("prediction_id"))
    row_number = F.row_number().over(
        Window.partitionBy(*match_keys, salt).orderBy("prediction_id")
    )
    return (
        nearby_rows.filter("is_replay")
        .join(prepare_lookup(counts.filter("originals > 0")), match_keys)
        .withColumn("place", row_number)
        .filter("place <= originals")
        .groupBy("prediction_id")
        .agg(F.min("started").alias("started"))
    )


def build_replay_audit(
    log: DataFrame, settings: ReplaySettings = ReplaySettings()
) -> DataFrame:
    """Report replayed batches and their effect on the statistics, with four values of `scope`.

    'batch': a certain or likely replay, with `first_written_at`, `replayed_at` and its duplicate
    count as `surplus`. 'undecided': the same for a candidate that is not counted as a replay.
    'label' and 'log': the `predictions` per label or overall, their `surplus`, the `inflation`
    over the deduplicated count, and the mean confidence before and after deduplication.
    """
    candidates = materialize(find_replay_candidates(log, settings))
    is_counted = F.col("grade") != "undecided"
    duplicates = materialize(
        find_duplicate_rows(log, candidates.filter(is_counted), settings)
    )
    batches = candidates.join(
        duplicates.groupBy("started").count(), "started", "left"
    ).select(
        F.when(is_counted, "batch").otherwise("undecided").alias("scope"),
        F.timestamp_millis("first_started").alias("first_written_at"),
        F.timestamp_millis("started").alias("replayed_at"),
        F.coalesce("count", "matched").alias("surplus"),
        "grade",
        "evidence",
    )
    duplicate_ids = prepare_lookup(
        duplicates.select("prediction_id", F.lit(True).alias("replayed"))
    )
    flagged = log.join(duplicate_ids, "prediction_id", "left").fillna(
        {"replayed": False}
    )
    logged = {name: F.sum(name) for name in SUBTOTAL_COLUMNS}
    deduped = {
        name: F.sum(F.when(~F.col("replayed"), F.col(name)))
        for name in SUBTOTAL_COLUMNS
    }
    duplicate_count = logged["predictions"] - deduped["predictions"]
    impact = (
        compute_subtotals(flagged, "predicted_label", "replayed")
        .rollup("predicted_label")
        .agg(
            F.when(F.grouping("predicted_label") == 0, "label")
            .otherwise("log")
            .alias("scope"),
            logged["predictions"].alias("predictions"),
            duplicate_count.alias("surplus"),
            F.try_divide(duplicate_count, deduped["predictions"]).alias("inflation"),
            F.try_divide(logged["confidence_sum"], logged["confidences"]).alias(
                "avg_confidence"
            ),
            F.try_divide(deduped["confidence_sum"], deduped["confidences"]).alias(
                "true_confidence"
            ),
        )
    )
    return batches.unionByName(impact, allowMissingColumns=True)


def _select_eligible_rows(log: DataFrame) -> DataFrame:
    """Select the ID, `content` hash and epoch milliseconds `at` of rows that may be replays."""
    if "origin" in log.columns:
        log = log.filter(
            F.col("origin").isNull() | ~F.col("origin").isin(*EXACTLY_ONCE_ORIGINS)
        )
    # Serialize to JSON first: a plain hash skips nulls and cannot tell which column was null.
    content_hash = F.xxhash64(
        F.to_json(F.struct("text", "predicted_label", "confidence"))
    )
    return log.dropna(subset="scored_at").select(
        "prediction_id",
        content_hash.alias("content"),
        F.unix_millis("scored_at").alias("at"),
    )


def _compute_rarities(eligible: DataFrame, total: int) -> DataFrame:
    """Compute `rarity` (surprisal in nats) for each `content` seen at multiple timestamps."""
    return (
        eligible.groupBy("content")
        .agg(F.count("*").alias("ever"), (F.min("at") < F.max("at")).alias("recurs"))
        .filter("recurs")
        .select("content", F.log(total / (F.col("ever") - 1)).alias("rarity"))
    )


def _with_rarity(eligible: DataFrame, rarities: DataFrame) -> DataFrame:
    """Add `rarity`. Both it and `content` are null for content seen at only one timestamp."""
    content = F.when(F.isnotnull("rarity"), F.col("content"))
    return eligible.join(rarities, "content", "left").withColumn("content", content)


def _filter_by_keys(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Semi-join `rows` to the single-column `keys_df` on `key`. Small key sets avoid a shuffle."""
    return rows.join(prepare_lookup(keys_df.toDF(key).distinct()), key, "left_semi")


def _count_recurring_writes(
    eligible: DataFrame, rarities: DataFrame, pause_ms: int
) -> DataFrame:
    """Count `rows` per recurring `content` and timestamp `at`, partitioned by `minute`.

    `crowd` counts all rows within `pause_ms`, and `recurs` is true if all of them recur.
    """
    ts = F.col("at")
    minutes = F.sequence(
        *[F.floor(bound / _MINUTE_MS) for bound in (ts - pause_ms, ts + pause_ms)]
    )
    window = (
        Window.partitionBy("minute").orderBy("at").rangeBetween(-pause_ms, pause_ms)
    )
    nearby_count = F.sum("rows").over(window)
    all_recur = F.every(F.isnotnull("rarity")).over(window)
    return (
        _with_rarity(eligible, rarities)
        .withColumn("minute", F.explode(minutes))
        .repartition("minute")
        .groupBy("minute", "at", "content", "rarity")
        .agg(F.count("*").alias("rows"))
        .withColumns({"crowd": nearby_count, "recurs": all_recur})
        .filter(F.isnotnull("rarity") & (F.col("minute") == F.floor(ts / _MINUTE_MS)))
    )


def _sessionize_writes(writes: DataFrame, pause_ms: int) -> DataFrame:
    """Add each write's burst bounds (`burst` to `until`) and session bounds, in milliseconds.

    A session groups bursts at most `2 * pause_ms` apart and spans `stretch` to `stretch_until`.
    """
    session_specs = [
        ("burst", "until", pause_ms),
        ("stretch", "stretch_until", 2 * pause_ms),
    ]
    for start_col, end_col, gap_ms in session_specs:
        writes = _with_session_bounds(
            writes, "at", "at", gap_ms, "minute", names=(start_col, end_col)
        )
    partial_sessions = writes = materialize(writes.drop("minute"))
    for start_col, end_col, gap_ms in session_specs:
        # Only partial sessions at a minute boundary need merging, at most two per minute.
        padded_start = F.col(start_col) - gap_ms
        padded_end = F.col(end_col) + gap_ms
        at_boundary = partial_sessions.filter(
            F.floor(padded_start / _MINUTE_MS) < F.floor(padded_end / _MINUTE_MS)
        )
        merged = _with_session_bounds(
            at_boundary.select(start_col, end_col).distinct(),
            start_col,
            end_col,
            gap_ms,
            names=("from", "to"),
        )
        writes = (
            writes.join(prepare_lookup(merged.drop(end_col)), start_col, "left")
            .withColumns(
                {
                    start_col: F.coalesce("from", start_col),
                    end_col: F.coalesce("to", end_col),
                }
            )
            .drop("from", "to")
        )
    return writes


def _with_session_bounds(
    rows: DataFrame,
    start_col: str,
    end_col: str,
    gap_ms: int,
    *partition_cols: str,
    names: tuple[str, str],
) -> DataFrame:
    """Sessionize intervals at most `gap_ms` apart, adding the session start and end as `names`."""
    session_window = Window.partitionBy(*partition_cols, "chain")
    bounds = F.min(start_col).over(session_window), F.max(end_col).over(session_window)
    sessionized = rows.withColumn(
        "chain", _session_id(start_col, end_col, gap_ms, *partition_cols)
    )
    return sessionized.withColumns(dict(zip(names, bounds))).drop("chain")


def _find_candidate_session_pairs(
    bursts: DataFrame,
    pause_ms: int,
    min_evidence: float,
    write_rate: float,
    duration_ms: int,
) -> DataFrame:
    """Find session pairs (`stretch`, `first_stretch`) whose overlap could reach `min_evidence`.

    A run's delay may drift by `pause_ms` per write, so its original lies in a session of bursts at
    most `2 * pause_ms` apart. Sessions are joined on a run's rarest content, and only within the
    maximum delay (`reach`) that it and all more common content could support on both the replay
    side and the original side.
    """

    def compute_max_delay(
        writes: Column, rarity_sum: Column, crowd: Column, first_crowd: Column
    ) -> Column:
        evidence = (
            F.least(rarity_sum, _evidence_upper_bound(writes, crowd, first_crowd))
            + _ROUNDING_TOLERANCE
        )
        return _max_plausible_delay(evidence - min_evidence, write_rate, duration_ms)

    writes = F.col("listed")
    rarity_sum = F.col("weight")
    crowd = F.col("crowd")
    max_delays = F.struct(
        compute_max_delay(writes, rarity_sum, crowd, F.lit(1)).alias("reach"),
        compute_max_delay(writes, rarity_sum, F.lit(1), crowd).alias("first_reach"),
    )
    is_long = F.col("stretch_until") - F.col("stretch") > 2 * pause_ms
    can_match_earlier = F.col("since") <= F.col("reach")
    can_match_later = F.col("ahead") <= F.col("first_reach")
    can_match_self = is_long & F.isnotnull("reach")
    contents = materialize(
        _rank_contents(bursts, min_evidence)
        .select("*", F.inline(F.array(max_delays)))
        .dropna("all", subset=["reach", "first_reach"])
        .transform(_with_recurrence_gaps)
        .filter(can_match_earlier | can_match_later | can_match_self)
    )

    # Size the range join's time buckets by the maximum delay, so common texts only join nearby.
    bucket_width = F.pow(16, F.ceil(F.log(16.0, "reach")))
    replays = contents.filter(can_match_earlier).withColumn("width", bucket_width)
    bounds = F.col("stretch") - F.floor("reach"), F.col("stretch")
    buckets = F.sequence(*[F.floor(bound / F.col("width")) for bound in bounds])
    original_expr = "struct(stretch, stretch_until, first_reach AS reach, listed, weight, crowd) AS first"
    originals = (
        contents.filter(can_match_later)
        .selectExpr("content", "ahead", original_expr)
        .join(prepare_lookup(replays.select("content", "width").distinct()), "content")
        .filter("ahead <= width")
        .withColumn("cell", F.floor(F.col("first.stretch_until") / F.col("width")))
    )
    shared_writes = F.when(F.isnull("listed"), F.col("first.listed")).otherwise(
        F.filter(
            "listed",
            lambda write: F.isnull("first.listed")
            | F.exists(
                "first.listed", lambda original: original.content == write.content
            ),
        )
    )
    pair_max_delay = compute_max_delay(
        shared_writes, F.least(rarity_sum, "first.weight"), crowd, F.col("first.crowd")
    )
    gap = F.col("stretch") - F.col("first.stretch_until")
    return (
        replays.withColumn("cell", F.explode(buckets))
        .join(originals, ["content", "width", "cell"])
        .filter(
            F.when(
                gap.between(1, F.least("reach", "first.reach")), gap <= pair_max_delay
            )
        )
        .selectExpr("stretch", "first.stretch AS first_stretch")
        .union(contents.filter(can_match_self).select("stretch", "stretch"))
        .distinct()
    )


def _with_recurrence_gaps(contents: DataFrame) -> DataFrame:
    """Add lower bounds on the gaps to a content's previous (`since`) and next (`ahead`) session.

    The window is partitioned by day to limit skew from common content, so all content is assumed
    to occur at every midnight too. A session that crosses midnight has rows in both days.
    """
    start = F.col("stretch")
    end = F.col("stretch_until")
    midnight = F.col("day") * _DAY_MS
    window = Window.partitionBy("content", "day").orderBy("stretch")
    previous_gap = start - F.coalesce(F.lag(end).over(window), midnight)
    next_gap = F.coalesce(F.lead(start).over(window), midnight + _DAY_MS) - end
    days = F.explode(F.sequence(F.floor(start / _DAY_MS), F.floor(end / _DAY_MS)))
    by_day = contents.withColumn("day", days)
    return by_day.withColumns({"since": previous_gap, "ahead": next_gap}).drop("day")


def _rank_contents(bursts: DataFrame, min_weight: float) -> DataFrame:
    """For each `content` in a session, collect its writes and all more common ones as `listed`.

    `weight` is the sum of their rarities. The list is null above `_MAX_LISTED_WRITES` writes.
    `crowd` is a lower bound on the number of rows around any run in the session.
    """
    session_window = Window.partitionBy("stretch")
    rarity_window = session_window.orderBy("rarity", "content", "at")
    cumulative_window = rarity_window.rowsBetween(Window.unboundedPreceding, 0)
    within_limit = F.col("place") <= _MAX_LISTED_WRITES
    writes = F.collect_list(
        F.when(within_limit, F.struct("content", "rarity", "rows"))
    ).over(cumulative_window)
    return (
        bursts.withColumn("place", F.row_number().over(rarity_window))
        .select(
            "content",
            "stretch",
            "stretch_until",
            F.min("crowd").over(session_window).alias("crowd"),
            F.sum("rarity").over(cumulative_window).alias("weight"),
            F.when(within_limit, writes).alias("listed"),
            F.lead("content").over(rarity_window).alias("next"),
        )
        .filter(
            ~F.col("content").eqNullSafe(F.col("next"))
            & (F.col("weight") >= min_weight)
        )
        .drop("next")
    )


def _evidence_upper_bound(
    sorted_writes: Column, crowd: Column, first_crowd: Column
) -> Column:
    """Bound the evidence of any run drawn from `sorted_writes`, ordered most common first.

    `crowd` and `first_crowd` are the minimum row counts around the replay and its original. The
    per-row selection penalty is lowest when all rows match. Each additional content is also
    penalized by the log of the original's row count, which is at least the content count so far.
    """

    def content_penalty(contents: Column) -> Column:
        return (contents - 1) * F.log(F.greatest(first_crowd, contents))

    def compute_bound(writes: Column) -> Column:
        row_count = F.aggregate(
            writes, F.lit(0.0), lambda rows, write: rows + write["rows"]
        )
        match_ratio = F.least(row_count / crowd, F.lit(1.0))
        return once(
            once(match_ratio, lambda p: _binary_entropy(p) / p),
            lambda row_penalty: sum_gains(writes, row_penalty),
        )

    def sum_gains(writes: Column, row_penalty: Column) -> Column:
        def compute_gain(write: Column, rank: Column) -> Column:
            marginal_gain = F.greatest(
                write.rarity
                - row_penalty
                - content_penalty(rank + 1)
                + content_penalty(rank),
                F.lit(0.0),
            )
            return F.when(rank == 0, write.rarity - row_penalty).otherwise(
                marginal_gain
            )

        return F.aggregate(
            F.transform(F.reverse(writes), compute_gain),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    return once(sorted_writes, compute_bound)


def _binary_entropy(p: Column) -> Column:
    return -p * F.log(p) - F.coalesce((1 - p) * F.log1p(-p), F.lit(0))


def _max_plausible_delay(
    excess_evidence: Column, write_rate: float, max_ms: float = 2.0**63
) -> Column:
    """Return the delay whose penalty cancels out `excess_evidence`, or null if that is negative."""
    return F.when(
        excess_evidence >= 0,
        F.least(F.exp(excess_evidence) / write_rate + 1, F.lit(max_ms)),
    )


def _find_candidate_burst_pairs(
    bursts: DataFrame, session_pairs: DataFrame, min_evidence: float, write_rate: float
) -> DataFrame:
    """Find (`burst`, `first_burst`) pairs in `session_pairs` that could share a significant run.

    A run's evidence is at most the summed rarity of its rarest content and all more common content
    in the burst, minus the log of the intervening row count. This gives each content a maximum
    delay (`reach`), beyond which only rarer content can make a run significant.
    """
    session_ids = session_pairs.select(F.explode(F.array("stretch", "first_stretch")))
    rarity_sum = F.sum("rarity").over(
        Window.partitionBy("burst").orderBy("rarity", "content")
    )
    candidates = materialize(
        _filter_by_keys(bursts, "stretch", session_ids)
        .withColumn(
            "reach", _max_plausible_delay(rarity_sum - min_evidence, write_rate)
        )
        .dropna(subset="reach")
        .select("stretch", "content", "burst", "until", "reach")
        .distinct()
    )
    originals = candidates.selectExpr(
        "stretch AS first_stretch", "content", "struct(burst, until, reach) AS first"
    )
    return (
        candidates.join(session_pairs, "stretch")
        .join(originals, ["first_stretch", "content"])
        .filter("burst - first.until BETWEEN 0 AND least(reach, first.reach)")
        .selectExpr("burst", "first.burst AS first_burst")
        .union(candidates.select("burst", "burst"))
    )


def _find_identical_bursts(bursts: DataFrame, pause_ms: int) -> DataFrame:
    """Pair each multi-row `burst` with the latest identical `first_burst` per timing pattern.

    Older bursts with the same timing would give the same match at a longer delay. Windows are
    partitioned by hour to limit skew, and the latest earlier burst is carried into each hour.
    """
    offset = F.col("at") - F.col("burst")
    # Single-millisecond bursts can be filtered per write, before the aggregation.
    fingerprints = materialize(
        bursts.filter("burst < until OR (crowd > 1 AND recurs)")
        .repartition("burst")
        .groupBy("burst", "until", "content")
        .agg(
            F.sum("rows").alias("rows"),
            F.every("recurs").alias("recurs"),
            F.bit_xor(F.xxhash64(offset, "rows")).alias("timing"),
        )
        .groupBy("burst", "until")
        .agg(
            F.sum("rows").alias("size"),
            F.every("recurs").alias("recurs"),
            F.bit_xor(F.xxhash64("content", "rows")).alias("fingerprint"),
            F.bit_xor(F.xxhash64("content", "timing")).alias("timing"),
        )
        .filter("size > 1 AND recurs")
    )
    match_keys = ["fingerprint", "timing"]
    originals = fingerprints.selectExpr(
        *match_keys, f"until + {2 * pause_ms + 1} AS at", "burst AS offered"
    )
    probes = fingerprints.selectExpr("fingerprint", "burst", "burst AS at")
    events = (
        probes.join(fingerprints.select(*match_keys).distinct(), "fingerprint")
        .unionByName(originals, allowMissingColumns=True)
        .withColumn("hour", F.floor(F.col("at") / _HOUR_MS))
    )
    preceding_hours = (
        Window.partitionBy(*match_keys)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_before_hour = (
        events.groupBy(*match_keys, "hour")
        .agg(F.max("offered").alias("offered"))
        .select(
            *match_keys, "hour", F.max("offered").over(preceding_hours).alias("earlier")
        )
    )
    latest_in_hour = F.max("offered").over(
        Window.partitionBy(*match_keys, "hour").orderBy("at")
    )
    return (
        events.join(latest_before_hour, [*match_keys, "hour"])
        .select("burst", F.coalesce(latest_in_hour, "earlier").alias("first_burst"))
        .dropna()
    )


def _match_recurring_writes(
    bursts: DataFrame, burst_pairs: DataFrame, pause_ms: int
) -> DataFrame:
    """Join the writes of each burst pair on content, returning each match as a single-write run."""
    writes = _filter_by_keys(
        bursts, "burst", burst_pairs.select(F.explode(F.array("burst", "first_burst")))
    )
    originals = writes.selectExpr(
        "burst AS first_burst", "content", "struct(at, rows) AS first"
    )
    delay = F.col("at") - F.col("first.at")
    return (
        writes.join(burst_pairs, "burst")
        .join(originals, ["first_burst", "content"])
        .filter(delay > 2 * pause_ms)
        .withColumns(dict.fromkeys(("started", "ended"), F.col("at")))
        .withColumns(dict.fromkeys(("first_started", "first_ended"), F.col("first.at")))
        .withColumns(dict.fromkeys(("min_delay", "max_delay"), delay))
        .select(*_BOUNDS, "rarity", F.least("rows", "first.rows").alias("matched"))
    )


def _runs(recurrences: DataFrame, pause_ms: int) -> DataFrame:
    """Build constant-delay runs, plus one merged run per `family` of runs with similar delays."""
    run = F.struct(*_BOUNDS, "matched", "rarity")
    # Merge within one-second buckets, then within shifted buckets to rejoin runs that were split.
    runs, shifts = recurrences, (0, _SECOND_MS // 2)
    for shift in shifts:
        runs = _merge_runs(runs, shift, pause_ms, 0)
    runs = runs.withColumn("members", F.array(run))
    members = F.flatten(F.collect_list("members")).alias("members")
    for shift in shifts:
        runs = _merge_runs(runs, shift, pause_ms, pause_ms, members)
    family_runs = F.when(
        F.size("members") > 1, F.array_append("members", run)
    ).otherwise(F.col("members"))
    return runs.select(
        F.struct("started", "min_delay").alias("family"), F.inline(family_runs)
    )


def _merge_runs(
    runs: DataFrame,
    shift_ms: int,
    pause_ms: int,
    drift_ms: int,
    *extra_aggregates: Column,
) -> DataFrame:
    """Merge consecutive runs in each one-second bucket with delays at most `drift_ms` apart."""
    return (
        runs.withColumn("second", F.floor((F.col("started") + shift_ms) / _SECOND_MS))
        .withColumn("delay", _session_id("min_delay", "max_delay", drift_ms, "second"))
        .withColumn("run", _session_id("started", "ended", pause_ms, "second", "delay"))
        .groupBy("second", "delay", "run")
        .agg(
            *[F.min(name).alias(name) for name in _LOWER_BOUNDS],
            *[F.max(name).alias(name) for name in _UPPER_BOUNDS],
            *[F.sum(name).alias(name) for name in ("matched", "rarity")],
            *extra_aggregates,
        )
        .drop("second", "delay", "run")
    )


def _session_id(
    start_col: str, end_col: str, gap_ms: int, *partition_cols: str
) -> Column:
    """Return a session ID shared by consecutive intervals at most `gap_ms` apart."""
    window = Window.partitionBy(*partition_cols).orderBy(start_col)
    previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.count_if(F.col(start_col) - previous_end > gap_ms).over(window)


def _explode_run_timestamps(runs: DataFrame, pause_ms: int) -> DataFrame:
    """Emit each millisecond `at` within `pause_ms` of a run (`is_replay`) or of its original.

    A row and its counterpart share the same `moment`. For variable-delay runs it is always 0.
    """
    unpivot_expr = "stack(2, true, started, ended, false, first_started, first_ended) AS (is_replay, a, b)"
    original_ts = F.col("at") - F.when(
        F.col("is_replay"), F.col("min_delay")
    ).otherwise(0)
    aligned_ts = F.when(
        F.col("min_delay") == F.col("max_delay"), original_ts
    ).otherwise(0)
    return (
        runs.selectExpr("*", unpivot_expr)
        .withColumn(
            "at", F.explode(F.sequence(F.col("a") - pause_ms, F.col("b") + pause_ms))
        )
        .withColumn("moment", aligned_ts)
        .drop("a", "b")
    )


def _with_match_counts(
    runs: DataFrame, eligible: DataFrame, rarities: DataFrame, pause_ms: int
) -> DataFrame:
    """Add match statistics and the row counts around each run (`crowd`) and its original."""
    timestamps = _explode_run_timestamps(runs, pause_ms)
    nearby_rows = _with_rarity(
        _filter_by_keys(eligible, "at", timestamps.select("at")), rarities
    )
    match_count = F.when(
        F.isnotnull("content"), F.least("again", "originals")
    ).otherwise(0)
    is_shared = match_count > 0
    shared_content = F.when(is_shared, F.col("content"))
    return (
        timestamps.join(nearby_rows, "at")
        .groupBy(*runs.columns, "content", "rarity", "moment")
        .agg(
            F.count_if("is_replay").alias("again"),
            F.count_if(~F.col("is_replay")).alias("originals"),
        )
        .groupBy(*runs.columns)
        .agg(
            F.sum("again").alias("crowd"),
            F.sum("originals").alias("first_crowd"),
            F.sum(match_count).alias("matched"),
            F.count(shared_content).alias("contents"),
            F.sum(F.when(is_shared, F.col("rarity"))).alias("rarity"),
            (F.min(shared_content) < F.max(shared_content)).alias("varied"),
        )
    )

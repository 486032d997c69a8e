"""Remove replayed batches from the prediction log."""

from talante.cluster import prepare_lookup
from talante.operators.replays import (
    ReplaySettings,
    find_replay_candidates,
    find_duplicate_rows,
)
from talante.sources.prediction_log import PredictionLog


def purge_replays(
    log: PredictionLog, archive_path: str, settings: ReplaySettings = ReplaySettings()
) -> None:
    """Move the rows of confirmed replays from the log to a new archive table, so no data is lost.

    Candidates graded below `certain` stay in the log and are reported by the audit.
    """
    log_df = log.read()
    confirmed_df = find_replay_candidates(log_df, settings).filter("grade = 'certain'")
    duplicate_ids_df = prepare_lookup(
        find_duplicate_rows(log_df, confirmed_df, settings).select("prediction_id")
    )
    log_df.join(duplicate_ids_df, "prediction_id", "left_semi").write.parquet(
        archive_path
    )
    log.remove(duplicate_ids_df)

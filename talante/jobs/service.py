"""The main job: load or train a model, then start the scoring stream."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from talante.jobs.training import TrainingSettings, fit_on_corpus
from talante.sources.model_store import ModelStore
from talante.sources.prediction_log import PredictionLog
from talante.streaming.scoring import score_csv_folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Locations:
    """Input and output paths for the job."""

    corpus: str
    model: str
    input: str
    checkpoint: str
    log: str


def train_and_stream(
    spark: SparkSession,
    locations: Locations,
    settings: TrainingSettings = TrainingSettings(),
    files_per_batch: int = 1,
    keep_watching: bool = False,
    follow_model: bool = False,
) -> PredictionLog:
    """Load the saved model, or train and save one, then score the input directory into the log.

    Returns once all pending files are processed, unless `keep_watching` is set. A restart neither
    retrains nor scores a file twice. With `follow_model`, the stream switches to a newly saved
    model at the next micro-batch.
    """
    store = ModelStore(spark, locations.model)
    model, was_trained = store.load_or_train(
        lambda: fit_on_corpus(spark, locations.corpus, settings)
    )
    logger.info(
        "%s model version %d", "Trained" if was_trained else "Loaded", model.version
    )
    log = PredictionLog(spark, locations.log)
    scorer = store if follow_model else model
    job = score_csv_folder(locations.input, scorer, log, files_per_batch)
    if keep_watching:
        job.start(locations.checkpoint).awaitTermination()
    else:
        job.drain(locations.checkpoint)
    return log

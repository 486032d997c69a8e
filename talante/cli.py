"""The command line. Master, memory and the shared folder come from the Spark configuration."""

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talante import session
from talante.cluster import create_small_df, spread
from talante.functions.stop_words import spanish_stop_words
from talante.jobs import exchange, purging, scoring, service, training
from talante.jobs.dashboard import Dashboard
from talante.jobs.monitoring import LogMonitors
from talante.operators import listing, statistics
from talante.operators.classifier import DEFAULT_SMOOTHING
from talante.operators.features import DEFAULT_WIDTH, Featurizer
from talante.operators.portable import to_pipeline
from talante.plans.catalog import get_all_queries
from talante.sources import documents, requests
from talante.sources.corpus import ColumnNames
from talante.sources.model_store import ModelStore
from talante.sources.prediction_log import PredictionLog
from talante.sources.tables import SCHEMAS

_PATHS = {
    "corpus": "CSV file or folder, or a .parquet table of examples or of whole CSV files",
    "model": "folder of the saved model",
    "input": "folder to watch for CSV files",
    "checkpoint": "folder in which the stream records its progress",
    "log": "folder of the prediction log",
    "texts": "Parquet table with a text column",
    "requests": "Parquet table of request_id, received_at and body",
    "dump": "file or folder of JSON lines; later file names win",
    "data": "folder with one <name>.parquet per table",
    "output": "folder to write to",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("talante").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or session.create_builder().getOrCreate(), args
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train on a corpus and save the model in place of any earlier one."""
    model = training.train(spark, args.corpus, args.model, _training_settings(args))
    _print_json_lines(model.describe(spark), len(model.labels))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Load or train the model, then score CSV files into the log as they land."""
    locations = service.Locations(
        args.corpus, args.model, args.input, args.checkpoint, args.log
    )
    service.train_and_stream(
        spark,
        locations,
        _training_settings(args),
        args.files_per_batch,
        keep_watching=not args.once,
        follow_model=args.follow_model,
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Score a table of texts into the log."""
    texts = spread(spark.read.parquet(args.texts))
    model = ModelStore(spark, args.model).load()
    scoring.backfill(texts, model, PredictionLog(spark, args.log), args.name)


def _answer(spark: SparkSession, args: Namespace) -> None:
    """Answer a table of JSON requests, logging the accepted ones."""
    captured = spark.read.schema(SCHEMAS["scoring_requests"]).parquet(args.requests)
    _build_responses(captured, args, args.name).write.parquet(args.output)


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Score the texts on the command line, log them and print the answers."""
    bodies = [
        (at, json.dumps({requests.TEXT_KEY: text})) for at, text in enumerate(args.text)
    ]
    captured = create_small_df(spark, bodies, "request_id bigint, body string")
    responses = _build_responses(
        captured.withColumn("received_at", F.current_timestamp()), args
    )
    _print_json_lines(responses.orderBy("request_id").drop("request_id"), len(bodies))


def _latest(spark: SparkSession, args: Namespace) -> None:
    """Print the newest predictions as JSON lines."""
    newest = listing.latest(
        PredictionLog(spark, args.log).records(), args.limit, args.label
    )
    for (line,) in (
        newest.orderBy("list_position").select(documents.json_line()).take(args.limit)
    ):
        print(line)


def _list(spark: SparkSession, args: Namespace) -> None:
    """Write all matching predictions, numbered from the newest, as Parquet."""
    listing.list_predictions(
        PredictionLog(spark, args.log).records(), args.label
    ).write.parquet(args.output)


def _stats(spark: SparkSession, args: Namespace) -> None:
    """Print the total, the predictions per sentiment and the mean confidence."""
    _print_json_lines(
        statistics.summarize_predictions(PredictionLog(spark, args.log).records()), 1
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the log as JSON lines."""
    exchange.export_json(PredictionLog(spark, args.log).records(), args.output)


def _import(spark: SparkSession, args: Namespace) -> None:
    """Upsert a document store's dump into the log, writing its invalid lines to the output."""
    lines = documents.read_dump(spark, args.dump)
    exchange.import_dump(lines, PredictionLog(spark, args.log), args.output)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Arrange the log by day, and print the folders that it no longer needs."""
    log = PredictionLog(spark, args.log)
    log.compact()
    for path in log.superseded():
        print(path)


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Move the batches that were certainly written twice from the log to the output."""
    purging.purge_replays(PredictionLog(spark, args.log), args.output)


def _rescore(spark: SparkSession, args: Namespace) -> None:
    """Replace every stored verdict by that of the saved model."""
    scoring.rescore(
        PredictionLog(spark, args.log), ModelStore(spark, args.model).load()
    )


def _share(spark: SparkSession, args: Namespace) -> None:
    """Write the saved model as a plain MLlib pipeline, which any Spark job can load."""
    to_pipeline(ModelStore(spark, args.model).load()).save(args.output)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard's tables and print their folder, which is the same every time."""
    rows = PredictionLog(spark, args.log).read()
    print(Dashboard(spark, args.output).refresh(rows, with_log=args.with_log))


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Add the log's new rows to its running statistics, alerts and board, and show them."""
    monitors = LogMonitors(PredictionLog(spark, args.log), args.output)
    monitors.catch_up()
    for name, table in monitors.read().items():
        print(name)
        table.show(truncate=60)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query. Writes Parquet if given an output, else shows the first rows."""
    result = get_all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _build_responses(
    captured: DataFrame, args: Namespace, name: str | None = None
) -> DataFrame:
    spark = captured.sparkSession
    model = ModelStore(spark, args.model).load()
    return scoring.answer_requests(
        captured, model, PredictionLog(spark, args.log), name
    )


def _print_json_lines(rows: DataFrame, count: int) -> None:
    for row in rows.take(count):
        print(json.dumps(row.asDict(), ensure_ascii=False))


def _training_settings(args: Namespace) -> training.TrainingSettings:
    if args.stop_words:
        stop_words = Path(args.stop_words).read_text(encoding="utf-8").split()
    else:
        stop_words = spanish_stop_words()
    featurizer = Featurizer(stop_words, args.width, word_pairs=args.word_pairs)
    columns = ColumnNames(args.text_column, args.label_column)
    return training.TrainingSettings(featurizer, args.smoothing, columns)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="talante", description="Sentiment classification on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *paths: str) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in paths:
            added.add_argument(
                f"--{name}", required=True, metavar="PATH", help=_PATHS[name]
            )
        return added

    stream = command(_stream, "corpus", "model", "input", "checkpoint", "log")
    stream.add_argument("--files-per-batch", type=_positive, default=1)
    stream.add_argument(
        "--once", action="store_true", help="stop when the waiting files are done"
    )
    stream.add_argument(
        "--follow-model", action="store_true", help="switch to newly saved models"
    )
    for trains in (stream, command(_train, "corpus", "model")):
        trains.add_argument(
            "--stop-words", metavar="FILE", help="one per line; default Spanish"
        )
        trains.add_argument(
            "--width", type=_positive, default=DEFAULT_WIDTH, help="hash buckets"
        )
        trains.add_argument("--smoothing", type=float, default=DEFAULT_SMOOTHING)
        trains.add_argument(
            "--word-pairs", action="store_true", help="also count word pairs"
        )
        trains.add_argument("--text-column", default=ColumnNames.text)
        trains.add_argument("--label-column", default=ColumnNames.label)

    command(_predict, "model", "log").add_argument("text", nargs="+")
    backfill = command(_backfill, "texts", "model", "log")
    for appends in (backfill, command(_answer, "requests", "model", "log", "output")):
        appends.add_argument(
            "--name", help="a second run under the same name logs nothing"
        )

    latest = command(_latest, "log")
    latest.add_argument("--limit", type=_positive, default=100)
    for lists in (latest, command(_list, "log", "output")):
        lists.add_argument("--label", help="only this sentiment")

    command(_stats, "log")
    dashboard = command(_dashboard, "log", "output")
    dashboard.add_argument(
        "--with-log", action="store_true", help="also publish all predictions"
    )
    command(_monitor, "log", "output")
    command(_export, "log", "output")
    command(_import, "dump", "log", "output")
    command(_compact, "log")
    command(_purge, "log", "output")
    command(_rescore, "log", "model")
    command(_share, "model", "output")
    query = command(_query, "data")
    query.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("--output", metavar="PATH", help=_PATHS["output"])
    return parser


def _positive(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)

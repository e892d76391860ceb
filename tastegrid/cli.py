"""Train, serve and inspect rating models from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from tastegrid.operators.audit import build_file_report, require_loadable
from tastegrid.plans.catalog import JOBS
from tastegrid.recommender import Recommender
from tastegrid.session import build_session
from tastegrid.settings import DEFAULT_SETTINGS, Settings
from tastegrid.sources.exports import write_predictions
from tastegrid.sources.ingest import ingest_files
from tastegrid.sources.models import load_settings
from tastegrid.sources.output import Output
from tastegrid.sources.store import Store
from tastegrid.sources.text import (
    parse_ratings,
    read_lines,
    read_ratings,
    read_requests,
)

Arguments = argparse.Namespace


def train(spark: SparkSession, args: Arguments) -> None:
    """Train on rating files batch by batch and print the learning curve."""
    recommender = _create_recommender(spark, args)
    curve = recommender.train_from_files(
        args.files, args.batches, args.warm_up, args.batch_size
    )
    for point in curve.orderBy("batch_no").toLocalIterator():
        print(f"{point.batch_no}\t{point.rmse}")


def watch(spark: SparkSession, args: Arguments) -> None:
    """Train on the rating files that appear in a folder."""
    _create_recommender(spark, args).train_on_files(
        args.inbox, **_trigger_options(args)
    ).awaitTermination()


def refine(spark: SparkSession, args: Arguments) -> None:
    """Run more passes over a model's stored ratings."""
    _load_trained_recommender(spark, args).refine(args.epochs)


def rmse(spark: SparkSession, args: Arguments) -> None:
    """Print a model's error on rating files."""
    print(_load_trained_recommender(spark, args).rmse(read_ratings(spark, args.files)))


def predict(spark: SparkSession, args: Arguments) -> None:
    """Answer request files."""
    recommender = _load_trained_recommender(spark, args)
    requests = read_requests(spark, args.files)
    write_predictions(recommender.predict(requests, args.cold_start), args.output)


def serve(spark: SparkSession, args: Arguments) -> None:
    """Answer the request files that appear in a folder, always with the newest model."""
    recommender = Recommender(spark, args.model)
    query = recommender.predict_on_files(
        args.inbox, args.output, args.cold_start, **_trigger_options(args)
    )
    query.awaitTermination()


def export_factors(spark: SparkSession, args: Arguments) -> None:
    """Write a model's vectors as text and as a table."""
    _load_trained_recommender(spark, args).export_factors(args.output)


def export_scores(spark: SparkSession, args: Arguments) -> None:
    """Write every user's score for every item."""
    _load_trained_recommender(spark, args).export_score_matrix(args.output)


def validate(spark: SparkSession, args: Arguments) -> None:
    """Write a report on rating files, and fail if one of them has a malformed line."""
    report = build_file_report(parse_ratings(read_lines(spark, args.files)))
    require_loadable(Output(spark, args.output, "validate").publish("report", report))


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load new rating files into a typed table and print how many ratings it holds."""
    print(ingest_files(Store(spark, args.output), args.files).count())


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made job on a folder of tables and write its result to <output>/result."""
    job = JOBS[args.job]
    offered = {
        "output_dir": args.output,
        "settings": _resolve_settings(args, DEFAULT_SETTINGS),
    }
    taken = {
        name: offered[name]
        for name in inspect.signature(job).parameters
        if name in offered
    }
    if "settings" not in taken and offered["settings"] != DEFAULT_SETTINGS:
        raise ValueError(f"{args.job} takes no training settings")
    job(spark, args.tables, **taken).write.parquet(f"{args.output}/result")


def _resolve_settings(args: Arguments, base: Settings) -> Settings:
    given = {field.name: getattr(args, field.name) for field in fields(Settings)}
    return replace(
        base, **{name: value for name, value in given.items() if value is not None}
    )


def _create_recommender(spark: SparkSession, args: Arguments) -> Recommender:
    stored = load_settings(Store(spark, args.model).current())
    return Recommender(spark, args.model, _resolve_settings(args, stored))


def _load_trained_recommender(spark: SparkSession, args: Arguments) -> Recommender:
    recommender = Recommender(spark, args.model)
    if not recommender.store.count():
        raise ValueError(f"there is no model in {args.model}")
    return recommender


def _trigger_options(args: Arguments) -> dict[str, str | bool]:
    return {"availableNow": True} if args.once else {"processingTime": args.interval}


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each sets `action` to the function that carries it out."""
    parser = argparse.ArgumentParser(prog="tastegrid", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *paths: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        sub.set_defaults(action=action)
        for path in paths:
            sub.add_argument(
                path, choices=sorted(JOBS) if path == "job" else None, metavar=path
            )
        if action in (train, watch, run):
            for field in fields(Settings):
                kind = float if field.type is float else int
                sub.add_argument(f"--{field.name.replace('_', '-')}", type=kind)
        if action in (watch, serve):
            sub.add_argument(
                "--interval", default="3 seconds", help="time between micro-batches"
            )
            sub.add_argument(
                "--once", action="store_true", help="stop after the files now there"
            )
        if action in (predict, serve):
            sub.add_argument("--cold-start", choices=["null", "init"], default="null")
        return sub

    training = command(train, "files", "model")
    training.add_argument("--batches", type=int, default=8)
    training.add_argument(
        "--batch-size", type=int, help="lines per batch, in place of --batches"
    )
    training.add_argument(
        "--warm-up", type=int, default=4, help="batches before the curve starts"
    )
    command(watch, "inbox", "model")
    command(refine, "model").add_argument("--epochs", type=int, default=2)
    command(rmse, "files", "model")
    command(predict, "files", "model", "output")
    command(serve, "inbox", "model", "output")
    command(export_factors, "model", "output")
    command(export_scores, "model", "output")
    command(validate, "files", "output")
    command(ingest, "files", "output")
    command(run, "job", "tables", "output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    try:
        args.action(SparkSession.getActiveSession() or build_session(args.master), args)
    except ValueError as error:
        raise SystemExit(f"tastegrid: {error}") from error

"""Command-line interface. Run with ``python -m ratingflow <command>`` or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from ratingflow.model.parameters import TrainingSettings
from ratingflow.operators.conv_network import ConvNetwork
from ratingflow.operators.images import Embedder, OnnxImageModel, block_means
from ratingflow.operators.sampling import DEFAULT_SEED
from ratingflow.plans import (
    catalogue,
    deliveries,
    download,
    evaluation,
    features,
    pictures,
    reviews,
    scoring,
    text,
    training,
)
from ratingflow.plans.experiment import Experiment, run_experiment
from ratingflow.plans.refresh import refresh_training_set
from ratingflow.plans.shop import DataOptions
from ratingflow.session import build_session
from ratingflow.sources import dumps
from ratingflow.sources.pictures import PictureFolder
from ratingflow.sources.tables import SCHEMAS, read_table
from ratingflow.sources.transport import HttpTransport
from ratingflow.streaming.catalogue import CatalogueUpsert, ImageVectors, PictureHarvest
from ratingflow.streaming.job import read_table_stream
from ratingflow.streaming.monitoring import ScorerErrors
from ratingflow.streaming.reviews import DailyRatings, ReviewLoader, ReviewScoring
from ratingflow.streaming.support_gate import SupportGate


def _stored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


# Job name -> (source table, job class, {CLI option: loader} for any static input).
_STREAMING_JOBS = {
    "load_reviews": ("review_lines", ReviewLoader, {}),
    "daily_ratings": ("review_lines", DailyRatings, {}),
    "score_reviews": ("review_lines", ReviewScoring, {"data": scoring.saved_scorer}),
    "support_gate": ("review_lines", SupportGate, {"data": _stored_reviews}),
    "upsert_catalogue": ("product_lines", CatalogueUpsert, {}),
    "harvest_images": ("product_lines", PictureHarvest, {"pictures": PictureFolder}),
    "embed_images": ("image_files", ImageVectors, {}),
    "scorer_errors": ("outside_scores", ScorerErrors, {"data": _stored_reviews}),
}
_DUMPS_BY_NAME = {dump.name: dump for dump in (dumps.REVIEWS, dumps.PRODUCTS)}


def get_table_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the batch jobs that build a DataFrame from a data directory, keyed by name."""
    return discover_public_jobs(
        deliveries,
        catalogue,
        pictures,
        reviews,
        text,
        features,
        training,
        scoring,
        evaluation,
    )


def discover_public_jobs(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the public functions defined in ``modules`` that return a DataFrame, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if job.__annotations__["return"] == "DataFrame"
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ratingflow").setLevel(logging.INFO)
    if args.command == "jobs":
        for name, job in get_table_jobs().items():
            print(f"{name:28}{job.__doc__.splitlines()[0]}")
    else:
        args.handler(spark or build_session(), args)


def _experiment(spark: SparkSession, args: argparse.Namespace) -> None:
    model = OnnxImageModel(spark, args.image_model) if args.image_model else block_means
    if args.image_network:
        model = ConvNetwork(
            spark.read.schema(SCHEMAS["image_network"]).parquet(args.image_network)
        )
    experiment = Experiment(
        args.catalogue,
        args.reviews,
        args.pictures,
        args.output,
        lexicon_path=args.lexicon,
        sample_fraction=args.sample_fraction,
        use_stems=args.stems,
        data=_settings_from_args(DataOptions, args),
        training=_settings_from_args(TrainingSettings, args),
        embedder=Embedder(model, tuple(args.image_size), args.allow_truncated),
        transport=HttpTransport() if args.download else None,
        run_parameters=args.run_parameters,
        state_folder=args.state,
        seed=args.seed,
        gzip_full_result=args.gzip_full_result,
    )
    result = run_experiment(spark, experiment)
    for name, value in result.test_metrics.asDict().items():
        print(
            f"{name}: {value:.5f}" if isinstance(value, float) else f"{name}: {value}"
        )


def _download(spark: SparkSession, args: argparse.Namespace) -> None:
    outcomes = download.download_pictures(
        spark,
        args.catalogue,
        args.pictures,
        args.url_keys,
        args.id_key,
        connections=args.connections,
    )
    if args.report:
        outcomes.filter("outcome IN ('missing', 'failed')").write.parquet(args.report)
    outcomes.groupBy("outcome").count().show()


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    folder = PictureFolder(spark, args.pictures)
    folder.reindex()
    print(f"{folder.names().count()} files indexed")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    refresh_training_set(spark, args.data, args.pictures, args.folder).groupBy(
        "change"
    ).count().show()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = dumps.read_lines(spark, args.files)
    if args.strict:
        dumps.load_strict(lines, _DUMPS_BY_NAME[args.dump], args.output).orderBy(
            "accepted", "file_name"
        ).show(truncate=False)
    else:
        print(
            f"{dumps.load_lenient(lines, _DUMPS_BY_NAME[args.dump], args.output).count()} rows loaded"
        )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = get_table_jobs()[args.job]
    if args.folder and "folder" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} stores nothing besides its result, so it takes no --folder"
        )
    result = (
        job(spark, args.data, folder=args.folder)
        if args.folder
        else job(spark, args.data)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    table, job_class, loaders = _STREAMING_JOBS[args.job]
    for option in loaders:
        if getattr(args, option) is None:
            raise SystemExit(f"{args.job} needs --{option}")
    job = job_class(
        spark,
        args.folder,
        *(load(spark, getattr(args, option)) for option, load in loaders.items()),
    )
    stream = read_table_stream(spark, args.inbox, table, args.files_per_batch)
    if args.every:
        job.start(
            stream, args.state_partitions, processingTime=args.every
        ).awaitTermination()
    else:
        job.catch_up(stream, args.state_partitions)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratingflow",
        description="Review analytics and rating prediction on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, summary: str, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    add_command("jobs", None, "list the jobs of the run command")

    run = add_command("run", _run, "run a job on a folder of Parquet tables", "data")
    run.add_argument("job", choices=get_table_jobs(), metavar="JOB")
    run.add_argument(
        "--output",
        help="a new Parquet folder for the result; by default its first rows are shown",
    )
    run.add_argument(
        "--folder", help="where a job that stores tables, files or models keeps them"
    )

    load = add_command(
        "load", _load, "load JSON Lines files into a typed table", "files", "output"
    )
    load.add_argument("dump", choices=_DUMPS_BY_NAME)
    load.add_argument(
        "--strict", action="store_true", help="refuse any file that holds a bad line"
    )

    fetch = add_command(
        "download",
        _download,
        "fetch the pictures that the folder lacks",
        "catalogue",
        "pictures",
    )
    fetch.add_argument(
        "--url-keys",
        nargs="+",
        default=download.URL_KEYS,
        help="JSON keys of URL lists, best first",
    )
    fetch.add_argument(
        "--id-key", default=download.ID_KEY, help="the JSON key that names the file"
    )
    fetch.add_argument(
        "--connections",
        type=int,
        help="the most requests in flight; by default five per core",
    )
    fetch.add_argument(
        "--report", help="a new Parquet folder for the missing and failed rows"
    )

    add_command(
        "index",
        _index,
        "list a picture folder once, so that no later job has to",
        "pictures",
    )
    add_command(
        "refresh",
        _refresh,
        "merge deliveries, fetch pictures and rebuild features",
        "data",
        "pictures",
        "folder",
    )

    stream = add_command(
        "stream",
        _stream,
        "process the Parquet files that land in an inbox",
        "inbox",
        "folder",
    )
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--data", help="the folder of stored tables, for jobs that read them"
    )
    stream.add_argument("--pictures", help="the picture folder, for harvest_images")
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else catch up and stop",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="by default a batch takes all new files"
    )
    stream.add_argument("--state-partitions", type=int, help="fixed by the first start")

    path_options = ("catalogue", "reviews", "pictures", "output")
    experiment = add_command(
        "experiment",
        _experiment,
        "train and test a rating model on two dumps",
        *path_options,
    )
    experiment.add_argument(
        "--lexicon", help="a Parquet table of word, is_stop and lemma"
    )
    experiment.add_argument(
        "--stems", action="store_true", help="reduce words to stems instead of lemmas"
    )
    experiment.add_argument(
        "--sample-fraction", type=float, default=Experiment.sample_fraction
    )
    experiment.add_argument(
        "--download", action="store_true", help="fetch missing pictures first"
    )
    model_group = experiment.add_mutually_exclusive_group()
    model_group.add_argument(
        "--image-model", help="an ONNX network without its classifier"
    )
    model_group.add_argument(
        "--image-network", help="a Parquet table of convolution weights"
    )
    experiment.add_argument(
        "--image-size",
        type=int,
        nargs=2,
        default=Embedder.size,
        metavar=("HEIGHT", "WIDTH"),
    )
    experiment.add_argument(
        "--allow-truncated",
        action="store_true",
        help="use cut-off pictures as far as they go",
    )
    experiment.add_argument(
        "--run-parameters",
        nargs="*",
        default=(),
        help="values for the names of the CSV outputs",
    )
    experiment.add_argument(
        "--gzip-full-result",
        action="store_true",
        help="compress the CSV output with vectors",
    )
    experiment.add_argument("--state", help="a folder from which a stopped run goes on")
    experiment.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for settings_class in (DataOptions, TrainingSettings):
        _add_options(experiment, settings_class)
    return parser


def _add_options(parser: argparse.ArgumentParser, settings_class: type) -> None:
    kwargs_by_type = {
        "bool": {"action": argparse.BooleanOptionalAction},
        "float": {"type": float},
    }
    for field in fields(settings_class):
        if field.name != "seed":
            flag = "--" + field.name.replace("_", "-")
            kwargs = kwargs_by_type.get(field.type, {"type": int})
            parser.add_argument(
                flag, default=field.default, help="default: %(default)s", **kwargs
            )


def _settings_from_args(settings_class: type, args: argparse.Namespace):
    return settings_class(
        **{field.name: getattr(args, field.name) for field in fields(settings_class)}
    )

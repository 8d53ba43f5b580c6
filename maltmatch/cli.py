"""Run the recommendation jobs from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from maltmatch.functions.scores import (
    ASPECTS,
    FACTOR_WEIGHTS,
    NEIGHBORHOOD_WEIGHTS,
    AspectWeights,
)
from maltmatch.operators.training import EPOCHS, SEED
from maltmatch.plans import (
    associations,
    blending,
    estimates,
    evaluation,
    ingest,
    matrix,
    neighborhood,
    quality,
    reports,
    serving,
    similarity,
    training,
)
from maltmatch.plans.inputs import InputTables
from maltmatch.session import create_session
from maltmatch.sources.tables import OutputDirectory, Table
from maltmatch.streaming import ratings, requests, reviews
from maltmatch.streaming.job import FileStreamSource, StreamJob

_JOB_MODULES = (
    ingest,
    quality,
    matrix,
    similarity,
    neighborhood,
    associations,
    training,
    serving,
    blending,
    evaluation,
    reports,
    estimates,
)

# Register every function in these modules whose first parameters are (spark, data_dir) as a job.
BATCH_JOBS = {
    name: job
    for module in _JOB_MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
}

STREAM_JOBS: dict[
    str, Callable[[FileStreamSource, InputTables, OutputDirectory], StreamJob]
] = {
    "rating-files": lambda source, _, out: ratings.ingest_rating_lines(
        source.rating_lines(), out
    ),
    "rating-matrix": lambda source, _, out: ratings.maintain_rating_matrix(
        source.ratings(), out
    ),
    "similarity": lambda source, _, out: ratings.maintain_similarity(
        source.ratings(), out
    ),
    "trending": lambda source, _, out: reviews.track_trending_beers(
        source.reviews(), out
    ),
    "model-error": lambda source, inputs, out: reviews.monitor_model_error(
        source.reviews(), inputs.stored_model(), out
    ),
    "factor-updates": lambda source, inputs, out: reviews.update_model_online(
        source.reviews(), inputs.stored_model(), out
    ),
    "answers": lambda source, inputs, out: requests.serve_recommendations(
        source.requests(), inputs.stored_model(), inputs.reviews(), out
    ),
    "followups": lambda source, _, out: requests.match_followups(
        source.requests(), source.reviews(), out
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("maltmatch").setLevel(logging.INFO)
    args.command(spark or create_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="maltmatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, epilog: str | None = None
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.add_argument("--out", required=True, help="folder for the results")
        sub.set_defaults(command=handler)
        return sub

    sub = add_command("item-based", _run_item_based)
    sub.add_argument("ratings", help="rating file, folder or glob")
    sub.add_argument("catalog", help="catalog file, folder or glob")
    sub.add_argument("--user", help="also write this user's list to item_list.csv")
    sub.add_argument(
        "--only-user", action="store_true", help="score nobody but that user"
    )
    sub.add_argument(
        "--first-pair-only", action="store_true", help="form one pair per user"
    )
    _add_recommendation_options(sub, NEIGHBORHOOD_WEIGHTS, neighborhood.LIST_LENGTH)

    sub = add_command("factorized", _run_factor_model)
    sub.add_argument("reviews", help="review file, folder or glob")
    sub.add_argument(
        "--profile", help="also write this profile's list to factor_list.txt"
    )
    sub.add_argument(
        "--count-appearance", action="store_true", help="rate appearance too"
    )
    sub.add_argument("--epochs", type=int, default=EPOCHS, help="default: %(default)s")
    sub.add_argument("--seed", type=int, default=SEED, help="default: %(default)s")
    _add_recommendation_options(sub, FACTOR_WEIGHTS, serving.LIST_LENGTH)

    sub = add_command("serve", _serve)
    sub.add_argument("model", help="folder of a saved model, such as out/factor_model")
    sub.add_argument("data", help="data folder, whose reviews name the beers")
    sub.add_argument("--profile", help="score only this profile, into factor_list.txt")

    summaries = [
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in BATCH_JOBS.items()
    ]
    sub = add_command("run", _run_batch_job, "\n".join(summaries))
    sub.add_argument(
        "job", choices=BATCH_JOBS, metavar="JOB", help="one of the jobs below"
    )
    sub.add_argument("data", help="data folder")
    sub.add_argument(
        "--model", help="saved model for a serving job, in place of the data folder's"
    )

    sub = add_command("stream", _run_stream_job)
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument(
        "inbox", help="folder with a subfolder of arriving files per table"
    )
    sub.add_argument(
        "--data", default=".", help="data folder, for jobs that use the stored model"
    )
    sub.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    sub = add_command("export", _export)
    sub.add_argument("table", help="folder of a published table")
    sub.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")
    return parser


def _add_recommendation_options(
    parser: argparse.ArgumentParser, weights: AspectWeights, default_n: int
) -> None:
    for aspect in ASPECTS:
        parser.add_argument(
            f"--{aspect}",
            type=float,
            default=getattr(weights, aspect),
            help="2 if preferred, 1 if not (default: %(default)s)",
        )
    parser.add_argument(
        "-n", type=int, default=default_n, help="list length (default: %(default)s)"
    )
    parser.add_argument(
        "--exclude-seen", action="store_true", help="leave out rated beers"
    )


def _weights(args: argparse.Namespace) -> AspectWeights:
    return AspectWeights(**{aspect: getattr(args, aspect) for aspect in ASPECTS})


def _run_item_based(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recommend beers by item-item similarity, using rating and catalog files."""
    neighborhood.recommend_from_files(
        spark,
        args.ratings,
        args.catalog,
        args.user,
        _weights(args),
        args.out,
        n=args.n,
        exclude_seen=args.exclude_seen,
        first_pair_only=args.first_pair_only,
        only_user=args.only_user,
    )


def _run_factor_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a factor model on review files and generate recommendations."""
    training.recommend_from_files(
        spark,
        args.reviews,
        args.profile,
        _weights(args),
        args.out,
        n=args.n,
        exclude_seen=args.exclude_seen,
        count_appearance=args.count_appearance,
        epochs=args.epochs,
        seed=args.seed,
    )


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate recommendations from a saved factor model without retraining."""
    serving.serve_saved_model(spark, args.model, args.data, args.profile, args.out)


def _run_batch_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a batch job on a data directory and publish its result under the job's name."""
    job = BATCH_JOBS[args.job]
    job_params = inspect.signature(job).parameters
    if args.model and "model_path" not in job_params:
        raise SystemExit(f"{args.job} does not take a saved model")
    cli_options = {"out_dir": args.out, "model_path": args.model}
    job_kwargs = {
        name: value for name, value in cli_options.items() if name in job_params
    }
    OutputDirectory(spark, args.out).publish(
        args.job, job(spark, args.data, **job_kwargs)
    ).show()


def _run_stream_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job once over the available files, or on a recurring trigger."""
    source = FileStreamSource(spark, args.inbox)
    inputs = InputTables(spark, args.data)
    job = STREAM_JOBS[args.job](source, inputs, OutputDirectory(spark, args.out))
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a published table's current snapshot to a new directory as Parquet, CSV or JSON."""
    df = Table(spark, args.table).read()
    df.write.format(args.format).options(header=True, escape='"').save(args.out)

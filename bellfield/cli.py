"""Train surfaces on point files, resample them, and run the ready-made queries."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from bellfield.errors import BellfieldError
from bellfield.jobs.resumable import resample_pending_files
from bellfield.jobs.surface import predict_files, train_and_resample, train_from_files
from bellfield.ml.estimator import GaussianNetwork
from bellfield.ml.model import load_model
from bellfield.network import MAX_COORDINATES, validate_centers
from bellfield.plans import all_queries
from bellfield.sources.point_files import read_delimited
from bellfield.sources.storage import require_disjoint_paths
from bellfield.sources.tables import collect_at_most
from bellfield.streaming.running import read_line_stream
from bellfield.streaming.scoring import resample_arriving_lines

_PATH_HELP = {
    "training": "file or folder of 'x y z' samples, each file with a header line",
    "targets": "file or folder of headerless 'x y' or 'x y z' lines",
    "model": "model folder",
    "output": "folder for the 'x y prediction' lines",
    "quarantine": "folder for unusable lines and the reasons",
    "checkpoint": "folder in which the stream records its progress",
}


def _build_estimator(spark: SparkSession, args: argparse.Namespace) -> GaussianNetwork:
    estimator = GaussianNetwork(
        numGauss=args.units, widthFactor=args.width_factor, seed=args.seed
    )
    if args.centers:
        centers_df = read_delimited(
            spark, args.centers, header=False, schema="x double, y double"
        )
        centers = collect_at_most(centers_df, MAX_COORDINATES // 2, "centres")
        estimator.setParams(
            initialCenters=validate_centers(centers).tolist(),
            numGauss=len(centers),
            maxIter=0,
        )
    return estimator


def _resample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a surface, save it and write heights for the targets."""
    estimator = _build_estimator(spark, args)
    train_and_resample(
        spark,
        estimator,
        args.training,
        args.targets,
        args.output,
        args.model,
        args.quarantine,
    ).show()


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a surface and save it."""
    model = train_from_files(
        spark, _build_estimator(spark, args), args.training, args.model, args.quarantine
    )
    print(f"saved {model.network.n_units} units to {args.model}")


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a saved surface's heights for the targets."""
    predict_files(spark, args.model, args.targets, args.output, args.quarantine).show()


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write heights for the target files that the output's manifest does not list yet."""
    surface = load_model(spark, args.model).network
    print(
        f"finished {resample_pending_files(spark, surface, args.targets, args.output, args.max_files)} files"
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append heights for target files as they appear."""
    require_disjoint_paths(
        spark,
        **{
            name: getattr(args, name)
            for name in ("targets", "output", "quarantine", "checkpoint")
        },
    )
    surface = load_model(spark, args.model).network
    lines_df = read_line_stream(spark, args.targets, args.max_batch_bytes)
    job = resample_arriving_lines(lines_df, surface, args.output, args.quarantine)
    job.start(args.checkpoint, args.every).awaitTermination()


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a saved model's centres, widths and weights."""
    model = load_model(spark, args.model)
    model.unitTable(spark).show(model.network.n_units, truncate=False)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    result_df = all_queries()[args.name](spark, args.tables)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bellfield", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[..., None], *path_args: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for path_arg in path_args:
            command_parser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_HELP[path_arg]
            )
        return command_parser

    for train_parser in (
        add_command(
            "resample",
            _resample,
            "training",
            "targets",
            "output",
            "model",
            "quarantine",
        ),
        add_command("train", _train, "training", "model", "quarantine"),
    ):
        train_parser.add_argument(
            "--units", type=int, default=200, help="centres to look for (default 200)"
        )
        train_parser.add_argument(
            "--width-factor",
            type=float,
            default=3.0,
            help="sigma in cluster radii (default 3)",
        )
        train_parser.add_argument(
            "--seed",
            type=int,
            default=1995,
            help="seed of the centre search (default 1995)",
        )
        train_parser.add_argument(
            "--centers",
            help="headerless 'x y' file of fixed centres, in place of a search",
        )
    add_command("predict", _predict, "model", "targets", "output", "quarantine")
    resume_parser = add_command("resume", _resume, "model", "targets", "output")
    resume_parser.add_argument(
        "--max-files", type=int, help="stop after this many files"
    )
    watch_parser = add_command(
        "watch", _watch, "model", "targets", "output", "quarantine", "checkpoint"
    )
    watch_parser.add_argument(
        "--every",
        help="interval such as '1 minute'; without it, stop once no file is left",
    )
    watch_parser.add_argument(
        "--max-batch-bytes",
        type=int,
        help="take about this many bytes of files per batch",
    )
    add_command("show", _show, "model")
    query_subparsers = add_command("query", _query).add_subparsers(
        dest="name", metavar="NAME", required=True
    )
    for name, query in all_queries().items():
        doc = inspect.getdoc(query)
        query_parser = query_subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        query_parser.add_argument(
            "--tables", required=True, help="folder of Parquet tables"
        )
        query_parser.add_argument(
            "--result",
            help="new folder for the result as Parquet; without it, print the first rows",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command using the Spark session configured by spark-submit or the environment."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("bellfield").getOrCreate()
    try:
        args.run(spark, args)
    except BellfieldError as error:
        print(f"bellfield: {error}", file=sys.stderr)
        return 1
    return 0

"""Command-line interface: `python -m routepulse --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from routepulse.exports import export_all_layers, export_line_layer, export_stop_layer
from routepulse.operators.services import parse_service_date
from routepulse.operators.windows import Cutoffs
from routepulse.plans.catalog import JOBS
from routepulse.session import open_session
from routepulse.workspace import clear_scratch

_EXPORTS = {
    "stop-layer": export_stop_layer,
    "line-layer": export_line_layer,
    "all-layers": export_all_layers,
}


def _add_command(subparsers, name: str, job: Callable[..., DataFrame]) -> Callable:
    """Register a subcommand that runs `job`, and return its `add_argument` method."""
    summary = inspect.getdoc(job).splitlines()[0]
    subparser = subparsers.add_parser(name, help=summary, description=summary)
    subparser.add_argument(
        "--save", metavar="NEW_FOLDER", help="write the result here as Parquet"
    )
    subparser.set_defaults(job=job)
    return subparser.add_argument


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="routepulse")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, export in _EXPORTS.items():
        add_argument = _add_command(subparsers, name, export)
        add_argument("archives", nargs="+", help="zip files, or folders that hold them")
        add_argument("--service-date", required=True, metavar="YYYY-MM-DD")
        add_argument("--output-dir", required=True)
        add_argument(
            "--cutoffs", nargs="+", type=float, default=[0, 24], metavar="HOUR"
        )

    run_parser = subparsers.add_parser(
        "run", help="Run a job over a folder of stored tables."
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        add_argument = _add_command(job_subparsers, name, job)
        add_argument("data_dir", help="the folder with the <table>.parquet inputs")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            add_argument(
                f"--{param.name.replace('_', '-')}",
                type=param.annotation if param.annotation in (int, float) else str,
                nargs="*" if isinstance(param.default, tuple) else None,
                default=param.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then either show the first rows of its result or save it as Parquet."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    for name, validate in (("service_date", parse_service_date), ("cutoffs", Cutoffs)):
        if name in options:
            try:
                validate(options[name])
            except ValueError as error:
                parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    owns_session = SparkSession.getActiveSession() is None
    spark = open_session()
    try:
        result_df = job(spark, **options)
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show()
    finally:
        if owns_session:
            clear_scratch(spark)
            spark.stop()

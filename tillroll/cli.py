"""Command-line interface. See ``python -m tillroll --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.defaults import RUN_DATE
from tillroll.jobs import JOBS
from tillroll.operators.frames import create_small_df
from tillroll.quality.gate import QualityGateError
from tillroll.session import build_session
from tillroll.sources.synthetic import SyntheticDay
from tillroll.sources.tables import table_path
from tillroll.storage.catalog import create_views
from tillroll.storage.increments import is_stream_source
from tillroll.storage.warehouse import Warehouse
from tillroll.streaming.loader import (
    create_folder_source,
    build_load_report,
    create_load_job,
)

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(
    argv: Sequence[str] | None = None,
    commands: Sequence[Callable[..., DataFrame]] = (),
    about: str = "Build, check and query the shop's warehouse.",
) -> int:
    """Run one of ``commands`` (default: the warehouse commands). Return exit code 1 if the quality gate fails."""
    commands = commands or (generate, load_folder, sql, compact, *JOBS.values())
    options = vars(_build_parser(commands, about).parse_args(argv))
    command = options.pop("command")
    output = options.pop("output")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = build_session(options.pop("local_cores"))
    try:
        result = command(spark, **options)
    except QualityGateError as error:
        logging.getLogger(__name__).error("Stopped: %s", error)
        return 1
    if output:
        result.write.parquet(output)
    else:
        result.show(num_rows, truncate=80)
    return 0


def generate(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    customers: int = SyntheticDay.customers,
    products: int = SyntheticDay.products,
    sales: int = SyntheticDay.sales,
    seed: int = SyntheticDay.seed,
) -> DataFrame:
    """Append one day of synthetic customer, product and sales files to the data directory's landing_files table."""
    path = table_path(data_dir, "landing_files")
    SyntheticDay(run_date, customers, products, sales, seed=seed).deliveries(
        spark
    ).write.parquet(path, mode="append")
    return spark.read.parquet(path).drop("body")


def load_folder(
    spark: SparkSession, folder: str, warehouse_dir: str, watch: bool = False
) -> DataFrame:
    """Load the CSV and JSON Lines files in a folder into bronze, either once or continuously with --watch."""
    warehouse = Warehouse(spark, warehouse_dir)
    job = create_load_job(warehouse, create_folder_source(spark, folder), source=folder)
    if watch:
        job.watch().awaitTermination()
    else:
        job.refresh()
    return build_load_report(warehouse.snapshot())


def sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement over the warehouse's tables, such as gold.top_products."""
    create_views(Warehouse(spark, warehouse_dir))
    return spark.sql(statement)


def compact(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compact the small folders created by repeated loads, and list folders no longer referenced by any table.

    Run only while no other job is writing to the warehouse. Nothing is deleted: expire those folders separately.
    Tables used as streaming sources are skipped.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for table in warehouse.snapshot().tables():
        with warehouse.transaction() as transaction:
            if not is_stream_source(transaction, table):
                transaction.compact(table)
    return create_small_df(
        spark, zip(warehouse.retired_folders()), "retired_folder string"
    )


def _build_parser(
    commands: Sequence[Callable[..., DataFrame]], description: str
) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of the configured cluster",
    )
    common_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to show (default: 20)",
    )
    parser = argparse.ArgumentParser(prog="tillroll", description=description)
    add_command = partial(
        parser.add_subparsers(required=True, metavar="COMMAND").add_parser,
        parents=[common_parser],
    )
    for command in commands:
        docstring = inspect.getdoc(command)
        _add_options(
            add_command(
                command.__name__, help=docstring.splitlines()[0], description=docstring
            ),
            command,
        )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, command: Callable[..., DataFrame]
) -> None:
    """Add an option for each command parameter after the Spark session, inferring its type from the default."""
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty or default is None:
            parser.add_argument(flag, required=default is parameter.empty)
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        else:
            parse = _PARSERS.get(type(default), type(default))
            parser.add_argument(
                flag, type=parse, default=default, help="default: %(default)s"
            )

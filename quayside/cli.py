"""The command line. A failure ends with a non-zero exit status, so that a scheduler sees it."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import LoadError
from quayside.operators import incremental
from quayside.operators.file_layout import compact_months
from quayside.operators.landing import FAILED, land_missing
from quayside.operators.loading import load_file, promote_file
from quayside.operators.manifest_loads import load_latest_files, load_targets
from quayside.operators.preview import preview
from quayside.operators.repair import repair_zone
from quayside.operators.retention import summarize_table_storage
from quayside.operators.store_listing import publish_listing
from quayside.operators.unattended import load_with_retries
from quayside.operators.verification import verify_tables, verify_zone
from quayside.plans.registry import discover_jobs
from quayside.session import build_session
from quayside.settings import LoadSettings, get_env_setting, get_env_var_name
from quayside.sources.listing import file_inventory
from quayside.sources.parquet import scan_parquet
from quayside.sources.raw_files import read_first_rows
from quayside.sources.zones import list_zones
from quayside.trips import FILE_MONTH, PICKUP, TRIP_KEY

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def load(spark: SparkSession, arguments: Arguments) -> None:
    """Land one file unless its key exists, replace a table with it, and verify the row count."""
    settings = arguments.settings
    report = (load_with_retries if arguments.unattended else load_file)(spark, settings)
    print(f"{settings.key}: {report.land_status}, {report.source_rows:,} rows")
    print(f"{settings.target}: {report.target_rows:,} rows")


def promote(spark: SparkSession, arguments: Arguments) -> None:
    """Show a stored file, and publish it unchanged as a table."""
    promote_file(spark, arguments.path, arguments.table, arguments.warehouse)


def land(spark: SparkSession, arguments: Arguments) -> None:
    """Copy the files of a manifest that the raw zone lacks."""
    report = land_missing(scan_parquet(spark, arguments.manifest), arguments.raw_zone)
    _write_or_show(report, arguments)
    _raise_on_failures(
        report.filter(report.status == FAILED), "requests could not be landed"
    )


def repair(spark: SparkSession, arguments: Arguments) -> None:
    """Fetch again the landed files of a manifest that are broken or outdated, and keep their old bytes."""
    _write_or_show(
        repair_zone(
            scan_parquet(spark, arguments.manifest),
            arguments.raw_zone,
            arguments.backup,
        ),
        arguments,
    )


def load_manifest(spark: SparkSession, arguments: Arguments) -> None:
    """Land the files of a manifest, and replace every table that it names."""
    load_all = load_latest_files if arguments.latest_only else load_targets
    requests = scan_parquet(spark, arguments.manifest)
    report = load_all(
        requests, arguments.raw_zone, arguments.warehouse, catalog=arguments.catalog
    )
    _write_or_show(report, arguments)
    _raise_on_failures(
        report.filter(report.status == FAILED), "tables could not be loaded"
    )


def update(spark: SparkSession, arguments: Arguments) -> None:
    """Bring a trip table, stored by month, up to date with a later delivery."""
    delivery = scan_parquet(spark, arguments.path)
    table = arguments.table
    warehouse = arguments.warehouse
    match arguments.how:
        case "append":
            incremental.append_new_months(delivery, table, warehouse, FILE_MONTH)
        case "replace":
            incremental.overwrite_months(delivery, table, warehouse, FILE_MONTH)
        case "replace-unless-shrunk":
            incremental.publish_with_row_loss_check(
                delivery, table, f"{table}_held", warehouse, FILE_MONTH
            )
        case "merge":
            incremental.upsert_rows(delivery, table, warehouse, FILE_MONTH, TRIP_KEY)


def zones(spark: SparkSession, arguments: Arguments) -> None:
    """List the zones of a store."""
    print("\n".join(list_zones(spark, arguments.root)))


def list_store(spark: SparkSession, arguments: Arguments) -> None:
    """List all objects of a store into a table, and show what each bucket holds."""
    overview = publish_listing(
        spark, arguments.root, arguments.table, arguments.warehouse, arguments.listed_on
    )
    _write_or_show(overview, arguments)


def inventory(spark: SparkSession, arguments: Arguments) -> None:
    """List the files of a zone with their sizes."""
    _write_or_show(file_inventory(spark, arguments.root), arguments)


def check_zone(spark: SparkSession, arguments: Arguments) -> None:
    """Open every file of a zone, and give its row count and columns."""
    _write_or_show(verify_zone(spark, arguments.root), arguments)
    if arguments.show:
        print(read_first_rows(spark, arguments.root, arguments.show).to_string())


def check_tables(spark: SparkSession, arguments: Arguments) -> None:
    """Count the rows of a namespace's tables, and fail if an expected one cannot be read."""
    report = verify_tables(spark, arguments.namespace, arguments.expected)
    _write_or_show(report, arguments)
    _raise_on_failures(
        report.filter("expected AND row_count IS NULL"),
        "expected tables cannot be read",
    )


def compact(spark: SparkSession, arguments: Arguments) -> None:
    """Rewrite the months of a trip table that lie in more files than they need."""
    _write_or_show(
        compact_months(spark, arguments.table, arguments.warehouse, FILE_MONTH, PICKUP),
        arguments,
    )


def storage(spark: SparkSession, arguments: Arguments) -> None:
    """List the folders of a table's loads, and say which of them it still reads."""
    _write_or_show(
        summarize_table_storage(spark, arguments.table, arguments.warehouse), arguments
    )


def show(spark: SparkSession, arguments: Arguments) -> None:
    """Print the schema and some rows of a Parquet file or folder."""
    rows = scan_parquet(spark, arguments.path)
    rows.printSchema()
    _write_or_show(preview(rows, arguments.rows, arguments.order_by), arguments)


def run(spark: SparkSession, arguments: Arguments) -> None:
    """Run one of the ready-made jobs on a dataset folder."""
    _write_or_show(discover_jobs()[arguments.job](spark, arguments.data_dir), arguments)


def _write_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def _raise_on_failures(failures: DataFrame, description: str) -> None:
    if count := failures.count():
        raise LoadError(f"{count} {description}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Land, publish and check Parquet files with Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        handler: Callable, *positionals: str, reports: bool = True
    ) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(handler=handler)
        for positional in positionals:
            options.add_argument(positional)
        options.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        if reports:
            options.add_argument(
                "--rows", type=int, default=20, help="rows to print (default: 20)"
            )
            options.add_argument(
                "--output",
                help="write the whole result to this new Parquet folder instead",
            )
        return options

    def settings(
        options: argparse.ArgumentParser, *names: str, required: bool = False
    ) -> None:
        for name in names:
            default = get_env_setting(name)
            flag = "--" + name.replace("_", "-")
            options.add_argument(
                flag,
                default=default,
                required=required and not default,
                help=get_env_var_name(name),
            )

    options = command(load, reports=False)
    settings(options, *(field.name for field in fields(LoadSettings)))
    options.add_argument(
        "--unattended",
        action="store_true",
        help="check the stores, retry, and exclude other runs",
    )

    settings(
        command(promote, "path", "table", reports=False), "warehouse", required=True
    )
    settings(command(land, "manifest"), "raw_zone", required=True)
    settings(command(repair, "manifest", "backup"), "raw_zone", required=True)

    options = command(load_manifest, "manifest")
    settings(options, "raw_zone", "warehouse", required=True)
    settings(options, "catalog")
    options.add_argument(
        "--latest-only",
        action="store_true",
        help="give each table its last file, not all of them",
    )

    options = command(update, "path", "table", reports=False)
    settings(options, "warehouse", required=True)
    options.add_argument(
        "--how",
        required=True,
        choices=["append", "replace", "replace-unless-shrunk", "merge"],
    )

    options = command(list_store, "root", "table")
    settings(options, "warehouse", required=True)
    options.add_argument(
        "--listed-on",
        type=date.fromisoformat,
        help="the listing's date (default: today)",
    )

    command(zones, "root", reports=False)
    command(inventory, "root")
    command(check_zone, "root").add_argument(
        "--show", metavar="KEY", help="also print this file's first rows"
    )
    command(check_tables, "namespace").add_argument("expected", nargs="*")
    settings(command(compact, "table"), "warehouse", required=True)
    settings(command(storage, "table"), "warehouse", required=True)
    command(show, "path").add_argument("--order-by", nargs="+", metavar="COLUMN")

    options = command(run)
    options.add_argument("job", choices=discover_jobs(), metavar="job")
    options.add_argument("data_dir")
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    options.epilog = "\n".join(["jobs:", *summaries])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    arguments = parser.parse_args(argv)
    if malformed := [setting for setting in arguments.conf if "=" not in setting]:
        parser.error(f"--conf takes NAME=VALUE, not {malformed[0]!r}")
    if arguments.handler is load:
        try:
            arguments.settings = LoadSettings.from_environment(**vars(arguments))
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    spark = build_session(
        conf=dict(setting.split("=", 1) for setting in arguments.conf)
    )
    in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    external = (
        getattr(arguments, "catalog", None)
        or (getattr(arguments, "table", None) or "").count(".") == 2
    )
    if (
        arguments.handler in (load, load_manifest, promote, update, list_store)
        and in_memory
        and not external
    ):
        log.warning(
            "No lasting catalog is configured: the files will stay, but table names end with this run"
        )
    try:
        arguments.handler(spark, arguments)
    except LoadError as error:
        log.error("%s", error)
        return 1
    return 0

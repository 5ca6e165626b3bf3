"""Load sales extracts, build the star schema and run queries from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillstar import registry
from tillstar.ingest.files import load_csv_files, load_workbooks
from tillstar.ingest.frames import load_mixed_parquet_files, load_parquet_files
from tillstar.ingest.staging import LoadRefused, Target
from tillstar.model.spellings import fold_keys
from tillstar.model.tables import ModelRules
from tillstar.operators.lineage import materialize
from tillstar.plans.star_schema import ReconciliationError, StarSchema
from tillstar.plans.views import publish_data_folder
from tillstar.schema import SchemaError
from tillstar.sources.datasets import read_staging
from tillstar.sources.jdbc import DatabaseTable
from tillstar.sources.tables import StoredTable

LOADERS = {
    "xlsx": load_workbooks,
    "csv": load_csv_files,
    "parquet": load_parquet_files,
    "mixed-parquet": load_mixed_parquet_files,
}
# The user can fix these errors, so they are reported without a traceback.
EXPECTED_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    LoadRefused,
    ReconciliationError,
    SchemaError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    try:
        options.command(options)
    except EXPECTED_ERRORS as error:
        raise SystemExit(f"tillstar: {error}") from error


def load(options: argparse.Namespace) -> None:
    """Overwrite the staging table from a folder of extracts, quarantining invalid ones."""
    spark = _get_spark_session()
    report = LOADERS[options.format](
        options.extracts,
        _staging_table(spark, options),
        StoredTable(spark, f"{options.folder}/rejected_files"),
        strict=options.strict,
        time_formats=options.time_format,
    )
    print(f"{report.rows_loaded} rows loaded, {report.rejected} rejected")


def build(options: argparse.Namespace) -> None:
    """Write, reconcile and publish the six model tables."""
    spark = _get_spark_session()
    if options.database:
        staging_df = materialize(_staging_table(spark, options).read())
    else:
        staging_df = read_staging(spark, options.folder)
    star = StarSchema(spark, options.folder)
    rules = _build_model_rules(options)
    star.build(fold_keys(staging_df) if options.fold_keys else staging_df, rules).show(
        truncate=False
    )
    star.publish(options.schema)


def views(options: argparse.Namespace) -> None:
    """Publish the model as persistent views that reflect new loads without a rebuild."""
    publish_data_folder(
        _get_spark_session(),
        options.folder,
        _build_model_rules(options),
        options.schema,
    )


def sql(options: argparse.Namespace) -> None:
    """Query the published model tables with Spark SQL."""
    spark = _get_spark_session()
    StarSchema(spark, options.folder).publish()
    _save_or_show(spark.sql(options.statement), options)


def run(options: argparse.Namespace) -> None:
    """Run a registered query by name."""
    query = registry.get_all_queries().get(options.query)
    if query is None:
        raise SystemExit(
            f"tillstar: no query is named {options.query}; see 'tillstar list'"
        )
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    query_kwargs = {"output_dir": options.output_dir} if accepts_output_dir else {}
    _save_or_show(query(_get_spark_session(), options.folder, **query_kwargs), options)


def list_queries(_: argparse.Namespace) -> None:
    """List the registered queries with their descriptions."""
    for package in registry.PACKAGES:
        print(package)
        for name, query in registry.get_package_queries(package).items():
            print(f"  {name:30}{query.__doc__.splitlines()[0].replace('``', '')}")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("tillstar").getOrCreate()


def _build_model_rules(options: argparse.Namespace) -> ModelRules:
    return ModelRules(
        options.anchor_year, tuple(options.horizons), options.discount_threshold
    )


def _staging_table(spark: SparkSession, options: argparse.Namespace) -> Target:
    if not options.database:
        return StoredTable(spark, f"{options.folder}/sales_raw")
    jdbc_options = json.loads(options.database.read_text("utf-8"))
    return DatabaseTable(
        spark,
        jdbc_options.pop("url"),
        jdbc_options.pop("dbtable", "sales_raw"),
        jdbc_options,
    )


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    load_cmd = add_command("load", load)
    build_cmd = add_command("build", build)
    views_cmd = add_command("views", views)
    sql_cmd = add_command("sql", sql)
    run_cmd = add_command("run", run)
    add_command("list", list_queries)
    for cmd in (load_cmd, build_cmd, views_cmd, sql_cmd, run_cmd):
        cmd.add_argument("folder", help="the data folder")
    for cmd in (load_cmd, build_cmd):
        cmd.add_argument(
            "--database", type=Path, help="JSON file of JDBC options for staging"
        )
    for cmd in (build_cmd, views_cmd):
        cmd.add_argument("--anchor-year", type=int, default=ModelRules.anchor_year)
        cmd.add_argument("--horizons", type=int, nargs="+", default=ModelRules.horizons)
        cmd.add_argument(
            "--discount-threshold", type=float, default=ModelRules.discount_threshold
        )
    for cmd in (sql_cmd, run_cmd):
        cmd.add_argument(
            "--save", metavar="PATH", help="write the whole result to a new folder"
        )
        cmd.add_argument(
            "--rows", type=int, default=20, help="how many rows to show otherwise"
        )

    load_cmd.add_argument("extracts", help="the folder of files to load")
    load_cmd.add_argument("--format", choices=LOADERS, default="xlsx")
    load_cmd.add_argument(
        "--strict", action="store_true", help="load nothing if anything is faulty"
    )
    load_cmd.add_argument(
        "--time-format", action="append", default=[], help="such as dd/MM/yyyy"
    )
    build_cmd.add_argument(
        "--fold-keys", action="store_true", help="ignore case and accents"
    )
    build_cmd.add_argument(
        "--schema", help="the catalog schema to publish the tables in"
    )
    views_cmd.add_argument("schema", help="the catalog schema to publish the views in")
    sql_cmd.add_argument("statement")
    run_cmd.add_argument("query")
    run_cmd.add_argument(
        "--output-dir", help="where a job keeps its tables, and resumes"
    )
    return parser

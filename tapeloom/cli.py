"""The command line: the daily run, the streams, the ready-made queries and table upkeep."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tapeloom.jobs.daily import DATASETS, run_daily
from tapeloom.jobs.prices import import_files
from tapeloom.models.pretrained import PretrainedModel
from tapeloom.plans.catalog import QUERIES
from tapeloom.plans.common import open_store
from tapeloom.session import build_session
from tapeloom.sources.bar_files import IMPORTED, ISO_DATES
from tapeloom.sources.inputs import InputError, InputTables
from tapeloom.streaming.catalog import STREAM_NAMES, StreamCatalog
from tapeloom.streaming.news import poll_and_publish_sessions
from tapeloom.streaming.store import StreamStore

# Tables that accumulate one load per run or micro-batch.
COMPACTABLE_TABLES = (
    "bar_features",
    "bars",
    "bar_versions",
    "strike_pcr",
    "volume_pcr",
    "expiry_pcr",
    "reported_ratios",
    "front_expiry_pcr",
    "news_sentiment",
    "latest_bars",
    "running_pcr",
    "hourly_sentiment",
    "rsi_alerts",
    "download_verdicts",
    "failed_responses",
)

# Maps query parameters to the CLI flags that set them.
QUERY_FLAGS = {
    "store_dir": "--store",
    "archive_dir": "--archive-dir",
    "history_dir": "--history-dir",
    "model_dir": "--model-dir",
    "as_of": "--as-of",
    "today": "--today",
    "test_from": "--test-from",
    "founding_day": "--founding-day",
    "date_formats": "--date-formats",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    if options.command == "query" and (error_message := _validate_query_flags(options)):
        parser.error(error_message)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        return options.run(build_session(options.master), options)
    except (AnalysisException, FileNotFoundError, InputError) as error:
        print(f"{parser.prog}: error: {error}", file=sys.stderr)
        return 1


def _run_daily_command(spark: SparkSession, options: argparse.Namespace) -> int:
    inputs = InputTables(spark, options.input)
    store = StreamStore(spark, options.output)
    report = run_daily(inputs, store, options.only, _model(spark, options)).collect()
    for step in report:
        print(" ".join(f"{name}={value}" for name, value in step.asDict().items()))
    return int(any(step.status != "ok" for step in report))


def _run_stream_command(spark: SparkSession, options: argparse.Namespace) -> int:
    inputs = InputTables(spark, options.input)
    store = StreamStore(spark, options.output, options.interval)
    start_stream = getattr(
        StreamCatalog(inputs, inputs, store, _model(spark, options)), options.name
    )
    if options.name == "news_sessions":
        poll_and_publish_sessions(start_stream(), store)
    else:
        start_stream().awaitTermination()
    return 0


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> int:
    query = QUERIES[options.name]
    parameters = inspect.signature(query).parameters
    kwargs = {
        name: value
        for name, value in _get_query_options(options).items()
        if name in parameters
    }
    if "today" in parameters:
        kwargs.setdefault("today", datetime.now(timezone.utc).date())
    if "model" in parameters:
        kwargs["model"] = _model(spark, options)
    result = query(spark, options.input, **kwargs)
    if options.output:
        result.write.save(options.output, options.format, header=True)
    else:
        result.show()
    return 0


def _get_query_options(options: argparse.Namespace) -> dict:
    return {
        name: getattr(options, name)
        for name in QUERY_FLAGS
        if getattr(options, name) is not None
    }


def _validate_query_flags(options: argparse.Namespace) -> str | None:
    """Return an error message if a required flag is missing or the query does not accept a provided flag."""
    parameters = inspect.signature(QUERIES[options.name]).parameters
    provided = _get_query_options(options)
    accepted = {*parameters, "model_dir"} if "model" in parameters else set(parameters)
    for name, flag in QUERY_FLAGS.items():
        if name in provided and name not in accepted:
            return f"{options.name} takes no {flag}"
        if (
            name not in provided
            and name in parameters
            and parameters[name].default is inspect.Parameter.empty
        ):
            return f"{options.name} needs {flag}"
    return None


def _run_import_bars_command(spark: SparkSession, options: argparse.Namespace) -> int:
    staging_store = open_store(spark)
    import_files(options.folder, staging_store, options.date_formats)
    staging_store.imported_bars().read().write.parquet(
        InputTables(spark, options.input).path("bar_history")
    )
    for file in staging_store.skipped_bar_files().read().toLocalIterator():
        print(f"skipped {file.path}: {file.status}")
    partial_imports = (
        staging_store.bar_file_accounts()
        .read()
        .filter(f"status = '{IMPORTED}' AND rejected_lines > 0")
    )
    for file in partial_imports.toLocalIterator():
        print(
            f"rejected {file.rejected_lines} of {file.line_count} lines of {file.path}"
        )
    return 0


def _run_compact_command(spark: SparkSession, options: argparse.Namespace) -> int:
    table = getattr(StreamStore(spark, options.store), options.table)()
    table.compact()
    return 0


def _model(spark: SparkSession, options: argparse.Namespace) -> PretrainedModel | None:
    return PretrainedModel(spark, options.model_dir) if options.model_dir else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapeloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made queries")

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--input", required=True, help="the folder of input tables"
    )
    input_parser.add_argument(
        "--model-dir", help="the folder of a pretrained sentiment model"
    )

    daily = commands.add_parser(
        "daily", parents=[input_parser], help="run the news, price and option jobs"
    )
    daily.add_argument("--output", required=True, help="the store folder")
    daily.add_argument(
        "--only",
        nargs="+",
        choices=DATASETS,
        default=DATASETS,
        help="run only these jobs",
    )
    daily.set_defaults(run=_run_daily_command)

    stream = commands.add_parser(
        "stream",
        parents=[input_parser],
        help="follow the input folder with a streaming job",
    )
    stream.add_argument("name", choices=STREAM_NAMES)
    stream.add_argument("--output", required=True, help="the store folder")
    stream.add_argument(
        "--interval",
        help="keep running and look for files this often, as in '1 minute'",
    )
    stream.set_defaults(run=_run_stream_command)

    query = commands.add_parser(
        "query", parents=[input_parser], help="run a ready-made query"
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    query.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    query.add_argument(
        "--store",
        dest="store_dir",
        help="the store folder, for queries that keep a table",
    )
    query.add_argument("--archive-dir", help="the folder of zipped end-of-day reports")
    query.add_argument(
        "--history-dir", help="the folder of a history to import or adopt"
    )
    query.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="show the bars as they stood on this day",
    )
    query.add_argument(
        "--today",
        type=date.fromisoformat,
        help="the day to take as today; by default the UTC date",
    )
    query.add_argument(
        "--test-from",
        type=date.fromisoformat,
        help="the first held-out day, for learned models",
    )
    query.add_argument(
        "--founding-day",
        type=date.fromisoformat,
        help="fix the front-expiry history's first day",
    )
    query.add_argument(
        "--date-formats",
        nargs="+",
        help="the date patterns of price files, as in dd-MM-yyyy",
    )
    query.set_defaults(run=_run_query_command)

    import_bars = commands.add_parser(
        "import-bars", help="turn one CSV file per symbol into the table bar_history"
    )
    import_bars.add_argument("folder", help="the folder of CSV files")
    import_bars.add_argument(
        "--input",
        required=True,
        help="the folder of input tables, which has no bar_history yet",
    )
    import_bars.add_argument(
        "--date-formats",
        nargs="+",
        default=ISO_DATES,
        help="date patterns, as in dd-MM-yyyy",
    )
    import_bars.set_defaults(run=_run_import_bars_command)

    compact = commands.add_parser("compact", help="fold a table's loads into one")
    compact.add_argument("table", choices=COMPACTABLE_TABLES)
    compact.add_argument("--store", required=True, help="the store folder")
    compact.set_defaults(run=_run_compact_command)
    return parser

"""Run lakehouse jobs. Settings and storage credentials come from the Spark configuration."""

from __future__ import annotations

import argparse
import inspect
import logging
import textwrap
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import dashboard, incremental, maintenance, rebuild
from forecourt.plans.upload import land_bronze
from forecourt.queries.index import all_queries
from forecourt.schemas import FEED, GOLD, SILVER, STAGED_FILES
from forecourt.session import build_session
from forecourt.sources.bronze import BronzeStore, list_source_files
from forecourt.sources.containers import read_parquet_tree, read_silver
from forecourt.sources.json_records import write_json_records
from forecourt.sources.layers import create_empty_layer, read_layer, write_layer
from forecourt.sources.serving import ServingTable
from forecourt.sources.synthetic import generate_sales
from forecourt.sources.tables import stream_parquet
from forecourt.streaming import aggregates, ingest, repeats
from forecourt.streaming.runner import StreamRun, monitor_query

MAX_DISPLAY_ROWS = 40

# CLI options are derived from each command's parameter names; those without a default are required.
OPTIONS = {
    "staging": {
        "help": "folder of files to upload, or a packed *.parquet table of them"
    },
    "bronze": {"help": "the Bronze store", "type": BronzeStore},
    "feed": {"help": "Parquet folder of parsed raw records"},
    "silver": {"help": "the Silver folder"},
    "gold": {"help": "the Gold folder"},
    "series": {"help": "the folder of the daily revenue series"},
    "source": {"help": "the folder that the stream writes"},
    "target": {"help": "the folder to write"},
    "layouts": {"help": "Silver folders, the most trusted first", "nargs": "+"},
    "output": {
        "help": "store the whole result below this folder instead of showing its start"
    },
    "checkpoint": {"help": "where the stream keeps its progress and state"},
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "keep_unknown_fields": {
        "help": "pass further fields through",
        "action": "store_true",
    },
    "count": {"help": "how many sales", "type": int},
    "seed": {"help": "the same seed gives the same sales", "type": int},
    "records_per_file": {"help": "the most records in one file", "type": int},
    "name": {
        "help": "one of the queries below",
        "choices": list(all_queries()),
        "metavar": "NAME",
    },
    "data_dir": {"help": "folder of the input tables"},
}

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _write_or_show_tables(tables: Mapping[str, DataFrame], output: str | None) -> None:
    for name, df in tables.items():
        if output:
            write_layer(df, f"{output}/{name}")
        else:
            print(name)
            df.show(MAX_DISPLAY_ROWS, truncate=40)


@command
def generate(
    spark: SparkSession, staging: str, count: int = 100, seed: int | None = None
) -> None:
    """Write synthetic sales to the staging directory, one per file."""
    now = datetime.now()
    sales_df = generate_sales(
        spark, count, int(now.timestamp()) if seed is None else seed, now
    )
    write_json_records(sales_df, staging, records_per_file=1)


@command
def upload(spark: SparkSession, staging: str, bronze: BronzeStore) -> None:
    """Upload the staged files into Bronze."""
    land_bronze(spark, staging, bronze)


@command
def manifest(
    spark: SparkSession, bronze: BronzeStore, output: str | None = None
) -> None:
    """List the Bronze files and report whether any input is available."""
    _write_or_show_tables({"manifest": list_source_files(spark, bronze)}, output)


@command
def clean(
    spark: SparkSession,
    bronze: BronzeStore,
    silver: str,
    keep_unknown_fields: bool = False,
) -> None:
    """Rebuild Silver from Bronze."""
    rebuild.bronze_to_silver(
        spark, bronze, silver, keep_unknown_fields=keep_unknown_fields
    )


@command
def aggregate(spark: SparkSession, silver: str, gold: str) -> None:
    """Rebuild Gold from Silver."""
    rebuild.silver_to_gold(spark, silver, gold)


@command
def publish(spark: SparkSession, gold: str) -> None:
    """Copy Gold to the serving database."""
    rebuild.publish_gold(spark, gold, ServingTable.from_settings(spark))


@command
def run(
    spark: SparkSession,
    bronze: BronzeStore,
    silver: str,
    gold: str,
    keep_unknown_fields: bool = False,
) -> None:
    """Clean, aggregate and publish."""
    lake = rebuild.Lake(bronze, silver, gold)
    serving_table = ServingTable.from_settings(spark)
    rebuild.run_pipeline(
        spark, lake, serving_table, keep_unknown_fields=keep_unknown_fields
    )


@command
def report(
    spark: SparkSession, silver: str, gold: str, output: str | None = None
) -> None:
    """Compute dashboard metrics from the Silver and Gold containers."""
    _write_or_show_tables(dashboard.load_report(spark, gold, silver), output)


@command
def refresh(
    spark: SparkSession,
    staging: str,
    bronze: BronzeStore,
    silver: str,
    gold: str,
    output: str | None = None,
    keep_unknown_fields: bool = False,
) -> None:
    """Upload, clean, aggregate, publish and report."""
    lake = rebuild.Lake(bronze, silver, gold)
    serving_table = ServingTable.from_settings(spark)
    _, tables = dashboard.refresh(
        spark, lake, staging, serving_table, keep_unknown_fields=keep_unknown_fields
    )
    _write_or_show_tables(tables, output)


@command
def merge(spark: SparkSession, feed: str, silver: str, gold: str) -> None:
    """Merge each vehicle's most recently ingested record into Silver and Gold."""
    incremental.merge_feed(read_layer(spark, feed, FEED), silver, gold)


@command
def backfill(spark: SparkSession, feed: str, silver: str, series: str) -> None:
    """Backfill Silver and the daily revenue series with each new vehicle's earliest sale."""
    incremental.backfill_feed(read_layer(spark, feed, FEED), silver, series)


@command
def quarantine_files(spark: SparkSession, bronze: BronzeStore, target: str) -> None:
    """Quarantine malformed Bronze files."""
    maintenance.quarantine_corrupt_files(spark, bronze, target)


@command
def quarantine_records(spark: SparkSession, feed: str, target: str) -> None:
    """Quarantine records that fail validation."""
    maintenance.quarantine_rejected_sales(read_layer(spark, feed, FEED), target)


@command
def compact(spark: SparkSession, bronze: BronzeStore, target: str) -> None:
    """Compact Bronze into a few large files."""
    _write_or_show_tables(
        {"control_totals": maintenance.compact_bronze(spark, bronze, target)}, None
    )


@command
def repair(spark: SparkSession, layouts: list[str], target: str) -> None:
    """Consolidate Silver directories with different layouts."""
    maintenance.repair_silver(spark, {path: path for path in layouts}, target)


@command
def history(spark: SparkSession, feed: str, target: str) -> None:
    """Write the full version history of each vehicle's sale."""
    maintenance.write_sale_history(read_layer(spark, feed, FEED), target)


@command
def archive(
    spark: SparkSession, feed: str, target: str, output: str | None = None
) -> None:
    """Split the feed into records required for a rebuild and an archive of redundant records."""
    deliveries_df = maintenance.archive_redundant_deliveries(
        read_layer(spark, feed, FEED), target
    )
    _write_or_show_tables({"deliveries": deliveries_df}, output)


@command
def drift(
    spark: SparkSession, silver: str, gold: str, output: str | None = None
) -> None:
    """Check for drift between Silver and Gold, and between Gold and the serving table, if any."""
    serving_table = ServingTable.from_settings(spark)
    serving_df = (
        serving_table.read(spark) if serving_table else create_empty_layer(spark, GOLD)
    )
    layer_dfs = read_silver(spark, silver), read_parquet_tree(spark, gold, GOLD)
    _write_or_show_tables(
        {"drift": maintenance.check_serving_drift(*layer_dfs, serving_df)}, output
    )


@command
def export(
    spark: SparkSession, silver: str, target: str, records_per_file: int | None = None
) -> None:
    """Export Silver as JSON records."""
    write_json_records(read_silver(spark, silver), target, records_per_file)


@command
def stream_upload(
    spark: SparkSession,
    staging: str,
    bronze: BronzeStore,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Stream a Parquet table of staged files into Bronze."""
    staged_df = stream_parquet(spark, staging, STAGED_FILES)
    monitor_query(
        ingest.stream_land_bronze(staged_df, bronze, StreamRun(checkpoint, every))
    )


@command
def stream_clean(
    spark: SparkSession,
    bronze: BronzeStore,
    silver: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Append new vehicles to Silver as their files land."""
    files_df = bronze.stream(spark)
    monitor_query(
        ingest.stream_bronze_to_silver(files_df, silver, StreamRun(checkpoint, every))
    )


@command
def stream_gold(
    spark: SparkSession, feed: str, gold: str, checkpoint: str, every: str | None = None
) -> None:
    """Incrementally update Gold from the feed."""
    feed_df = stream_parquet(spark, feed, FEED)
    monitor_query(
        aggregates.stream_gold_metrics(feed_df, gold, StreamRun(checkpoint, every))
    )


@command
def stream_series(
    spark: SparkSession,
    silver: str,
    series: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Incrementally update the daily revenue series from an append-only Silver table."""
    sales_df = stream_parquet(spark, silver, SILVER)
    monitor_query(
        aggregates.stream_daily_revenue(sales_df, series, StreamRun(checkpoint, every))
    )


@command
def stream_quality(
    spark: SparkSession,
    feed: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Track hourly counts of rejected feed records."""
    feed_df = stream_parquet(spark, feed, FEED)
    monitor_query(
        aggregates.stream_cleaning_monitor(
            feed_df, target, StreamRun(checkpoint, every)
        )
    )


@command
def stream_alerts(
    spark: SparkSession,
    feed: str,
    silver: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Emit alerts for vehicles that already exist in Silver with a different sale id."""
    feed_df = stream_parquet(spark, feed, FEED)
    monitor_query(
        repeats.stream_repeat_sale_alerts(
            feed_df, silver, target, StreamRun(checkpoint, every)
        )
    )


@command
def stream_episodes(
    spark: SparkSession,
    feed: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Deduplicate each vehicle's records into sessions (episodes)."""
    feed_df = stream_parquet(spark, feed, FEED)
    monitor_query(
        repeats.stream_dedup_with_expiry(feed_df, target, StreamRun(checkpoint, every))
    )


@command
def episodes(spark: SparkSession, source: str, output: str | None = None) -> None:
    """Read the episodes that stream-episodes has stored so far."""
    _write_or_show_tables({"episodes": repeats.read_sessions(spark, source)}, output)


@command
def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a directory of input tables."""
    _write_or_show_tables({name: all_queries()[name](spark, data_dir)}, output)


def _describe_queries() -> str:
    descriptions = {
        name: " ".join(func.__doc__.split()) for name, func in all_queries().items()
    }
    return "\n".join(
        f"{name}\n{textwrap.indent(textwrap.fill(description), '    ')}"
        for name, description in descriptions.items()
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        if function is query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = _describe_queries()
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=required,
                default=None if required else parameter.default,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    COMMANDS[options.pop("command")](build_session(), **options)

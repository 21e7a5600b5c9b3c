"""Run one job on a lakehouse. Meant to be called by a scheduler; exits with 1 if the job fails."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import chain

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.datasets import (
    CATALOGS,
    DATASETS,
    DELIVERY_SCHEMA,
    RESPONSE_SCHEMA,
    Dataset,
)
from tillhouse.errors import JobError, SettingsError
from tillhouse.plans import cursor, extract, gold, load, transfer
from tillhouse.plans.hourly_runs import run_pending_hours
from tillhouse.plans.incremental_mart import refresh_calendar_mart
from tillhouse.plans.refresh import refresh
from tillhouse.plans.reports import REPORTS, publish_report
from tillhouse.plans.resync import resync
from tillhouse.plans.screening import validate_landed_records
from tillhouse.runtime import session_builder, utc_now
from tillhouse.sources.api import LiveApi, PagedSource, RecordedApi
from tillhouse.sources.api_client import ApiClient
from tillhouse.sources.catalog import register_views
from tillhouse.sources.jdbc import Database
from tillhouse.sources.lakehouse import TABLE_LAYERS, Lakehouse
from tillhouse.sources.paged_sales import DEFAULT_OPTIONS
from tillhouse.sources.snapshot import Snapshot
from tillhouse.streaming import fact, loads, prices, quarantine, sales_source, totals
from tillhouse.streaming.micro_batches import run_until_drained

log = logging.getLogger(__name__)

Options = argparse.Namespace

_DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}
_PAGINATION_OPTIONS = {
    "page_size": "sales per request",
    "max_ids": "widest range of sale ids in one poll, for a source that never ends; default: all",
    "tasks": "requests in flight",
}
_LOADERS = {
    "pending": load.load_pending,
    "newest": load.load_newest,
    "sound-lines": load.load_sound_lines,
}
_BRONZE_STREAMS = {
    **{f"load-{d.name}": partial(loads.bronze_to_silver, dataset=d) for d in DATASETS},
    "customer-dimension": loads.customer_dimension,
    "sales-items": fact.sales_items,
    "price-changes": prices.watch_prices,
    "route-lines": quarantine.route_landed_lines,
}
_FEED_STREAMS = {
    "calendar-kpis": totals.CALENDAR_KPIS,
    "hourly-arrivals": totals.HOURLY_ARRIVALS,
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.job(Lakehouse(session_builder().getOrCreate(), options.root), options)
    except (JobError, PySparkException) as error:
        log.error("%s", error)
        return 1
    return 0


def _init(lake: Lakehouse, options: Options) -> None:
    """Create any missing silver and state tables."""
    lake.declare()
    if options.snapshot:
        Snapshot(lake.spark, options.snapshot).copy_tables(lake)


def _refresh(lake: Lakehouse, options: Options) -> None:
    """Run the full pipeline: extract, load, rebuild gold and check its keys."""
    _show_report(
        refresh(
            _build_source(lake, options), lake, options.run_time, strict=options.strict
        )
    )


def _catch_up(lake: Lakehouse, options: Options) -> None:
    """Load a backlog of batches hour by hour, rebuilding gold after every four successful loads."""
    _show_report(run_pending_hours(lake, options.run_time))


def _extract(lake: Lakehouse, options: Options) -> None:
    """Extract one endpoint's raw records into bronze."""
    source = _build_source(lake, options)
    if options.endpoint == cursor.SALES_SOURCE:
        extract.ingest_sales(source, lake, options.run_time)
    else:
        extract.extract_catalog(source, lake, _DATASETS_BY_NAME[options.endpoint])


def _load(lake: Lakehouse, options: Options) -> None:
    """Upsert landed batches into silver, one dataset at a time. A rejected batch fails the job."""
    datasets = [
        _DATASETS_BY_NAME[name] for name in options.dataset or _DATASETS_BY_NAME
    ]
    results = [
        _LOADERS[options.take](lake, dataset, options.run_time) for dataset in datasets
    ]
    if options.take == "pending":
        load.require_accepted(chain.from_iterable(results))


def _gold(lake: Lakehouse, options: Options) -> None:
    """Rebuild the core gold tables and check their keys, or publish only the named models."""
    for model in options.model or []:
        gold.publish(lake, model, strict=options.strict)
    if not options.model:
        _show_report(gold.build_and_check(lake, strict=options.strict))


def _check(lake: Lakehouse, options: Options) -> None:
    """Check the keys of the published gold tables."""
    _show_report(gold.check_keys(lake))


def _validate(lake: Lakehouse, options: Options) -> None:
    """Validate all landed records against the source's rules and quarantine invalid records."""
    _show_report(validate_landed_records(lake).groupBy("dataset", "verdict").count())


def _report(lake: Lakehouse, options: Options) -> None:
    """Store audits and analyses of the silver tables in the reports layer."""
    for name in options.names:
        log.info(
            "%s: %d rows", name, publish_report(lake, name, options.run_time).count()
        )


def _share(lake: Lakehouse, options: Options) -> None:
    """Register the current tables as Spark catalog views, such as gold.sales_item."""
    register_views(lake, options.prefix)


def _update_mart(lake: Lakehouse, options: Options) -> None:
    """Incrementally refresh the calendar mart with the loads since its last update."""
    _show_report(refresh_calendar_mart(lake).groupBy("change").count())


def _rewind(lake: Lakehouse, options: Options) -> None:
    """Move the sales cursor, by default to just after the last sale in silver."""
    if options.to is None:
        cursor.rewind_to_silver(lake, options.run_time, options.note)
    else:
        cursor.set_cursor(lake, options.to, options.run_time, options.note)


def _resync(lake: Lakehouse, options: Options) -> None:
    """Repair missing or stale sales below the cursor from a delivery feed."""
    feed = lake.spark.read.schema(DELIVERY_SCHEMA).parquet(options.feed)
    log.info("repaired %d sales", resync(lake, feed, options.run_time).count())


def _compact(lake: Lakehouse, options: Options) -> None:
    """Compact small files in a layer's tables. No other job may be writing to them."""
    silver_tables = {dataset.table: lake.silver(dataset) for dataset in DATASETS}
    for (layer, name), table in lake.tables().items():
        if layer == options.layer:
            (silver_tables[name] if layer == "silver" else table).compact()


def _expired(lake: Lakehouse, options: Options) -> None:
    """Print the folders that only old table versions use. Nothing is deleted."""
    for table in lake.tables().values():
        for folder in table.expired_folders(options.keep):
            print(folder)


def _export(lake: Lakehouse, options: Options) -> None:
    """Append a silver table's rows with new keys to a table at spark.tillhouse.jdbc.url."""
    transfer.export_table(lake, *_resolve_database_table(lake, options))


def _export_gold(lake: Lakehouse, options: Options) -> None:
    """Overwrite the exported gold tables in the database at spark.tillhouse.jdbc.url."""
    database = Database.from_settings(lake.spark)
    _show_report(
        transfer.export_gold(lake, database, options.model or transfer.GOLD_KEYS)
    )


def _import(lake: Lakehouse, options: Options) -> None:
    """Upsert a table from the database at spark.tillhouse.jdbc.url into silver."""
    transfer.import_table(lake, *_resolve_database_table(lake, options))


def _sql(lake: Lakehouse, options: Options) -> None:
    """Run a SQL query, using table names such as silver_products and gold_sales_item."""
    lake.register_views()
    result = lake.spark.sql(options.statement)
    if options.output:
        result.write.save(options.output, options.format, header=True)
    else:
        _show_report(result)


def _stream(lake: Lakehouse, options: Options) -> None:
    """Run a streaming job until it has caught up, or indefinitely with --every."""
    writer = _build_stream_writer(lake, options)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_until_drained(writer)


def _build_stream_writer(lake: Lakehouse, options: Options) -> DataStreamWriter:
    if options.name in _BRONZE_STREAMS:
        return _BRONZE_STREAMS[options.name](lake)
    if options.name in _FEED_STREAMS:
        if not options.feed:
            raise SettingsError(f"the stream {options.name} needs --feed")
        feed = lake.spark.readStream.schema(DELIVERY_SCHEMA).parquet(options.feed)
        return _FEED_STREAMS[options.name].keep_current(feed, lake)
    return sales_source.poll_into_silver(
        lake, ApiClient.from_environment(), **_get_pagination_options(options)
    )


def _build_source(lake: Lakehouse, options: Options) -> PagedSource:
    if options.recording:
        return RecordedApi(
            lake.spark.read.schema(RESPONSE_SCHEMA).parquet(options.recording)
        )
    client = ApiClient.from_environment()
    catalog_args = (options.offset_parameter, options.partial)
    return LiveApi(
        lake.spark,
        client,
        options.run_time,
        _get_pagination_options(options),
        *catalog_args,
    )


def _resolve_database_table(
    lake: Lakehouse, options: Options
) -> tuple[Dataset, Database, str]:
    dataset = _DATASETS_BY_NAME[options.name]
    return dataset, Database.from_settings(lake.spark), options.table or dataset.table


def _get_pagination_options(options: Options) -> dict[str, int]:
    return {
        name: value
        for name in _PAGINATION_OPTIONS
        if (value := getattr(options, name)) is not None
    }


def _show_report(report: DataFrame) -> None:
    report.show(100, truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument("--root", required=True, help="the lakehouse folder")
    parser.add_argument(
        "--run-time", type=_parse_timestamp, default=utc_now(), help="default: now"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, job: Callable[[Lakehouse, Options], None]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        command_parser.set_defaults(job=job)
        return command_parser

    add_command("init", _init).add_argument(
        "--snapshot", help="replace their content with this one's"
    )
    refresh_parser = add_command("refresh", _refresh)
    extract_parser = add_command("extract", _extract)
    extract_parser.add_argument(
        "endpoint", choices=[*(c.name for c in CATALOGS), cursor.SALES_SOURCE]
    )
    load_parser = add_command("load", _load)
    load_parser.add_argument(
        "--dataset", action="append", choices=_DATASETS_BY_NAME, help="default: all"
    )
    load_parser.add_argument(
        "--take",
        choices=_LOADERS,
        default="pending",
        help="every pending batch (default), only the newest, or all sound lines of pending ones",
    )
    gold_parser = add_command("gold", _gold)
    gold_parser.add_argument("--model", action="append", choices=gold.MODELS)
    add_command("catch-up", _catch_up)
    add_command("check", _check)
    add_command("validate", _validate)
    add_command("report", _report).add_argument("names", nargs="+", choices=REPORTS)
    add_command("share", _share).add_argument(
        "--prefix", default="", help="for the schema names"
    )
    add_command("update-mart", _update_mart)
    rewind_parser = add_command("rewind", _rewind)
    rewind_parser.add_argument("--to", type=int, help="the next sale id to fetch")
    rewind_parser.add_argument("--note")
    add_command("resync", _resync).add_argument(
        "feed", help="a Parquet table of deliveries"
    )
    add_command("compact", _compact).add_argument(
        "--layer", choices=TABLE_LAYERS, default="silver"
    )
    add_command("expired", _expired).add_argument(
        "--keep", type=int, default=48, help="versions"
    )
    for subparser in (add_command("export", _export), add_command("import", _import)):
        subparser.add_argument("name", choices=_DATASETS_BY_NAME)
        subparser.add_argument(
            "--table", help="in the database; default: the silver table's name"
        )
    export_gold_parser = add_command("export-gold", _export_gold)
    export_gold_parser.add_argument(
        "--model", action="append", choices=transfer.GOLD_KEYS
    )
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--output", help="a new folder for all rows; default: show the first 100"
    )
    sql_parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument(
        "name", choices=["poll-sales", *_BRONZE_STREAMS, *_FEED_STREAMS]
    )
    stream_parser.add_argument("--every", help="trigger interval, such as '1 minute'")
    stream_parser.add_argument(
        "--feed", help="the folder where Parquet files of deliveries arrive"
    )

    for subparser in (refresh_parser, extract_parser):
        subparser.add_argument(
            "--recording", help="a Parquet table of responses to use instead of HTTP"
        )
        subparser.add_argument(
            "--offset-parameter", help="the one that skips catalog records, if any"
        )
        subparser.add_argument(
            "--accept-partial-catalogs", dest="partial", action="store_true"
        )
    for subparser in (refresh_parser, extract_parser, stream_parser):
        for name, help_text in _PAGINATION_OPTIONS.items():
            flag = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                flag, type=int, default=DEFAULT_OPTIONS[name], help=help_text
            )
    for subparser in (refresh_parser, gold_parser):
        subparser.add_argument(
            "--strict", action="store_true", help="fail on a sold product priced 0"
        )
    return parser

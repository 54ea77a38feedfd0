"""One command for each job. The exit code is 1 if a load was refused or a task failed."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillgate.datasets import (
    CONTACTS,
    ORDER_UPDATE_SCHEMA,
    SCORER_REPLY_SCHEMA,
    SHOP_DATASETS,
    TASK_RUN_SCHEMA,
    UPLOAD_SCHEMA,
)
from tillgate.jobs import (
    daily,
    derived_tables,
    error_log,
    generated_contacts,
    loading,
    order_facts,
    order_merges,
    reports,
    upkeep,
    upload_queue,
    weather,
)
from tillgate.plans.catalog import all_plans
from tillgate.quality import defects, rules, verdicts
from tillgate.quality.gates import Gate, ModelGate, RuleGate
from tillgate.quality.scorers import HostedModel
from tillgate.quality.scoring import SAMPLE_SIZE
from tillgate.session import build_session
from tillgate.sources import csv_files
from tillgate.sources.store import MissingTableError, Store
from tillgate.streaming.orders import (
    stream_distinct_orders,
    stream_gated_batches,
    stream_status_counts,
)
from tillgate.streaming.revenue import stream_monthly_revenue
from tillgate.streaming.runner import Pace
from tillgate.streaming.uploads import stream_upload_progress
from tillgate.streaming.weather import stream_daily_weather

log = logging.getLogger("tillgate")

_STREAMS = {
    "weather-log": weather.stream_weather_log,
    "daily-weather": stream_daily_weather,
    "distinct-orders": stream_distinct_orders,
    "status-counts": stream_status_counts,
    "gated-batches": stream_gated_batches,
    "upload-progress": stream_upload_progress,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    args.spark = spark or build_session()
    if "root" in args:
        args.store = Store(args.spark, args.root, args.prefix)
    try:
        return args.run(args) or 0
    except (
        loading.LoadRefusedError,
        MissingTableError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        log.error("%s", error)
        return 1


def _load(args: Namespace) -> None:
    """Load a folder of shop CSV dumps through the gate. A failure goes to the error log."""
    options = {"file_names": dict(args.file), "time_formats": args.time_format}
    with error_log.logging_failure(
        args.store, "command_line", datetime.now(UTC).date(), "load"
    ):
        report = loading.ingest_folder(
            args.store, args.folder, _build_gate(args), **options
        )
    report.summary(args.spark).show(truncate=False)


def _load_undeclared(args: Namespace) -> None:
    """Replace tables of any name with CSV files, inferring each column's type."""
    loading.load_undeclared(args.store, dict(args.tables))


def _upload(args: Namespace) -> None:
    """Check four uploaded CSV files, report on each and load all or none."""
    paths = {name: getattr(args, name) for name in SHOP_DATASETS}
    gate = _build_gate(args, verdicts.STRICT_DEFAULT_SCORE)
    report = loading.ingest_upload(
        args.store, paths, gate, time_formats=args.time_format
    )
    report.summary(args.spark).show(truncate=False)
    report.raise_if_refused()


def _upload_queue(args: Namespace) -> None:
    """Judge a Parquet table of uploaded files and publish the newest upload that passes."""
    _write_or_show(
        upload_queue.process_upload_queue(
            args.store, _read_parquet(args, args.files, UPLOAD_SCHEMA)
        ),
        args,
    )


def _audit_gate(args: Namespace) -> None:
    """Compare a model's recorded scores of uploaded files with a check of each whole file."""
    files = _read_parquet(args, args.files, UPLOAD_SCHEMA)
    replies = _read_parquet(args, args.replies, SCORER_REPLY_SCHEMA)
    _write_or_show(upload_queue.audit_gate(args.store, files, replies), args)


def _order_facts(args: Namespace) -> None:
    """Publish one row per order from a folder of shop CSV dumps, and set aside conflicts and orphans."""
    paths = csv_files.bundle_paths(args.folder, dict(args.file))
    tables = {
        name: csv_files.read_csv(args.spark, path, SHOP_DATASETS[name])
        for name, path in paths.items()
    }
    order_facts.publish_order_facts(args.store, **tables)


def _weather(args: Namespace) -> None:
    """Append the new responses in a landing folder to the weather log."""
    weather.ingest_landed_responses(args.store, args.folder)


def _refresh_feed(args: Namespace) -> None:
    """Append the new responses in a landing folder, and refresh the mart of the newest readings."""
    weather.refresh_feed(args.store, args.folder)


def _replay_weather(args: Namespace) -> None:
    """Rebuild the hourly weather table from the log's raw payloads."""
    weather.replay_hourly_series(args.store)


def _generate_contacts(args: Namespace) -> None:
    """Store invented contacts with planted defects, in a table of their own."""
    gate = _build_gate(args, sample_size=generated_contacts.VALIDATION_SAMPLE_SIZE)
    generated_contacts.publish_generated_contacts(
        args.store, args.count, args.seed, gate
    ).report.raise_if_refused()


def _quality_report(args: Namespace) -> None:
    """Compare the stored contacts and customers, and export that report."""
    if (
        report := reports.write_quality_report(args.store, args.path, args.contacts)
    ) is not None:
        report.show(truncate=False)


def _summary_report(args: Namespace) -> None:
    """Export the ten states with the highest delivered revenue."""
    reports.write_summary_report(args.store, args.path)


def _refresh_marts(args: Namespace) -> None:
    """Rebuild the dashboard's tables."""
    reports.refresh_marts(args.store)


def _daily(args: Namespace) -> int:
    """Load shop, weather and contacts, then write the quality report."""
    sources = daily.DailySources(
        shop=partial(csv_files.read_folder, args.spark, args.shop, dict(args.file)),
        weather=args.weather,
        contacts=(
            partial(csv_files.read_csv, args.spark, args.contacts, CONTACTS)
            if args.contacts
            else None
        ),
    )
    states = daily.run_daily_pipeline(
        args.store,
        args.date,
        sources,
        gate=_build_gate(args),
        time_formats=args.time_format,
        report_path=args.report,
    )
    for task, state in states.items():
        print(f"{task}: {state}")
    return int(daily.FAILED in states.values())


def _log_failures(args: Namespace) -> None:
    """Add the failed attempts in a Parquet table of scheduler notices to the error log."""
    error_log.log_failed_attempts(
        args.store, _read_parquet(args, args.notices, TASK_RUN_SCHEMA)
    )


def _preview_updates(args: Namespace) -> None:
    """Show which stored orders the exports would add or change."""
    _write_or_show(
        order_merges.preview_changes(args.store.read("orders"), _read_updates(args)),
        args,
    )


def _merge_updates(args: Namespace) -> None:
    """Bring order exports into the stored orders."""
    merge = (
        order_merges.insert_new_orders if args.new_only else order_merges.upsert_orders
    )
    log.info("%d orders were added or changed.", merge(args.store, _read_updates(args)))


def _score_updates(args: Namespace) -> None:
    """Have the configured language model score every chunk of every export batch."""
    model = HostedModel.configured_in(args.spark)
    chunks = derived_tables.score_update_chunks(
        args.store,
        _read_updates(args),
        model,
        as_prompt=True,
        calls_per_task=args.calls_per_task,
    )
    _write_or_show(verdicts.combine_chunks(chunks, ["batch_id"]), args)


def _status_history(args: Namespace) -> None:
    """Rebuild the table of status intervals from order exports."""
    derived_tables.write_status_history(args.store, _read_updates(args))


def _quarantine(args: Namespace) -> None:
    """Split a CSV dump of order lines into a clean table and a quarantine, given the stored orders."""
    items = csv_files.read_csv(
        args.spark, args.items, SHOP_DATASETS["items"]
    ).distinct()
    derived_tables.quarantine_items(args.store, items, args.store.read("orders"))


def _sketch_months(args: Namespace) -> None:
    """Rebuild the monthly sketches of distinct customers, sellers and products."""
    stored = args.store.snapshot()
    derived_tables.write_monthly_sketches(
        args.store, stored.read("orders"), stored.read("items")
    )


def _stream(args: Namespace) -> None:
    """Run a streaming job on a landing folder."""
    _STREAMS[args.name](
        args.store, args.folder, _build_stream_settings(args)
    ).awaitTermination()


def _stream_revenue(args: Namespace) -> None:
    """Keep monthly revenue up to date from landing folders of orders and payments."""
    stream_monthly_revenue(
        args.store, args.orders, args.payments, _build_stream_settings(args)
    ).awaitTermination()


def _sql(args: Namespace) -> None:
    """Run SQL over the stored tables."""
    _write_or_show(args.store.sql(args.statement), args)


def _tables(args: Namespace) -> None:
    """List the stored tables and their rows."""
    stored = Store(args.spark, args.root).snapshot()
    for name in sorted(stored.tables):
        print(f"{name}\t{stored.row_count(name)}")


def _compact(args: Namespace) -> None:
    """Rewrite a table into evenly sized files, folding in its upserts."""
    upkeep.compact(args.store, args.table)


def _unused(args: Namespace) -> None:
    """List the data folders that recent versions no longer read."""
    for folder in upkeep.find_unreferenced_folders(args.store, args.keep_versions):
        print(folder)


def _plan(args: Namespace) -> None:
    """Run a ready-made plan on a folder of Parquet dumps."""
    _write_or_show(all_plans()[args.name](args.spark, args.data_dir), args)


def _build_gate(
    args: Namespace,
    missing_score: int = verdicts.LENIENT_DEFAULT_SCORE,
    sample_size: int = SAMPLE_SIZE,
) -> Gate:
    if args.gate == "model":
        return ModelGate(
            HostedModel.configured_in(args.spark), missing_score, sample_size
        )
    if args.gate == "basic":
        return RuleGate(rules.basic_rules, missing_score)
    state_codes = (
        rules.list_state_codes(args.spark.read.parquet(args.states))
        if args.states
        else None
    )
    return RuleGate(rules.standard_rules(state_codes), missing_score)


def _build_stream_settings(args: Namespace) -> Pace:
    return Pace(args.every, state_partitions=args.state_partitions)


def _read_parquet(args: Namespace, path: str, schema: str) -> DataFrame:
    return args.spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def _read_updates(args: Namespace) -> DataFrame:
    return _read_parquet(args, args.updates, ORDER_UPDATE_SCHEMA)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=80)


def _file_name(text: str) -> tuple[str, str]:
    dataset, _, name = text.partition("=")
    if dataset not in SHOP_DATASETS or not name:
        raise argparse.ArgumentTypeError(
            f"expected one of {', '.join(SHOP_DATASETS)}, then =FILE"
        )
    return dataset, name


def _table_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if not table or not path:
        raise argparse.ArgumentTypeError("expected TABLE=CSV")
    return table, path


def _build_parser() -> argparse.ArgumentParser:
    store, gate, csv, names, updates, pace, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    store.add_argument(
        "--store", dest="root", required=True, help="the store's root folder"
    )
    store.add_argument("--prefix", default="", help="put before every table name")
    gate.add_argument(
        "--gate",
        choices=["rules", "basic", "model"],
        default="rules",
        help="default: rules",
    )
    gate.add_argument(
        "--states", help="Parquet table of valid state codes; default: any two capitals"
    )
    csv.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="also read times of this pattern",
    )
    names.add_argument(
        "--file", action="append", default=[], type=_file_name, metavar="DATASET=FILE"
    )
    updates.add_argument("updates", help="Parquet table of order exports")
    pace.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; default: catch up, stop",
    )
    pace.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start; default: shuffle partitions",
    )
    result.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing some",
    )
    result.add_argument("--rows", type=int, default=50, help="rows to show")

    parser = argparse.ArgumentParser(prog="tillgate", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=options, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    command(_load, store, gate, csv, names).add_argument("folder")
    command(_load_undeclared, store).add_argument(
        "tables", nargs="+", type=_table_path, metavar="TABLE=CSV"
    )
    upload = command(_upload, store, gate, csv)
    for dataset in SHOP_DATASETS:
        upload.add_argument(f"--{dataset}", required=True, metavar="CSV")
    command(_upload_queue, store, result).add_argument("files")
    audit = command(_audit_gate, store, result)
    audit.add_argument("files", help="Parquet table of uploaded files")
    audit.add_argument("replies", help="Parquet table of the scorer's replies")
    command(_order_facts, store, names).add_argument("folder")
    command(_weather, store).add_argument("folder")
    command(_refresh_feed, store).add_argument("folder")
    command(_replay_weather, store)
    generate = command(_generate_contacts, store, gate)
    generate.add_argument("--count", type=int, default=generated_contacts.DEFAULT_COUNT)
    generate.add_argument("--seed", type=int, default=defects.SEED)
    quality = command(_quality_report, store)
    quality.add_argument("path", nargs="?", help="default: the store's reports folder")
    quality.add_argument(
        "--contacts", default=CONTACTS.name, help="the table of contacts to describe"
    )
    command(_summary_report, store).add_argument("path")
    command(_refresh_marts, store)
    day = command(_daily, store, gate, csv, names)
    day.add_argument(
        "--date", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    day.add_argument("--shop", required=True, help="folder of shop CSV dumps")
    day.add_argument(
        "--weather", required=True, help="landing folder of weather responses"
    )
    day.add_argument("--contacts", help="CSV file of contacts; default: generate some")
    day.add_argument("--report", help="where to export the quality report")
    command(_log_failures, store).add_argument("notices")
    command(_preview_updates, store, updates, result)
    command(_merge_updates, store, updates).add_argument(
        "--new-only",
        action="store_true",
        help="insert unknown orders and never change a stored one",
    )
    command(_score_updates, store, updates, result).add_argument(
        "--calls-per-task",
        type=int,
        default=1,
        help="model calls that each task makes at once",
    )
    command(_status_history, store, updates)
    command(_quarantine, store).add_argument("items")
    command(_sketch_months, store)
    stream = command(_stream, store, pace)
    stream.add_argument("name", choices=list(_STREAMS))
    stream.add_argument("folder")
    revenue = command(_stream_revenue, store, pace)
    revenue.add_argument("orders")
    revenue.add_argument("payments")
    command(_sql, store, result).add_argument("statement")
    command(_tables, store)
    command(_compact, store).add_argument("table")
    command(_unused, store).add_argument("--keep-versions", type=int, default=1)

    plan, plans = command(_plan, result), all_plans()
    plan.formatter_class = argparse.RawDescriptionHelpFormatter
    plan.epilog = "\n".join(
        f"  {name:32}{inspect.getdoc(run).splitlines()[0]}"
        for name, run in plans.items()
    )
    plan.add_argument("name", choices=list(plans), metavar="name")
    plan.add_argument("data_dir")
    return parser

"""Test the tables each batch job writes, including after failures and reruns."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.shop_files import (
    NOON,
    PAYLOAD,
    write_landing_responses,
    make_valid_records,
    make_records_with_bad_keys,
    write_shop_csvs,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    hex_id,
    parse_utc_datetime,
    money,
    collect_rows,
    fetch_sql_rows,
)
from tillgate.datasets import ORDER_UPDATE_SCHEMA, SHOP_DATASETS, UPLOAD_SCHEMA
from tillgate.jobs import (
    daily,
    derived_tables,
    error_log,
    order_facts,
    order_merges,
    reports,
    upload_queue,
    weather,
)
from tillgate.jobs.generated_contacts import publish_generated_contacts
from tillgate.jobs.loading import ingest_folder
from tillgate.plans import merges
from tillgate.quality.gates import ModelGate, RuleGate
from tillgate.quality.rules import standard_rules
from tillgate.session import create_local_dataframe
from tillgate.sources.csv_files import bundle_paths, read_bundle
from tillgate.sources.dumps import DumpReader
from tillgate.sources.responses import read_responses
from tillgate.sources.store import MissingTableError, Transaction

RUN_DATE = date(2018, 3, 5)


@pytest.fixture
def loaded(store, tmp_path):
    ingest_folder(store, write_shop_csvs(tmp_path / "shop"), RuleGate(standard_rules()))
    return store


@pytest.fixture
def dumps(spark, odd_dir):
    return DumpReader(spark, odd_dir)


def test_weather_ingest_is_idempotent_and_records_rejects(store, tmp_path):
    first_batch = [
        (1, 200, PAYLOAD),
        (2, 200, PAYLOAD),
        (3, 200, "{}"),
        (4, 500, PAYLOAD),
        (5, 200, PAYLOAD[:-1]),
    ]
    folder = write_landing_responses(tmp_path / "landing" / "1.json", first_batch)
    assert weather.ingest_landed_responses(store, folder) == {
        "weather_data": 3,
        "weather_rejects": 2,
    }
    write_landing_responses(tmp_path / "landing" / "2.json", [(6, 200, PAYLOAD)])
    (tmp_path / "landing" / "3.json").write_text("no envelope")
    assert weather.ingest_landed_responses(store, folder) == {
        "weather_data": 1,
        "weather_rejects": 1,
    }
    assert weather.ingest_landed_responses(store, folder) == {
        "weather_data": 0,
        "weather_rejects": 0,
    }
    assert set(
        weather.append_responses(
            store, read_responses(store.spark, folder).limit(0)
        ).values()
    ) == {0}

    ingest_metadata = (parse_utc_datetime(NOON), date(2018, 3, 4))
    readings = [
        (response_id, 1.0, 2.5, 20.5, None, *ingest_metadata, PAYLOAD)
        for response_id in (1, 2, 6)
    ]
    assert_rows(
        store.read("weather_data").drop("line_digest"),
        [*readings, (3, None, None, None, None, *ingest_metadata, "{}")],
    )
    assert_rows(
        store.read("weather_rejects").drop("received_at", "line_digest"),
        [
            (4, 500, "error_status"),
            (5, 200, "not_a_json_object"),
            (None, None, "unreadable_envelope"),
        ],
    )


def test_weather_ingest_stores_each_response_exactly_once(
    store, tmp_path, default_settings
):
    duplicate_key_payload = '{"latitude":1,"current":{"time":"a","time":"b","temperature_2m":1,"temperature_2m":2}}'
    batches = [
        [
            (1, 200, duplicate_key_payload),
            (2, 200, PAYLOAD),
            (2, 200, PAYLOAD),
            (None, 200, PAYLOAD),
        ],
        [(2, 200, PAYLOAD), (None, 200, PAYLOAD), (None, 200, "{}"), (None, 503, None)],
    ]
    for batch_id, responses in enumerate(batches):
        folder = write_landing_responses(
            tmp_path / "landing" / f"{batch_id}.json", responses
        )
        (tmp_path / "landing" / f"junk{batch_id}.json").write_text(
            f"no envelope {batch_id}"
        )
        weather.ingest_landed_responses(store, folder)
    readings_df = store.read("weather_data").select("response_id", "temperature_2m")
    assert_rows(readings_df, [(1, 2.0), (2, 20.5), (None, 20.5), (None, None)])
    assert_rows(
        store.read("weather_rejects").select("reason"),
        [("error_status",), *[("unreadable_envelope",)] * 2],
    )


def test_stream_reads_each_file_once_and_does_not_duplicate_batch_rows(
    spark, store, tmp_path
):
    folder = write_landing_responses(
        tmp_path / "landing" / "1.json", [(1, 200, PAYLOAD)]
    )
    weather.append_responses(store, read_responses(spark, folder))
    weather.stream_weather_log(store, folder).awaitTermination()
    write_landing_responses(tmp_path / "landing" / "1.json", [(7, 200, PAYLOAD)])
    write_landing_responses(tmp_path / "landing" / "2.json", [(2, 200, PAYLOAD)])
    weather.ingest_landed_responses(store, folder)
    assert_rows(store.read("weather_data").select("response_id"), [(1,), (2,)])
    assert all(
        "/ingest_date=2018-03-04/" in file
        for file in store.read("weather_data").inputFiles()
    )


def test_refresh_feed_updates_only_weather_mart_and_is_noop_without_new_responses(
    loaded, tmp_path
):
    reports.refresh_marts(loaded)
    kpis_entry = loaded.snapshot().entry("mart_kpis")
    for start_id, received_at in ((0, NOON), (20, "2016-07-01 00:00:00")):
        responses = [
            (response_id, 200, PAYLOAD)
            for response_id in range(start_id, start_id + 12)
        ]
        folder = write_landing_responses(
            tmp_path / "landing" / f"{start_id}.json", responses, received_at
        )
        weather.refresh_feed(loaded, folder)
    refreshed_snapshot = loaded.snapshot()
    weather.refresh_feed(loaded, folder)

    assert (
        loaded.snapshot() == refreshed_snapshot
        and refreshed_snapshot.entry("mart_kpis") == kpis_entry
    )
    mart_df = loaded.read("mart_recent_readings").select(
        "position", "response_id", "raw_json"
    )
    assert_rows(
        mart_df, [(position, 12 - position, PAYLOAD) for position in range(1, 11)]
    )


def test_order_facts_and_excluded_rows_reconcile_with_source(store, dumps):
    first_counts, rerun_counts = (
        order_facts.publish_order_facts(store, **dumps.shop()) for _ in range(2)
    )
    assert (
        first_counts == rerun_counts
        and first_counts["order_facts"] + first_counts["orders_set_aside"]
        == dumps.distinct("orders").count()
    )

    def sum_column(df, column):
        return df.agg(F.sum(column)).first()[0]

    for name, source_col, fact_col in (
        ("items", "price", "goods"),
        ("payments", "payment_value", "paid"),
    ):
        excluded_df = store.read(f"{name}_set_aside")
        assert {row.reason for row in excluded_df.collect()} == {
            "null_id",
            "unknown_order",
        }
        expected = sum_column(dumps.distinct(name), source_col)
        assert (
            sum_column(store.read("order_facts"), fact_col)
            + sum_column(excluded_df, source_col)
            == expected
        )


def test_replay_overwrites_hourly_table_and_leaves_log_unchanged(store, tmp_path):
    weather.ingest_landed_responses(
        store,
        write_landing_responses(tmp_path / "landing" / "1.json", [(1, 200, PAYLOAD)]),
    )
    log_entry = store.snapshot().entry("weather_data")
    assert [weather.replay_hourly_series(store) for _ in range(2)] == [1, 1]
    assert (
        store.read("weather_hourly").count(),
        store.snapshot().entry("weather_data"),
    ) == (1, log_entry)


def test_error_log_records_each_failed_attempt_once_with_stable_id(store, dumps):
    task_runs_df = dumps.raw("task_runs")
    error_log.log_failed_attempts(store, task_runs_df.filter(F.col("attempt_id") < 60))
    initial_entries = collect_rows(store.read(error_log.ERROR_LOG))
    assert error_log.log_failed_attempts(store, task_runs_df) > 0
    assert error_log.log_failed_attempts(store, task_runs_df) == 0

    entries = collect_rows(store.read(error_log.ERROR_LOG))
    assert set(initial_entries) < set(entries) and len(
        {entry[0] for entry in entries}
    ) == len(entries)
    expected_sql = """
        SELECT DISTINCT attempt_id, dag_id, task_id, execution_date, coalesce(error_text, 'None')
        FROM task_runs WHERE task_state = 'failed'
    """
    assert_rows(
        [entry[1:] for entry in entries], fetch_sql_rows(expected_sql, dumps.folder)
    )


def test_quality_report_counts_match_injected_defects(loaded, tmp_path):
    generated = publish_generated_contacts(loaded)
    invalid_email_count = generated.rows.filter(~F.col("email").contains("@")).count()
    reports.write_quality_report(loaded, tmp_path / "quality.csv", "generated_contacts")

    assert "contacts" not in loaded.snapshot()
    assert generated.report.outcomes["generated_contacts"].rows_kept == 1_010
    assert (tmp_path / "quality.csv").read_text().splitlines() == [
        "dataset,total_rows,duplicate_rows,invalid_emails,null_states",
        f"contacts,1010,10,{invalid_email_count},",
        "customers,10,0,,0",
    ]


def test_rejected_generated_contacts_do_not_overwrite_table(store):
    publish_generated_contacts(store, 30)
    rejecting_gate = ModelGate(
        lambda prompt: f'{{"quality_score_1_to_10": {2 if "20 rows" in prompt else 9}}}',
        sample_size=20,
    )
    assert not publish_generated_contacts(
        store, 500, gate=rejecting_gate
    ).report.published
    assert store.read("generated_contacts").count() == 40


def test_quality_report_skips_unreadable_table(loaded, tmp_path, caplog):
    publish_generated_contacts(loaded, 5)
    for file in loaded.read("generated_contacts").inputFiles():
        # Deliberately corrupt the data file.
        Path(unquote(urlparse(file).path)).write_text("not Parquet")
    assert_rows(
        reports.write_quality_report(loaded, contacts="generated_contacts"),
        [("customers", 10, 0, None, 0)],
    )
    assert "leaves out generated_contacts" in caplog.text


def test_quality_report_propagates_stage_failure(loaded, monkeypatch):
    monkeypatch.setattr(
        reports,
        "quality_summary",
        lambda dataset, df: df.select(F.raise_error("stage lost")),
    )
    with pytest.raises(PySparkException, match="stage lost"):
        reports.write_quality_report(loaded)
    assert "quality_report" not in loaded.snapshot()


def test_reports_are_not_written_when_store_is_missing(store, tmp_path, caplog):
    assert reports.write_quality_report(store, tmp_path / "quality.csv") is None
    assert not reports.write_summary_report(store, tmp_path / "summary.csv")
    assert list(tmp_path.iterdir()) == [] and "There is no store" in caplog.text
    with pytest.raises(MissingTableError, match="customers, orders, items, payments"):
        reports.refresh_marts(store)


def test_summary_report_overwrites_file_but_not_directory(loaded, tmp_path):
    export_path = tmp_path / "summary.csv"
    export_path.write_text("an earlier and much longer export\n" * 10)
    loaded.replace(
        {
            "payments": loaded.read("payments").withColumn(
                "payment_value", F.lit(money("1211909.91"))
            )
        }
    )
    assert reports.write_summary_report(loaded, export_path)
    assert (
        export_path.read_text()
        == "customer_state,total_orders,total_revenue\nAA,10,12119099.10\n"
    )
    with pytest.raises(IsADirectoryError):
        reports.write_summary_report(loaded, tmp_path / "shop")


def test_refresh_marts_commits_atomically_without_weather_data(loaded):
    version = loaded.snapshot().version
    counts = reports.refresh_marts(loaded)
    assert (len(counts), counts["mart_recent_readings"], loaded.snapshot().version) == (
        7,
        0,
        version + 1,
    )
    assert_rows(loaded.read("mart_kpis"), [(10, 10, 100.0, 10)])

    initial_rows_by_mart = {mart: collect_rows(loaded.read(mart)) for mart in counts}
    reports.refresh_marts(loaded)
    for mart, rows in initial_rows_by_mart.items():
        assert_rows(loaded.read(mart), rows)


def test_every_item_is_either_clean_or_quarantined(store, dumps):
    for _ in range(2):
        counts = derived_tables.quarantine_items(
            store, dumps.distinct("items"), dumps.raw("orders")
        )
    assert all(counts.values())
    combined_df = store.read("items_clean").union(
        store.read("items_quarantine").drop("reasons")
    )
    assert_rows(combined_df, collect_rows(dumps.distinct("items")))


def test_insert_new_orders_is_incremental_and_idempotent(store, dumps):
    store.replace({"orders": dumps.distinct("orders")})
    updates_df = dumps.raw("order_updates")
    for batch_filter in (F.col("update_id") < 70, F.col("update_id") >= 70):
        assert (
            order_merges.insert_new_orders(store, updates_df.filter(batch_filter)) > 0
        )
    assert order_merges.insert_new_orders(store, updates_df) == 0
    assert_matches_sql(
        store.read("orders"), merges.MERGE_ORDERS_INSERT_IGNORE_SQL, dumps.folder
    )


def test_upsert_is_atomic_idempotent_and_handles_out_of_order_updates(
    store, dumps, monkeypatch
):
    store.replace({"orders": dumps.distinct("orders")})
    updates_df = dumps.raw("order_updates")
    is_newer_export = F.col("exported_at") > parse_utc_datetime("2017-10-14 03:00")
    order_merges.upsert_orders(store, updates_df.filter(is_newer_export))

    rows_before = collect_rows(store.read("orders"))
    with monkeypatch.context() as skip_commit_patch:
        skip_commit_patch.setattr(Transaction, "commit", lambda transaction: None)
        order_merges.upsert_orders(store, updates_df.filter(~is_newer_export))
    assert_rows(store.read("orders"), rows_before)

    order_merges.upsert_orders(store, updates_df.filter(~is_newer_export))
    merged_snapshot = store.snapshot()
    assert (
        order_merges.upsert_orders(store, updates_df) == 0
        and store.snapshot() == merged_snapshot
    )
    assert_matches_sql(
        store.read("orders"), merges.MERGE_ORDERS_UPSERT_SQL, dumps.folder
    )


def test_upsert_merges_into_table_with_parsed_timestamps(spark, loaded):
    _, unchanged_order, other_order, *_ = make_valid_records("orders")
    update_rows = [
        unchanged_order,
        [*other_order[:2], "canceled", *other_order[3:]],
        [hex_id(99), *other_order[1:]],
    ]
    updates_df = create_local_dataframe(
        spark,
        [(n, 1, parse_utc_datetime(NOON), *row) for n, row in enumerate(update_rows)],
        ORDER_UPDATE_SCHEMA,
    )

    preview_df = order_merges.preview_changes(loaded.read("orders"), updates_df).drop(
        "order_id"
    )
    assert_rows(
        preview_df,
        [
            (0, "unchanged", None, 1),
            (1, "changed", "order_status", 1),
            (2, "new", None, 0),
        ],
    )
    order_merges.upsert_orders(loaded, updates_df)
    reports.refresh_marts(loaded)
    assert_rows(
        loaded.read("mart_statuses").drop("share"), [("delivered", 10), ("canceled", 1)]
    )


def make_uploads_df(spark, *uploads):
    rows = [
        (
            load_id * 4 + file_index,
            load_id,
            name,
            "file.csv",
            parse_utc_datetime(f"2018-01-0{load_id + 1}"),
            "\n".join(lines),
        )
        for load_id, overrides in enumerate(uploads)
        for file_index, name in enumerate(SHOP_DATASETS)
        for lines in [
            [
                ",".join(map(str, record))
                for record in overrides.get(name, make_valid_records(name))
            ]
        ]
    ]
    return create_local_dataframe(spark, rows, UPLOAD_SCHEMA)


def test_upload_queue_publishes_latest_accepted_upload(spark, store):
    header, first, second, *_ = make_valid_records("payments")
    live_upload = {
        "payments": [
            [*header, "note", "Note", ""],
            [*first, "007"],
            [*first, "007"],
            [*second, "NA", "b", "c"],
        ]
    }
    uploads_df = make_uploads_df(
        spark, {}, live_upload, {"items": [["order_id"], ["x"]]}
    )

    report_df = upload_queue.process_upload_queue(store, uploads_df)
    decisions_df = report_df.select("load_id", "accepted", "is_live").distinct()
    assert_rows(decisions_df, [(0, True, False), (1, True, True), (2, False, False)])
    payments_df = store.read("payments")
    extra_dtypes = [(name, "string") for name in ("note", "Note_7", "column_8")]
    assert payments_df.dtypes[4:] == [("payment_value", "decimal(18,2)"), *extra_dtypes]
    assert_rows(
        payments_df.select("order_id", "note"), [(first[0], "007"), (second[0], None)]
    )
    assert store.read("items").count() == 10
    assert [upload_queue.log_rejected_files(store, uploads_df) for _ in range(2)] == [
        1,
        0,
    ]


def test_upload_queue_writes_only_report_when_all_uploads_are_rejected(spark, store):
    upload_queue.process_upload_queue(
        store, make_uploads_df(spark, {"orders": make_valid_records("orders")[:1]})
    )
    assert list(store.snapshot().tables) == ["upload_report"]


@pytest.fixture
def sources(spark, tmp_path):
    shop_paths = bundle_paths(write_shop_csvs(tmp_path / "good"))
    landing_dir = write_landing_responses(
        tmp_path / "landing" / "1.json", [(1, 200, PAYLOAD)]
    )
    return daily.DailySources(
        lambda: read_bundle(spark, shop_paths),
        lambda: read_responses(spark, landing_dir),
    )


def test_failed_task_is_logged_blocks_only_report_and_recovers_on_rerun(
    spark, store, sources, tmp_path, caplog
):
    caplog.set_level(logging.CRITICAL)
    invalid_shop_paths = bundle_paths(
        write_shop_csvs(
            tmp_path / "bad", orders=make_records_with_bad_keys("orders", 4)
        )
    )
    for _ in range(2):
        states = daily.run_daily_pipeline(
            store,
            RUN_DATE,
            replace(sources, shop=lambda: read_bundle(spark, invalid_shop_paths)),
        )
    assert states == {
        "shop": "failed",
        "weather": "success",
        "contacts": "success",
        "report": "upstream_failed",
    }
    assert (
        "customers" not in store.snapshot() and "quality_report" not in store.snapshot()
    )

    assert set(daily.run_daily_pipeline(store, RUN_DATE, sources).values()) == {
        "success"
    }
    assert [
        store.read(name).count()
        for name in ("orders", "weather_data", "generated_contacts")
    ] == [10, 1, 1_010]
    assert (
        len(Path(store.root, "reports", "quality_report.csv").read_text().splitlines())
        == 3
    )
    assert_rows(
        store.read(error_log.ERROR_LOG).drop("id"),
        [
            (
                None,
                "daily_run",
                "shop",
                parse_utc_datetime("2018-03-05"),
                "Dataset orders has score 6/10. Issues: bad_id.",
            )
        ],
    )


def test_missing_source_fails_only_its_own_task(spark, store, sources, tmp_path):
    without_weather = replace(
        sources, weather=lambda: read_responses(spark, tmp_path / "absent")
    )
    states = daily.run_daily_pipeline(store, RUN_DATE, without_weather)
    assert states == {
        "shop": "success",
        "weather": "failed",
        "contacts": "success",
        "report": "upstream_failed",
    }
    assert "PATH_NOT_FOUND" in store.read(error_log.ERROR_LOG).first().error_message

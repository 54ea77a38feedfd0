"""End-to-end tests that run the CLI commands in typical workflow order."""

from __future__ import annotations

import pytest

from tests.shop_files import (
    PAYLOAD,
    write_landing_responses,
    make_records_with_bad_keys,
    write_shop_csvs,
)
from tillgate.cli import main
from tillgate.datasets import SHOP_DATASETS
from tillgate.sources.dumps import DumpReader


@pytest.fixture
def run(spark, store):
    return lambda *args: main([*map(str, args), "--store", store.root], spark)


def test_daily_workflow_from_ingestion_to_reports(run, store, tmp_path, capsys):
    shop_dir = write_shop_csvs(tmp_path / "shop")
    landing_dir = write_landing_responses(
        tmp_path / "landing" / "1.json", [(1, 200, PAYLOAD)]
    )
    commands = [
        ("daily", "--date", "2018-03-05", "--shop", shop_dir, "--weather", landing_dir),
        ("weather", landing_dir),
        ("refresh-feed", landing_dir),
        ("replay-weather",),
        ("order-facts", shop_dir),
        ("load-undeclared", f"receipts={shop_dir}/payments.csv"),
        ("generate-contacts", "--count", 50),
        (
            "quality-report",
            tmp_path / "quality.csv",
            "--contacts",
            "generated_contacts",
        ),
        ("summary-report", tmp_path / "summary.csv"),
        ("refresh-marts",),
        ("sketch-months",),
        ("quarantine", f"{shop_dir}/items.csv"),
        ("compact", "weather_data"),
        ("sql", "SELECT total_revenue * 3 FROM mart_kpis"),
        ("tables",),
        ("unused",),
    ]
    assert [run(*command) for command in commands] == [0] * len(commands)

    stdout = capsys.readouterr().out
    for expected in (
        "report: success",
        "300.0",
        "contacts\t60",
        "items_clean\t10",
        "weather_hourly\t1",
        store.root,
    ):
        assert expected in stdout
    assert (tmp_path / "quality.csv").is_file() and (tmp_path / "summary.csv").is_file()


def test_rejected_loads_and_missing_tables_exit_with_code_one(run, store, tmp_path):
    invalid_dir = write_shop_csvs(
        tmp_path / "bad", items=make_records_with_bad_keys("items", 9)
    )
    assert run("load", invalid_dir) == 1
    assert (
        run("upload", *(f"--{name}={invalid_dir}/{name}.csv" for name in SHOP_DATASETS))
        == 1
    )
    assert run("refresh-marts") == 1
    assert run("load", tmp_path / "mistyped") == 1
    assert run("sql", "SELECT * FROM orders") == 1
    assert (list(store.snapshot().tables), store.read("pipeline_errors").count()) == (
        ["pipeline_errors"],
        2,
    )

    assert (
        run("load", invalid_dir, "--file", "items=absent.csv", "--prefix", "shop_") == 0
    )
    assert sorted(store.snapshot().tables) == [
        "pipeline_errors",
        "shop_customers",
        "shop_orders",
        "shop_payments",
    ]


def test_commands_accept_parquet_exports_updates_and_uploads(
    spark, run, store, odd_dir, tmp_path
):
    for dump in ("order_updates", "raw_orders", "raw_payments"):
        DumpReader(spark, odd_dir).raw(dump).write.parquet(str(tmp_path / dump))
    updates_dir = tmp_path / "order_updates"
    commands = [
        ("upload-queue", f"{odd_dir}/upload_files.parquet"),
        (
            "audit-gate",
            f"{odd_dir}/upload_files.parquet",
            f"{odd_dir}/scorer_replies.parquet",
        ),
        ("log-failures", f"{odd_dir}/task_runs.parquet"),
        ("merge-updates", updates_dir, "--new-only"),
        ("merge-updates", updates_dir),
        ("preview-updates", updates_dir, "--output", tmp_path / "preview"),
        ("score-updates", updates_dir, "--calls-per-task", 4),
        ("status-history", updates_dir),
        ("stream", "distinct-orders", updates_dir, "--state-partitions", 2),
        ("stream-revenue", tmp_path / "raw_orders", tmp_path / "raw_payments"),
    ]
    assert [run(*command) for command in commands] == [0] * len(commands)

    assert {
        row.change for row in spark.read.parquet(str(tmp_path / "preview")).collect()
    } == {"unchanged"}
    tables = "upload_report pipeline_errors chunk_verdicts order_status_history order_rows monthly_revenue".split()
    assert all(store.snapshot().row_count(table) for table in tables)


def test_plan_runs_by_name_and_help_lists_plans(spark, odd_dir, capsys):
    assert main(["plan", "order_status_counts", odd_dir], spark) == 0
    assert "delivered" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["plan", "--help"], spark)
    assert "top_sellers_per_state" in capsys.readouterr().out

"""Tests for the table store: atomic multi-table commits and no lost updates between concurrent writers."""

from __future__ import annotations

from datetime import date
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows, executed_plan
from tillgate.jobs.upkeep import compact, find_unreferenced_folders
from tillgate.session import (
    build_count_pushdown_session,
    run_concurrently,
    scoped_conf,
    new_scratch_path,
    scratch_tables,
    get_shared_dir,
    create_local_dataframe,
)
from tillgate.sources.store import ConcurrentChangeError, MissingTableError, Store


@pytest.fixture
def table(spark):
    return lambda *rows: create_local_dataframe(
        spark, rows, "key string, value int"
    ).coalesce(1)


def test_replace_returns_row_counts_and_preserves_other_tables_and_versions(
    store, table
):
    assert store.replace({"a": table(("x", 1)), "b": table(("y", 2), ("y", 2))}) == {
        "a": 1,
        "b": 2,
    }
    previous_df = store.read("a")
    assert store.replace({"a": table()}) == {"a": 0}

    assert_rows(store.read("a"), [])
    assert_rows(store.read("b"), [("y", 2)] * 2)
    assert_rows(previous_df, [("x", 1)])
    assert_rows(store.snapshot(1).read("a"), [("x", 1)])


def test_failed_write_commits_no_tables(store, table):
    store.replace({"a": table(("old", 1)), "b": table(("old", 1))})
    failing_df = store.read("b").withColumn(
        "value", F.raise_error("disk full").cast("int")
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.replace({"a": table(("new", 2)), "b": failing_df})
    assert_rows(store.read("a").union(store.read("b")), [("old", 1)] * 2)


def test_snapshot_resolves_latest_version_after_each_commit(store):
    for version in range(1, 19):
        with store.transaction() as txn:
            txn.mark("counter", version)
        assert (store.snapshot().version, store.snapshot().mark("counter")) == (
            version,
            version,
        )


def test_append_preserves_existing_files_and_allows_new_columns(store, table):
    with store.transaction() as txn:
        initial_files = txn.append("log", table(("x", 1))).read().inputFiles()
    with store.transaction() as txn:
        txn.append("log", table(("x", 1)).withColumn("note", F.lit("again")))

    assert_rows(store.read("log"), [("x", 1, None), ("x", 1, "again")])
    assert set(initial_files) < set(store.read("log").inputFiles())
    with pytest.raises(ValueError, match="value:int"), store.transaction() as txn:
        txn.append("log", table().withColumn("value", F.lit("text")))


def test_appending_existing_keys_creates_no_new_version(store, table):
    for _ in range(2):
        with store.transaction() as txn:
            txn.append_new("log", table(("x", 1), (None, 2)), ["key"])
    assert (store.snapshot().version, store.read("log").count()) == (1, 2)


def test_upsert_writes_only_incoming_rows_and_compaction_merges_them(
    spark, store, table
):
    store.replace(
        {"t": table(("a", 1), (None, 1), ("b", 1), ("b", 2), ("c", 1), (None, 2))}
    )
    for updates_df in (
        table(("b", 8), ("d", 8)),
        table(),
        table(("b", 9), ("c", None)),
    ):
        with store.transaction() as txn:
            txn.upsert("t", updates_df, ["key"])

    expected = [("a", 1), (None, 1), (None, 2), ("b", 9), ("c", None), ("d", 8)]
    assert_rows(store.read("t"), expected)
    assert (
        spark.read.parquet(store.data_path("t"), recursiveFileLookup=True).count()
        == 6 + 4
    )
    assert store.snapshot().row_count("t") == compact(store, "t") == 6
    assert_rows(store.read("t"), expected)
    assert len(store.read("t").inputFiles()) == 1


def test_count_pushdown_session_uses_parquet_footers_and_preserves_caller_conf(
    spark, store
):
    store.replace({"t": spark.range(20_000, numPartitions=3)})
    with scoped_conf(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        original_conf = spark.conf.getAll
        count_df = (
            Store(build_count_pushdown_session(spark), store.root)
            .read("t")
            .agg(F.count("*"))
        )
        assert spark.conf.getAll == original_conf
    assert_rows(count_df, [(20_000,)])
    assert "PushedAggregation: [COUNT(*)]" in executed_plan(count_df)


def test_count_pushdown_session_handles_nulls_duplicates_upserts_and_empty_tables(
    spark, store, table
):
    edge_case_df = table((None, None), (None, None), ("a", 1), ("a", 1), ("a", 2))
    store.replace({"odd": edge_case_df, "upserted": edge_case_df, "empty": table()})
    with store.transaction() as txn:
        txn.upsert("upserted", table(("a", 3)), ["key"])
    snapshot = Store(build_count_pushdown_session(spark), store.root).snapshot()
    assert [snapshot.read(name).count() for name in ("odd", "upserted", "empty")] == [
        5,
        3,
        0,
    ]


def test_log_stays_partitioned_by_date_across_appends_and_compaction(spark, store):
    rows = [(date(2018, 3, 4), 1), (date(2018, 3, 5), 2), (None, 3)]
    for _ in range(2):
        with store.transaction() as txn:
            txn.append(
                "log",
                create_local_dataframe(spark, rows, "ingest_date date, value int"),
            )
    for files_per_day in (2, 1):
        assert_rows(store.read("log"), rows * 2)
        assert (
            sum(
                "/ingest_date=2018-03-04/" in file
                for file in store.read("log").inputFiles()
            )
            == files_per_day
        )
        compact(store, "log")


def test_sql_is_isolated_from_caller_temp_views(spark, table):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    caller_session.range(3).createTempView("t")
    store = Store.scratch(caller_session)
    store.replace({"t": table(("x", 1))})
    assert_rows(
        store.sql("SELECT value, current_timezone() FROM t"), [(1, "Asia/Tokyo")]
    )
    assert caller_session.table("t").count() == 3


def test_concurrent_writes_to_different_tables_succeed(spark, store, table):
    names = [f"t{i}" for i in range(5)]
    run_concurrently(
        spark,
        {name: partial(store.replace, {name: table((name, 1))}) for name in names},
    )
    assert sorted(store.snapshot().tables) == names


def test_conflicting_commit_to_same_table_is_rejected(store, table):
    with pytest.raises(ConcurrentChangeError), store.transaction() as stale_txn:
        stale_txn.append("t", table(("slow", 1)))
        store.replace({"t": table(("fast", 1))})
    assert_rows(store.read("t"), [("fast", 1)])


def test_manifest_is_never_overwritten(store):
    path = store.manifest_path(1)
    assert [store.files.create_text(path, text) for text in ("first", "second")] == [
        True,
        False,
    ]
    assert store.files.read_text(path) == "first"


def test_sql_resolves_current_tables_by_full_name_and_rejects_invalid_queries(
    spark, store, table
):
    shop_store = Store(spark, store.root, prefix="shop_")
    for value in (1, 2):
        shop_store.replace({"t": table(("x", value))})
        assert_rows(store.sql("SELECT value FROM shop_t"), [(value,)])
    for statement in ("SELECT * FROM t", "SELECT nothing FROM shop_t", "SELEC 1"):
        with pytest.raises(AnalysisException):
            shop_store.sql(statement)
    assert not spark.catalog.tableExists("shop_t")


def test_missing_tables_and_unsafe_names_raise(store, table):
    with pytest.raises(MissingTableError, match="lacks: a, b"):
        store.snapshot().require("a", "b")
    with pytest.raises(ValueError, match="not a table name"):
        store.replace({"../outside": table()})


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(store, table):
    for value in range(3):
        with store.transaction() as txn:
            txn.append("log", table(("x", value)))
    assert find_unreferenced_folders(store) == []

    assert compact(store, "log") == 3
    assert_rows(store.read("log"), [("x", 0), ("x", 1), ("x", 2)])
    assert len(store.read("log").inputFiles()) == 1
    assert (
        len(find_unreferenced_folders(store)),
        find_unreferenced_folders(store, keep_versions=2),
    ) == (3, [])


def test_scratch_tables_are_deleted_on_context_exit(spark, store):
    with scratch_tables(spark) as save:
        (file,) = save(spark.range(1, numPartitions=1)).inputFiles()
        assert store.files.exists(file)
    assert not store.files.exists(file)


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    assert new_scratch_path(spark, "a").startswith(
        spark.conf.get("spark.checkpoint.dir", get_shared_dir(spark))
    )
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_dir_raises(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)

"""Test CSV I/O and quality-gated ingestion."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from tests.odd_dumps import BYTE_ORDER_MARK
from tests.shop_files import (
    NOON,
    make_valid_records,
    make_records_with_bad_keys,
    write_shop_csvs,
)
from tests.support import (
    assert_rows,
    data_dir,
    executed_plan,
    get_local_bytes_read,
    money,
    collect_rows,
)
from tillgate.datasets import PAYMENTS, PURCHASED_AT, SHOP_DATASETS
from tillgate.jobs.loading import (
    LoadRefusedError,
    ingest_folder,
    ingest_upload,
    load_undeclared,
)
from tillgate.jobs.upkeep import find_unreferenced_folders
from tillgate.plans.loads import job_model_gated_ingest
from tillgate.quality.gates import ModelGate, RuleGate
from tillgate.quality.rules import standard_rules
from tillgate.quality.verdicts import STRICT_DEFAULT_SCORE
from tillgate.session import scoped_conf, create_local_dataframe
from tillgate.sources import csv_files
from tillgate.sources.store import Store

RULE_GATE = RuleGate(standard_rules(["AA"]))
STRICT_RULE_GATE = RuleGate(standard_rules(["AA"]), empty_score=STRICT_DEFAULT_SCORE)


def get_row_counts(store):
    return [store.read(name).count() for name in SHOP_DATASETS]


@pytest.fixture(params=["128m", "32b"])
def split_size(request, spark):
    """Vary the maximum partition size so files either fit in one partition or are large enough to split."""
    with scoped_conf(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def test_read_csv_matches_columns_by_name_and_keeps_extras_as_strings(
    spark, tmp_path, split_size
):
    path = tmp_path / "payments.csv"
    lines = [
        "payment_value,zip.code,payment_sequential",
        "1.005,01001,3.0",
        'junk,"NA",3.5',
        "",
        '" 2 "," a,""b"" "',
    ]
    path.write_bytes((BYTE_ORDER_MARK + "\r\n".join(lines)).encode())
    df = csv_files.read_csv(spark, path, PAYMENTS)
    assert df.dtypes == [
        ("payment_value", "decimal(18,2)"),
        ("zip.code", "string"),
        ("payment_sequential", "bigint"),
    ]
    assert collect_rows(df) == [
        (money("1.01"), "01001", 3),
        (None, None, None),
        (money(2), ' a,"b" ', None),
    ]


@pytest.mark.parametrize(
    ("city", "is_split"),
    [('Vila "Nova", Sul', True), ("two\nlines", False), ("a\rb", False)],
)
def test_large_file_is_read_correctly_into_multiple_partitions(
    spark, tmp_path, city, is_split
):
    records = [(str(i), city if i == 2500 else "Alto") for i in range(5000)]
    folder = write_shop_csvs(tmp_path / "in", customers=[("id", "city"), *records])
    with scoped_conf(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = csv_files.read_csv(spark, f"{folder}/customers.csv")
        assert_rows(df, records)
        assert (
            df.rdd.getNumPartitions() > 5
            and ("Exchange" not in executed_plan(df)) == is_split
        )


def test_duplicate_header_keeps_first_column(spark, tmp_path, split_size):
    (tmp_path / "t.csv").write_text(
        "order_id,line1,order_id,ORDER_ID,\na,b,c,d,e\nf,g,h,i,j\n"
    )
    df = csv_files.read_csv(spark, tmp_path / "t.csv", PAYMENTS)
    assert df.columns == ["order_id", "line1", "ORDER_ID_4", "column_5"]
    assert_rows(df, [("a", "b", "d", "e"), ("f", "g", "i", "j")])


def test_load_undeclared_overwrites_schema_without_affecting_other_tables(
    store, tmp_path
):
    (tmp_path / "old.csv").write_text("word\nx\n")
    (tmp_path / "new.csv").write_text(
        "stars,big.id\n5,99999999999999999999\n05,99999999999999999999\n"
    )
    load_undeclared(
        store, {"reviews": tmp_path / "old.csv", "other": tmp_path / "old.csv"}
    )
    assert load_undeclared(store, {"reviews": tmp_path / "new.csv"}) == {"reviews": 1}
    assert store.read("reviews").dtypes == [("stars", "bigint"), ("big.id", "double")]
    assert_rows(store.read("other"), [("x",)])


def test_type_inference_uses_all_rows(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "whole,part.x,flag,word,void\n"
        + "007,1,TRUE,1,\n" * 2_000
        + "NA,-0.5,false,x,\n"
    )
    df = csv_files.with_inferred_types(csv_files.read_csv(spark, tmp_path / "t.csv"))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert_rows(
        df.distinct(), [(7, 1.0, True, "1", None), (None, -0.5, False, "x", None)]
    )


def test_load_undeclared_parses_file_once(spark, store, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text(
        "number,word\n" + "".join(f"{number},word\n" for number in range(200_000))
    )
    bytes_before = get_local_bytes_read(spark)
    assert load_undeclared(store, {"t": path}) == {"t": 200_000}
    assert 1 <= (get_local_bytes_read(spark) - bytes_before) / path.stat().st_size < 2


def test_values_beyond_inference_sample_update_types_before_commit(store, tmp_path):
    header = "to_text,to.double,too_big,flag,late_number,late_text,void\n"
    leading_lines = (
        "007,1,1,true,,,\n7,1,1,true,,,\n" * csv_files._INFERENCE_SAMPLE_ROWS
    )
    (tmp_path / "plain.csv").write_text(header + leading_lines)
    (tmp_path / "late.csv").write_text(
        header + leading_lines + " 7,0.5,99999999999999999999,1,05,x,NA\n"
    )
    paths = {name: tmp_path / f"{name}.csv" for name in ("plain", "late")}
    assert load_undeclared(Store(store.spark, store.root, prefix="new_"), paths) == {
        "plain": 1,
        "late": 3,
    }

    assert store.snapshot().version == 1
    assert_rows(store.read("new_plain"), [(7, 1, 1, True, None, None, None)])
    assert [folder.split("/")[-2] for folder in find_unreferenced_folders(store)] == [
        "new_late"
    ]
    late_df = store.read("new_late")
    assert [dtype for _, dtype in late_df.dtypes] == [
        "string",
        "double",
        "double",
        "string",
        "bigint",
        "string",
        "string",
    ]
    shared_values = (1.0, 1.0, "true", None, None, None)
    assert_rows(
        late_df,
        [
            ("007", *shared_values),
            ("7", *shared_values),
            (" 7", 0.5, 1e20, "1", 5, "x", None),
        ],
    )


@pytest.mark.parametrize(
    ("records", "kinds", "rows"),
    [
        ("", ["string", "string"], []),
        (",NA\nnull,\n", ["string", "string"], [(None, None)]),
        ("x,y\nx,y\nx\n", ["string", "string"], [("x", "y"), ("x", None)]),
        (
            "1,TRUE\n01,true\n1,\n,false\n",
            ["bigint", "boolean"],
            [(1, True), (1, None), (None, False)],
        ),
    ],
)
def test_load_undeclared_handles_empty_files_nulls_and_duplicates(
    store, tmp_path, records, kinds, rows
):
    (tmp_path / "t.csv").write_text("id,value\n" + records)
    for _ in range(2):
        assert load_undeclared(store, {"t": tmp_path / "t.csv"}) == {"t": len(rows)}
        assert [dtype for _, dtype in store.read("t").dtypes] == kinds
        assert_rows(store.read("t"), rows)


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        "a\r\nb",
        "a\rb",
        "\n",
        " x ",
        "\\",
        'a\\"b',
        '"',
        '""',
        "#x",
        "a\0b",
        "\t",
        "y" * 50_000,
        None,
    ]
    rows = [(text, text) for text in texts]
    csv_files.write_csv(
        create_local_dataframe(spark, rows, "first string, last string"),
        tmp_path / "out",
    )
    assert_rows(csv_files.read_csv(spark, tmp_path / "out"), rows)


def test_read_csv_raises_on_mismatched_part_file_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        collect_rows(csv_files.read_csv(spark, tmp_path))


def test_ingest_cleans_rows_reports_counts_and_is_idempotent(spark, store, tmp_path):
    orders = make_valid_records("orders")
    orders[1][4] = "2018-02-30 00:00:00"
    folder = write_shop_csvs(tmp_path / "in", orders=orders + orders[1:3])
    prefixed_store = Store(spark, store.root, prefix="shop_")
    for _ in range(2):
        outcome = ingest_folder(prefixed_store, folder, RULE_GATE).outcomes["orders"]
        assert (outcome.rows_read, outcome.rows_kept, outcome.unreadable_times) == (
            12,
            10,
            1,
        )
        assert outcome.verdict.score == 10
        assert get_row_counts(prefixed_store) == [10] * 4

    stored_df = store.read("shop_orders")
    assert stored_df.columns == orders[0]
    assert stored_df.first()[PURCHASED_AT] == datetime.fromisoformat(NOON)


def test_ingest_accepts_score_seven_and_rejects_six_without_changing_tables(
    store, tmp_path
):
    ingest_folder(
        store,
        write_shop_csvs(
            tmp_path / "seven", payments=make_records_with_bad_keys("payments", 3)
        ),
        RULE_GATE,
    )
    assert get_row_counts(store) == [10] * 4

    snapshot_before = store.snapshot()
    failing_folder = write_shop_csvs(
        tmp_path / "six",
        payments=make_records_with_bad_keys("payments", 4),
        orders=make_valid_records("orders")[:3],
    )
    with pytest.raises(
        LoadRefusedError, match="payments has score 6/10. Issues: bad_id"
    ):
        ingest_folder(store, failing_folder, RULE_GATE)
    assert store.snapshot() == snapshot_before


def test_ingest_skips_missing_file_with_warning(store, tmp_path, caplog):
    ingest_folder(store, write_shop_csvs(tmp_path / "all"), RULE_GATE)
    report = ingest_folder(
        store,
        write_shop_csvs(
            tmp_path / "some", items=None, orders=make_valid_records("orders")[:3]
        ),
        RULE_GATE,
    )
    assert (report.skipped, get_row_counts(store)) == (("items",), [10, 2, 10, 10])
    assert "Skipping dataset items" in caplog.text


def test_ingest_supports_custom_file_names_and_time_formats(store, tmp_path):
    header, first, *_ = make_valid_records("orders")
    (tmp_path / "dump_7.csv").write_text(
        f"{','.join(header[:4])}\n{','.join(first[:3])},04/03/2018 12:00\n"
    )
    ingest_folder(
        store,
        tmp_path,
        RULE_GATE,
        file_names={"orders": "dump_7.csv"},
        time_formats=["dd/MM/yyyy HH:mm"],
    )
    assert_rows(store.read("orders"), [(*first[:3], datetime.fromisoformat(NOON))])


def test_upload_requires_all_four_files(store, tmp_path):
    with pytest.raises(FileNotFoundError, match="lacks: items"):
        ingest_upload(
            store,
            csv_files.bundle_paths(write_shop_csvs(tmp_path / "in", items=None)),
            STRICT_RULE_GATE,
        )


def test_upload_reports_every_file_and_loads_none_if_any_fails(spark, store, tmp_path):
    folder = write_shop_csvs(
        tmp_path / "in",
        customers=[record[:-1] for record in make_valid_records("customers")],
        items=make_valid_records("items")[:1],
        payments=make_records_with_bad_keys("payments", 5)
        + make_valid_records("payments")[-1:],
    )
    report = ingest_upload(store, csv_files.bundle_paths(folder), STRICT_RULE_GATE)
    assert collect_rows(report.summary(spark)) == [
        (
            "customers",
            None,
            None,
            None,
            "SCHEMA ERROR",
            "missing column customer_state",
            False,
        ),
        ("orders", 10, 0, "10/10", "PASSED", "None", False),
        ("items", 0, 0, "0/10", "FAILED", "None", False),
        ("payments", 10, 1, "5/10", "FAILED", "bad_id", False),
    ]
    assert (list(report.refusals), store.snapshot().version) == (
        ["customers", "items", "payments"],
        0,
    )


def test_zero_byte_file_is_a_schema_error(store, tmp_path):
    report = ingest_upload(
        store,
        csv_files.bundle_paths(write_shop_csvs(tmp_path / "in", orders=[])),
        STRICT_RULE_GATE,
    )
    assert report.outcomes["orders"].status == "SCHEMA ERROR"


def test_upload_keeps_extra_columns_and_detects_timestamp_columns_by_name(
    store, tmp_path
):
    header, *records = make_valid_records("orders")
    orders = [
        [*header, "note", "updated_by"],
        *([*record, "007", "ana"] for record in records),
    ]
    paths = csv_files.bundle_paths(write_shop_csvs(tmp_path / "in", orders=orders))
    assert ingest_upload(store, paths, STRICT_RULE_GATE).published
    assert_rows(
        store.read("orders").select("order_approved_at", "note", "updated_by"),
        [(NOON, "007", None)] * 10,
    )


def test_model_gate_samples_five_cleaned_rows_per_dataset(store, tmp_path):
    def scorer(prompt):
        sample = json.loads(prompt.splitlines()[-1])
        score = 3 if "'items'" in prompt else 9
        return json.dumps(
            {
                "quality_score_1_to_10": score,
                "issues_found": [f"Saw {len(set(map(str, sample)))}"],
            }
        )

    header, *records = make_valid_records("items")
    with pytest.raises(
        LoadRefusedError,
        match=r"^Load refused. Dataset items has score 3/10. Issues: Saw 5.$",
    ):
        ingest_folder(
            store,
            write_shop_csvs(tmp_path / "in", items=[header, *records * 9]),
            ModelGate(scorer),
        )
    assert store.snapshot().version == 0


def test_model_failure_rejects_load_with_original_error(store, tmp_path):
    def scorer(prompt):
        raise ConnectionError("quota used up")

    with pytest.raises(LoadRefusedError, match="ConnectionError: quota used up"):
        ingest_folder(store, write_shop_csvs(tmp_path / "in"), ModelGate(scorer))


def test_missing_model_allows_scheduled_load_but_rejects_upload(store, tmp_path):
    folder = write_shop_csvs(tmp_path / "in")
    assert not ingest_upload(
        store, csv_files.bundle_paths(folder), ModelGate(None, STRICT_DEFAULT_SCORE)
    ).published
    assert ingest_folder(store, folder, ModelGate(None)).published


@pytest.mark.parametrize(
    ("scorer", "outcome"),
    [
        (None, ("skipped", False)),
        (lambda _: '{"quality_score_1_to_10": 7}', ("scored", True)),
    ],
)
def test_model_gated_ingest_requires_scorer_to_publish(spark, scorer, outcome):
    report_df = job_model_gated_ingest(spark, data_dir("sf0.001"), scorer)
    assert_rows(report_df.select("verdict", "published"), [outcome] * 4)

"""Tests for data cleaning, record matching, outlier detection and defect injection."""

from __future__ import annotations

import math
import re
import uuid

import pytest

from tests import brute_force
from tests.support import assert_rows, data_dir, money, collect_rows, fetch_sql_rows
from tillgate.datasets import CONTACTS, ORDERS, PAYMENTS, PURCHASED_AT
from tillgate.plans import quality, samples
from tillgate.quality import cleaning, defects, matching, outliers
from tillgate.session import scoped_conf, create_local_dataframe


@pytest.fixture(params=["given", "odd"])
def folder(request, odd_dir):
    return data_dir("sf0.01") if request.param == "given" else odd_dir


def test_cleaning_order_determines_whether_invalid_timestamps_are_deduplicated(spark):
    rows = [("o1", "bad-a"), ("o1", "bad-b"), ("o1", "bad-b")]
    orders = create_local_dataframe(
        spark, rows, f"order_id string, {PURCHASED_AT} string"
    )
    assert_rows(
        cleaning.drop_copies_then_parse(ORDERS, orders),
        [("o1", None, 1, 1), ("o1", None, 2, 1)],
    )
    assert_rows(cleaning.parse_then_drop_copies(ORDERS, orders), [("o1", None, 3)])


def test_timestamp_columns_are_detected_by_case_sensitive_substring():
    assert cleaning.find_timestamp_columns(
        [PURCHASED_AT, "order_approved_at", "updated_by", "DATE"]
    ) == [PURCHASED_AT, "updated_by"]


def test_near_duplicates_match_brute_force(spark, folder):
    expected = brute_force.find_near_duplicates(
        fetch_sql_rows("FROM customer_contacts", folder)
    )
    assert expected
    assert_rows(quality.near_duplicate_contacts(spark, folder), expected)


def test_shared_email_links_five_customers_but_not_six(spark):
    # Synthetic contacts.
    rows = [(f"a{n}", None, " Shared@mail.example", None) for n in range(5)]
    rows += [(f"b{n}", None, "placeholder@mail.example", None) for n in range(6)]
    rows += [
        ("a4", None, "next@mail.example", None),
        ("b0", None, "NEXT@mail.example", None),
    ]
    clusters = matching.resolve_identities(
        create_local_dataframe(spark, rows * 2, CONTACTS.schema)
    )
    linked_rows = [
        (customer_id, "a0", 6) for customer_id in ("a0", "a1", "a2", "a3", "a4", "b0")
    ]
    assert_rows(clusters, linked_rows + [(f"b{n}", f"b{n}", 1) for n in range(1, 6)])


def test_payment_bounds_match_brute_force(spark, folder):
    expected = brute_force.compute_payment_bounds(
        fetch_sql_rows("FROM raw_payments", folder)
    )
    assert_rows(quality.payment_bounds_clipping(spark, folder), expected)


def test_clipping_converges_with_nearly_equal_values(spark):
    values_by_type = {
        "layered": ["10.00", "11.00"] * 30 + ["30.00", "900.00", "900000.00"],
        "one cent off": ["9999999.00"] * 40 + ["9999999.01"],
        "evenly close": ["9999999.00", "9999999.01", "9999999.02"] * 40,
        "equal": ["0.10"] * 30,
        None: ["5.00", "0.00", "-5.00"],
    }
    rows = [
        ("o", n, payment_type, None, money(value))
        for payment_type, values in values_by_type.items()
        for n, value in enumerate(values)
    ]
    assert_rows(
        outliers.payment_bounds(create_local_dataframe(spark, rows, PAYMENTS.schema)),
        brute_force.compute_payment_bounds(rows),
    )


def test_price_outliers_exclude_boundary_values_and_count_duplicates_once(spark):
    prices = {
        "flat": ["10.00"] * 8 + ["11.00", "11.01"],
        "rare": ["10.00"] * 8 + ["999.00"],
    }
    rows = [
        ("o", n, product, money(price))
        for product, values in prices.items()
        for n, price in enumerate(values)
    ]
    schema = (
        "order_id string, order_item_id bigint, product_id string, price decimal(18,2)"
    )
    outliers_df = outliers.find_price_outliers(
        create_local_dataframe(spark, rows * 2, schema)
    )
    assert_rows(outliers_df, [("o", 9, "flat", money("11.01"), 10.0, 0.0)])


def test_injected_defects_are_flagged_and_other_data_is_unchanged(spark, folder):
    distinct_rows = fetch_sql_rows(
        "SELECT DISTINCT * FROM customer_contacts ORDER BY ALL NULLS FIRST", folder
    )
    dirty_rows = collect_rows(samples.inject_defects(spark, folder))
    results_by_contact = {row[:4]: row[5:] for row in dirty_rows if not row[4]}

    assert_rows([row[:4] for row in dirty_rows], distinct_rows + distinct_rows[:10])
    assert all(row[5:] == results_by_contact[row[:4]] for row in dirty_rows)
    for (_, _, original_email, _), (email, corrupted) in results_by_contact.items():
        assert email == (
            original_email.replace("@", "") if corrupted else original_email
        ) and corrupted == (email != original_email)
    eligible_count = sum("@" in (row[2] or "") for row in distinct_rows)
    assert abs(
        sum(corrupted for _, corrupted in results_by_contact.values())
        - 0.05 * eligible_count
    ) <= 1 + math.sqrt(eligible_count)


def test_email_corruption_depends_on_seed_not_partitioning(spark):
    contacts = defects.generate_contacts(spark, 2_000)
    corrupted_rows = collect_rows(defects.corrupt_emails(contacts).filter("corrupted"))
    assert_rows(
        defects.corrupt_emails(contacts.repartition(7)).filter("corrupted"),
        corrupted_rows,
    )
    assert (
        len(
            set(corrupted_rows)
            & set(collect_rows(defects.corrupt_emails(contacts, seed=1)))
        )
        < len(corrupted_rows) / 4
    )


@pytest.mark.parametrize(("count", "copies"), [(0, 0), (10, 0), (11, 10), (5_000, 10)])
def test_generated_contacts_end_with_duplicates_of_first_rows(spark, count, copies):
    rows = sorted(collect_rows(defects.generate_dirty_contacts(spark, count)))
    assert [row[0] for row in rows] == list(range(1, count + copies + 1))
    assert [row[1:] for row in rows[count:]] == [row[1:] for row in rows[:copies]]

    assert len({row[1] for row in rows}) == count and all(
        uuid.UUID(row[1]).version == 4 for row in rows
    )
    assert (
        len({row[2] for row in rows}) >= 0.9 * count
        and len({row[4] for row in rows}) >= 0.5 * count
    )
    assert all(
        re.fullmatch(r"[a-z]+\.[a-z]+[0-9]+@?example\.[a-z]+", row[3]) for row in rows
    )
    assert abs(
        sum("@" not in row[3] for row in rows[:count]) - 0.05 * count
    ) <= 1 + math.sqrt(count)
    with scoped_conf(spark, {"spark.sql.leafNodeDefaultParallelism": "5"}):
        assert_rows(defects.generate_dirty_contacts(spark, count), rows)

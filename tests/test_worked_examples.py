"""Test plans against small, hand-computed examples using Spark's default settings."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from tests.odd_dumps import STATES, write_dumps
from tests.support import (
    assert_rows,
    executed_plan,
    hex_id,
    parse_utc_datetime,
    get_join_row_counts,
    money,
    shuffled_rows,
)
from tillgate.plans.catalog import all_plans
from tillgate.sources import responses
from tillgate.sources.dumps import DATASET_DUMPS


@pytest.fixture
def run(spark, tmp_path, default_settings):
    def run_plan(name, **tables):
        dumps = {
            DATASET_DUMPS.get(table, table): rows for table, rows in tables.items()
        }
        return all_plans()[name](
            spark, write_dumps({"state_codes": STATES, **dumps}, tmp_path)
        )

    return run_plan


def day(text):
    """Build a 2018 shop timestamp string from ``MM-dd`` or ``MM-dd HH``."""
    return text and f"2018-{text}{' 00' * (' ' not in text)}:00:00"


def customer(customer_id, state="AA", person=None, city=None):
    return customer_id, person, None, city, state


def order(
    order_id,
    customer_id="c",
    status="delivered",
    bought="01-10",
    approved=None,
    shipped=None,
    came=None,
    promised=None,
):
    return (
        order_id,
        customer_id,
        status,
        *map(day, (bought, approved, shipped, came, promised)),
    )


def item(order_id, item_id=1, product_id="p", seller="s", limit=None, price=1):
    return order_id, item_id, product_id, seller, day(limit), money(price), money(0)


def payment(order_id, value, sequence_number=1):
    return order_id, sequence_number, "voucher", 1, money(value)


def response(response_id, received_at, temperature=None, forecasts=(), status=200):
    hourly = {
        "time": [f"2018-01-10T{hour}" for hour, _ in forecasts],
        "temperature_2m": [t for _, t in forecasts],
    }
    body = {
        "latitude": -10.5,
        "longitude": -40,
        "current": {"temperature_2m": temperature},
        "hourly": hourly,
    }
    return (
        response_id,
        status,
        json.dumps(body),
        parse_utc_datetime(f"2018-{received_at}"),
    )


def upload(file_id, text, dataset="items", load_id=1):
    return file_id, load_id, dataset, "file.csv", parse_utc_datetime("2018-01-10"), text


def reply(load_id, dataset, score, issues=(), outcome="answered"):
    body = json.dumps({"quality_score_1_to_10": score, "issues_found": issues})
    return 0, load_id, dataset, 0, parse_utc_datetime("2018-01-10"), outcome, body, None


def test_mean_payment_ignores_null_values_and_null_order_ids(run):
    payments = [payment("a", "0.01"), payment("a", "0.02", 2), payment("a", None, 3)]
    payments += [payment("b", None), payment(None, 5)]
    assert_rows(
        run("round_money", payments=payments), [("a", 0.03, 0.02), ("b", None, None)]
    )


def test_growth_requires_previous_calendar_month(run):
    orders = [order("1"), order("2", bought="02-01"), order("3", bought="04-01")]
    orders += [order("4", "d"), order("5", status="x")]
    payments = [
        payment(order_id, value)
        for order_id, value in zip("12345", (10, 15, 5, 30, 99), strict=True)
    ]
    assert_rows(
        run(
            "state_monthly_growth",
            customers=[customer("c"), customer("d", None)],
            orders=orders,
            payments=payments,
        ),
        [
            ("AA", "2018-01", 10.0, None, 10.0, 0.25),
            ("AA", "2018-02", 15.0, 0.5, 25.0, 1.0),
            ("AA", "2018-04", 5.0, None, 30.0, 1.0),
            (None, "2018-01", 30.0, None, 30.0, 0.75),
        ],
    )


def test_multi_state_account_counts_in_each_state_without_join_fanout(run):
    states = [None, *(f"S{i}" for i in range(19))]
    customers = [
        *(customer("c", state) for state in states),
        customer("c", "S0", city="again"),
        customer("d", "S0"),
    ]
    orders = [*(order(str(i)) for i in range(100)), order("other", "d")]
    items = [*(item(str(i)) for i in range(100)), item("other", seller="r", price=200)]
    top_sellers = run(
        "top_sellers_per_state", customers=customers, orders=orders, items=items
    )
    other_state_rows = [
        (state, 1, "s", 100, 100.0, 1.0) for state in states if state != "S0"
    ]
    assert_rows(
        top_sellers,
        [
            ("S0", 1, "r", 1, 200.0, 0.5),
            ("S0", 2, "s", 200, 200.0, 0.5),
            *other_state_rows,
        ],
    )
    assert max(get_join_row_counts(top_sellers)) == len(orders)


def test_state_totals_add_no_extra_shuffle_of_items_or_accounts(run, many_tasks):
    customers = [*(customer(f"c{i}") for i in range(70)), customer("c0", "BB")]
    orders = [order(str(i), f"c{i}") for i in range(50)]
    items = [item(str(i), seller=seller) for i in range(50) for seller in "abcde"]
    shuffle_sizes = shuffled_rows(
        run("top_sellers_per_state", customers=customers, orders=orders, items=items)
    )
    # Items are shuffled to deduplicate, aggregate and join to orders. Accounts are also shuffled to count their states.
    assert shuffle_sizes.count(len(items)) == 3
    assert shuffle_sizes.count(71) + shuffle_sizes.count(70) == 4


def test_state_share_includes_sellers_outside_top_ten(run):
    items = [item("1", seller=seller, price=2) for seller in "abcdefghijk"] + [
        item("1", seller="z", price=-21)
    ]
    top_sellers = run(
        "top_sellers_per_state",
        customers=[customer("c")],
        orders=[order("1")],
        items=items,
    )
    assert_rows(
        top_sellers,
        [
            ("AA", rank, seller, 1, 2.0, 2.0)
            for rank, seller in enumerate("abcdefghij", 1)
        ],
    )


def test_top_sellers_handles_nulls_duplicate_ids_and_zero_state_revenue(run):
    customers = [
        customer("c", None),
        customer("c", None),
        customer("c", None, city="again"),
    ]
    customers += [customer("d", ""), customer(None)]
    orders = [
        order("1"),
        order("1", bought="02-01"),
        order("2", "d"),
        order("3", None),
        order(None),
    ]
    items = [
        item("1", price=3),
        item("1", price=3),
        item("1", seller=""),
        item("1", seller=None),
    ]
    items += [
        item("1", price=None),
        item("2", price=5),
        item("2", seller="r", price=-5),
        item("3"),
        item(None),
    ]
    assert_rows(
        run("top_sellers_per_state", customers=customers, orders=orders, items=items),
        [
            (None, 1, "s", 4, 12.0, 0.75),
            (None, 2, "", 4, 4.0, 0.25),
            ("", 1, "s", 1, 5.0, None),
            ("", 2, "r", 1, -5.0, None),
        ],
    )


def test_seller_id_does_not_join_to_identical_customer_id(run, many_tasks):
    customers = [customer("c"), customer("s", "BB"), customer("s", "CC")]
    top_sellers = run(
        "top_sellers_per_state",
        customers=customers,
        orders=[order("1")],
        items=[item("1", seller="s")],
    )
    assert_rows(top_sellers, [("AA", 1, "s", 1, 1.0, 1.0)])


def test_retention_tracks_unique_customers_across_accounts(run):
    customers = [
        customer("c", person="ana"),
        customer("d", person="ana"),
        customer("e", person="bo"),
        customer("f"),
    ]
    orders = [
        order("1"),
        order("2", "d", bought="03-31"),
        order("3", "e"),
        order("4", "e"),
        order("5", "f"),
    ]
    expected = [("2018-01", 0, 2, 2, 1.0), ("2018-01", 2, 1, 2, 0.5)]
    assert_rows(run("cohort_retention", customers=customers, orders=orders), expected)


def test_delivery_is_late_only_after_estimated_date(run):
    orders = [
        order(ts, came=ts, promised="01-12")
        for ts in ("01-11", "01-12 12", "01-14", "01-20 12", "01-09")
    ]
    performance = run(
        "delivery_performance",
        customers=[customer("c", "BB"), customer("c")],
        orders=orders,
    )
    assert_rows(performance, [("AA", "2018-01", 4, 4.5, 2.5, 10.5, 0.5)])


def test_shipping_delay_uses_earliest_ship_time_per_order(run):
    orders = [order("a", shipped="01-12 06"), order("a", shipped="01-20")]
    items = [item("a", 1, limit="01-12"), item("a", 2, limit="01-12 06"), item("a", 3)]
    items += [item("b", seller="t", limit="01-01")]
    expected = [("s", 3, 2, 1, 0.5, 6.0), ("t", 1, 0, 0, None, None)]
    assert_rows(run("seller_shipping_delays", orders=orders, items=items), expected)


def test_forecast_accuracy_uses_hourly_mean_and_parses_once(run, monkeypatch):
    parse_calls = []
    original_parse = responses.parse_object
    monkeypatch.setattr(
        responses,
        "parse_object",
        lambda *args: parse_calls.append(1) or original_parse(*args),
    )
    weather_rows = [
        response(
            1,
            "01-10 08:59",
            0,
            [("08:00", 9), ("10:00", 14), ("10:30", 9), ("11:00", 9)],
        ),
        response(2, "01-10 08:00", None, [("10:00", 22), ("10:00", "9")]),
        response(3, "01-10 10:05", 10),
        response(4, "01-10 10:55", 20),
    ]
    accuracy = run("forecast_accuracy", weather_responses=weather_rows)
    assert_rows(accuracy, [(2, 2, 4.0, 5.0)])
    assert len(parse_calls) == 1 and "body" not in executed_plan(accuracy)


def test_asof_join_matches_latest_reading_at_or_before_purchase(run):
    weather_rows = [
        response(1, "01-10 00:00", 1),
        response(2, "01-10 00:00", 2),
        response(3, "01-10 02:00", 3),
    ]
    orders = [
        order("on"),
        order("after", bought="01-10 01"),
        order("early", bought="01-09"),
        order("lost", "nobody"),
    ]
    matched = run(
        "orders_weather_asof",
        customers=[customer("c")],
        orders=orders,
        weather_responses=weather_rows,
    )
    expected = [
        ("on", 2.0, 0),
        ("after", 2.0, 3600),
        ("early", None, None),
        ("lost", None, None),
    ]
    assert_rows(matched.select("order_id", "temperature_2m", "age_seconds"), expected)


def test_latest_reading_preserves_nulls(run):
    weather_rows = [
        response(9, "01-09", 5),
        response(1, "01-10", 6),
        response(2, "01-10"),
    ]
    weather_rows += [response(3, "01-11", 7, status=500)]
    expected = (
        -10.5,
        -40.0,
        2,
        None,
        None,
        parse_utc_datetime("2018-01-10"),
        weather_rows[2][2],
    )
    assert_rows(run("latest_reading", weather_responses=weather_rows), [expected])


def test_pareto_accumulates_share_in_descending_revenue_order(run):
    sales = [("b", 1), ("b", 1), ("a", 2), ("c", 6), ("c", -1), (None, 9)]
    items = [
        item("o", item_id, product_id, price=price)
        for item_id, (product_id, price) in enumerate(sales)
    ]
    expected = [("c", 1, 6.0, 1, 0.6), ("a", 1, 2.0, 2, 0.8), ("b", 2, 2.0, 3, 1.0)]
    assert_rows(run("product_revenue_pareto", items=items + items[:1]), expected)


def test_profile_counts_code_points_and_distinguishes_empty_from_null(run):
    profile = run(
        "column_profile",
        customers=[customer("c", city=city) for city in ("", "é😀", "é😀", None)],
    )
    assert_rows(
        profile.filter(
            "column_name IN ('customer_city', 'customer_unique_id', 'price')"
        ),
        [
            ("customers", "customer_city", 4, 1, 2, 2, 0, 2),
            ("customers", "customer_unique_id", 4, 4, 0, 0, None, None),
            ("items", "price", 0, 0, 0, 0, None, None),
        ],
    )


def test_exact_duplicates_are_not_key_conflicts(run):
    customers = [
        customer("c"),
        customer("c"),
        customer("c", "BB"),
        customer("d"),
        customer(None),
        customer(None),
    ]
    payments = [payment("o", 1), payment("o", 1), payment("o", 1, 2)]
    conflicts = run("key_conflicts", customers=customers, payments=payments)
    assert_rows(
        conflicts,
        [("customers", "c", None, 3, 2, 1, True), ("payments", "o", 1, 2, 1, 1, False)],
    )


def test_orphans_are_counted_in_both_directions(run):
    orders = [order("1"), order("2", "C"), order("3", "C"), order("4", None)]
    customers = [customer("c"), customer("d")]
    items = [item("1"), item("9")]
    assert_rows(
        run("referential_integrity", customers=customers, orders=orders, items=items),
        [
            ("orders", "customers", 4, 1, 2, 1, 1),
            ("customers", "orders", 2, 0, 1, 1, 1),
            ("items", "orders", 2, 0, 1, 1, 1),
            ("orders", "items", 4, 0, 3, 3, 1),
            ("payments", "orders", 0, 0, 0, 0, 0),
            ("orders", "payments", 4, 0, 4, 4, 0),
        ],
    )


def test_timeline_anomalies_are_reported_by_type(run):
    orders = [
        order("sound", approved="01-10", shipped="01-10", came="01-10"),
        order("back", status=None, approved="01-09", shipped="01-08", came="01-07"),
        order("blank"),
        order("blank", came="02-30"),
    ]
    anomalies = (
        "approved_before_purchase",
        "shipped_before_approval",
        "delivered_before_shipping",
    )
    anomalies += ("delivered_before_purchase", "time_without_delivered")
    expected = [
        ("blank", "delivered_without_time", 2),
        *(("back", anomaly, 1) for anomaly in anomalies),
    ]
    assert_rows(run("order_timeline_anomalies", orders=orders), expected)


def test_row_violating_two_rules_is_penalized_once(run):
    payments = [
        payment(hex_id(1), 10_000),
        payment(hex_id(1), 10_000),
        payment(hex_id(2), 0),
        payment("junk", -1),
    ]
    expected = [
        ("payments", rule, 1, 4, 2, 5)
        for rule in ("bad_amount", "bad_id", "duplicate_row")
    ]
    assert_rows(run("score_rules", payments=payments).dropna(), expected)


def test_fail_open_and_fail_closed_gates_differ_only_on_missing_score(run):
    replies = [reply(1, "items", 7), reply(2, "items", 9, outcome="skipped")]
    replies += [reply(3, "orders", 6.5), reply(3, "items", "8")]
    expected = [(1, 1, 0, 7.0, True, True, ""), (2, 1, 0, None, True, False, "items")]
    assert_rows(
        run("quality_gate", scorer_replies=replies),
        [*expected, (3, 2, 1, 6.5, False, False, "items, orders")],
    )


def test_issues_are_ranked_by_load_count_and_ties_share_rank(run):
    replies = [reply(1, "items", 4, ["a", "a", "b"]), reply(1, "items", 8, ["b"])]
    replies += [reply(2, "items", 9, ["a", "c", "None"])]
    expected = [
        ("items", "a", 2, 2, 1, 6.5, 1),
        ("items", "b", 2, 1, 1, 6.0, 2),
        ("items", "c", 1, 1, 0, 9.0, 2),
    ]
    assert_rows(run("gate_issue_ranking", scorer_replies=replies), expected)


def test_unparseable_fields_become_null_and_are_counted(run):
    csv_text = f"price,order_id,order_item_id,shipping_limit_date\n-1.005,007,3,{day('01-10')}\n1e3,NA,2.0,soon\n4"
    assert_rows(
        run(
            "scan_csv_typed",
            upload_files=[upload(1, csv_text), upload(2, csv_text, "orders")],
        ),
        [
            (
                1,
                1,
                "007",
                3,
                None,
                None,
                datetime(2018, 1, 10),
                money("-1.01"),
                None,
                0,
            ),
            (1, 2, *[None] * 7, 3),
            (1, 3, *[None] * 5, money(4), None, 0),
        ],
    )


def test_csv_types_are_inferred_per_column_position(run):
    files = [upload(1, "a,a,b,c,d\n007,1,TRUE, 1,NA\n-2,0.5,false"), upload(2, "")]
    columns = [("a", "integer", 2, 0), ("a", "float", 2, 0), ("b", "boolean", 2, 0)]
    columns += [("c", "text", 1, 1), ("d", "empty", 0, 2)]
    inferred = run("infer_csv_types", upload_files=files)
    assert_rows(
        inferred, [(1, position, *column) for position, column in enumerate(columns, 1)]
    )


def test_city_spellings_are_standardized_per_state(run):
    locations = [
        ("AA", "São Luís"),
        ("AA", "São Luís"),
        ("AA", " SAO\t LUIS"),
        ("BB", "sao luis"),
        ("BB", None),
    ]
    customers = [
        customer(str(i), state, city=city) for i, (state, city) in enumerate(locations)
    ]
    assert_rows(
        run("standardize_cities", customers=customers),
        [
            ("AA", "São Luís", 2, "sao luis", "São Luís"),
            ("AA", " SAO\t LUIS", 1, "sao luis", "São Luís"),
            ("BB", "sao luis", 1, "sao luis", "sao luis"),
        ],
    )


ORDERS_HEADER = "order_id,customer_id,order_status,order_purchase_timestamp\n"
GOOD_FILE = ORDERS_HEADER + f"o,c,new,{day('01-10')}\n" * 2
BAD_FILE = ORDERS_HEADER + "o,c,new,soon\n"


def test_validation_report_identifies_upload_and_dataset(run):
    report = run(
        "validation_report",
        upload_files=[
            upload(1, GOOD_FILE, "orders", 5),
            upload(2, BAD_FILE, "orders", 6),
        ],
    )
    passed_row = (5, "orders", 1, 1, 1, "10/10", "PASSED", "None")
    assert_rows(
        report, [passed_row, (6, "orders", 2, 1, 0, "1/10", "FAILED", "missing_value")]
    )


def test_gate_audit_compares_lowest_score_with_latest_file(run):
    contents = [
        (1, GOOD_FILE),
        (1, BAD_FILE),
        (2, GOOD_FILE),
        (3, ORDERS_HEADER),
        (4, GOOD_FILE),
    ]
    files = [
        upload(file_id, text, "orders", load_id)
        for file_id, (load_id, text) in enumerate(contents)
    ]
    replies = [
        reply(load_id, "orders", score)
        for load_id, score in ((1, 7), (2, 9), (2, 6), (3, -1), (4, "9"))
    ]
    assert_rows(
        run("job_gate_audit", upload_files=files, scorer_replies=replies).drop(
            "dataset"
        ),
        [
            (1, 1, False, 7.0, "missed"),
            (2, 2, True, 6.0, "false_alarm"),
            (3, 3, False, -1.0, "agreed"),
        ]
        + [(4, 4, True, None, "unjudged")],
    )


def test_order_facts_keeps_most_complete_row_without_double_counting(run):
    facts = run(
        "job_order_facts",
        customers=[
            customer("c", "AA"),
            customer("c", "CC", "ana"),
            customer("c", "BB", "ana"),
        ],
        orders=[
            order("a", status="created"),
            order("a", came="01-12"),
            order("b", None, bought="02-30"),
            order(None),
        ],
        items=[
            item("a", price=2),
            item("a", price=2),
            item("a", price=3),
            item("lost"),
        ],
        payments=[payment("a", 5), payment("b", None)],
    )
    timestamps = datetime(2018, 1, 10), datetime(2018, 1, 12)
    incomplete_row = (
        "b",
        None,
        None,
        None,
        "delivered",
        None,
        None,
        0,
        1,
        None,
        None,
        None,
    )
    assert_rows(
        facts,
        [
            ("a", "c", "ana", "BB", "delivered", *timestamps, 2, 1, 5.0, 0.0, 5.0),
            incomplete_row,
        ],
    )


def test_schema_drift_counts_payload_with_duplicate_nested_key(run):
    bodies = ['{"current": {"time": "noon", "time": 12}}', "{}"]
    weather_rows = [
        (i, 200, body, parse_utc_datetime("2018-03-04 10:00:00"))
        for i, body in enumerate(bodies)
    ]
    drift = run("payload_schema_drift", weather_responses=weather_rows).select(
        "path", "json_type", "payloads", "share"
    )
    assert_rows(
        drift, [("current", "object", 1, 0.5), ("current.time", "number", 1, 0.5)]
    )

"""Tests for rejected rows and shuffle volume in the order facts job. All test data is synthetic."""

from __future__ import annotations

import pytest

from tests.support import assert_rows, executed_plan, hex_id, money, shuffled_rows
from tillgate.datasets import SHOP_DATASETS
from tillgate.jobs.order_facts import ORDER_FACTS, publish_order_facts
from tillgate.session import scoped_conf, create_local_dataframe


def customer(key, state="AA"):
    return key, "ana", None, None, state


def order(key, buyer="c", bought="2018-01-10 00:00:00"):
    return key, buyer, "delivered", bought, None, None, None, None


def item(key, number=1, price=1):
    return key, number, hex_id(number), "s", None, money(price), money(0)


def payment(key, number=1, value=1):
    return key, number, "voucher", 1, money(value)


def shop(spark, **rows):
    return {
        name: create_local_dataframe(spark, rows.get(name, []), dataset.schema)
        for name, dataset in SHOP_DATASETS.items()
    }


def inspect_writes(store, tables, inspect_fn):
    """Publish order facts and return the result of ``inspect_fn`` for each DataFrame written."""
    df_class, results = type(tables["orders"]), []
    original_write = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "write",
            property(lambda df: results.append(inspect_fn(df)) or original_write(df)),
        )
        publish_order_facts(store, **tables)
    return results


def test_items_and_payments_are_shuffled_once(spark, store, many_tasks):
    keys = [hex_id(number) for number in range(10)]
    items, payments = (
        [make_row(key, number) for key in keys for number in range(200)]
        for make_row in (item, payment)
    )
    tables = shop(
        spark,
        customers=[customer("c")],
        orders=map(order, keys),
        items=items,
        payments=payments,
    )
    shuffled_count = sum(map(sum, inspect_writes(store, tables, shuffled_rows)))

    assert 1 <= shuffled_count / len(items + payments) < 1.1
    assert_rows(
        store.read(ORDER_FACTS).select("order_id", "goods", "paid"),
        [(key, 200, 200) for key in keys],
    )


def test_skewed_order_uses_skew_join_with_default_settings(
    spark, store, many_tasks, default_settings
):
    tables = shop(
        spark,
        orders=[order("hot")],
        items=[item("hot", number) for number in range(5_000)] * 2,
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with scoped_conf(spark, skew_conf):
        assert any(
            "skew=true" in plan for plan in inspect_writes(store, tables, executed_plan)
        )
    assert_rows(store.read(ORDER_FACTS).select("line_count", "goods"), [(5_000, 5_000)])


def test_rejected_rows_are_stored_once_with_all_columns(spark, store, many_tasks):
    invalid_date_order = order("a", bought="soon")
    tables = shop(
        spark,
        customers=[
            customer("c", None),
            customer("c"),
            customer("d"),
            customer("d"),
            customer(None),
        ],
        orders=[
            invalid_date_order,
            invalid_date_order,
            order("a"),
            order("a"),
            order("b", "d"),
            order(None),
            order(None),
            order(None, "d"),
        ],
        items=[
            item("a"),
            item("a"),
            item("a", price=2),
            item("lost"),
            item("lost"),
            item("lost", 2),
            (None,) * 7,
        ],
        payments=[
            payment("b", value=None),
            payment("lost"),
            payment(None),
            payment(None),
        ],
    )
    tables["payments"] = tables["payments"].selectExpr("'gift' AS `note. 1`", "*")
    publish_order_facts(store, **tables)

    facts = store.read(ORDER_FACTS).select(
        "order_id", "customer_state", "line_count", "payment_count", "goods", "paid"
    )
    assert_rows(facts, [("a", "AA", 2, 0, 3, None), ("b", "AA", 0, 1, None, None)])
    expected_rejects = {
        "customers": {
            "conflicting_row": [customer("c", None)],
            "null_id": [customer(None)],
        },
        "orders": {
            "conflicting_row": [invalid_date_order],
            "null_id": [order(None), order(None, "d")],
        },
        "items": {
            "unknown_order": [item("lost"), item("lost", 2)],
            "null_id": [(None,) * 7],
        },
        "payments": {
            "unknown_order": [("gift", *payment("lost"))],
            "null_id": [("gift", *payment(None))],
        },
    }
    for name, rows_by_reason in expected_rejects.items():
        rejected_df = store.read(f"{name}_set_aside")
        assert rejected_df.dtypes == [*tables[name].dtypes, ("reason", "string")]
        assert_rows(
            rejected_df,
            [(*row, reason) for reason, rows in rows_by_reason.items() for row in rows],
        )

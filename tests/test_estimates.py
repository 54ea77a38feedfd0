"""Tests that compare sketches with exact results and evaluate models on held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import roc_auc
from tests.support import assert_rows, data_dir, collect_rows, fetch_sql_rows
from tillgate.datasets import (
    APPROVED_AT,
    CUSTOMERS,
    DELIVERED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    SHIPPING_LIMIT,
)
from tillgate.models import (
    delivery_risk,
    order_anomalies,
    order_forecast,
    segments,
    state_imputation,
)
from tillgate.plans import estimates
from tillgate.plans.sql_parts import (
    PURCHASE_MONTH,
    PURCHASE_TIME,
    SHOP_CTES,
    as_double,
    time_of,
)
from tillgate.session import scoped_conf, create_local_dataframe
from tillgate.sources.dumps import DumpReader

MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(params=["given", "odd"])
def folder(request, odd_dir):
    return data_dir("sf0.1") if request.param == "given" else odd_dir


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = fetch_sql_rows(
        f"""
        SELECT coalesce(month, 'all'),
               count(DISTINCT customer_id), count(DISTINCT seller_id), count(DISTINCT product_id)
        FROM (SELECT *, {PURCHASE_MONTH} AS month FROM raw_orders) JOIN raw_order_items USING (order_id)
        WHERE month IS NOT NULL GROUP BY ROLLUP (month)
        """,
        folder,
    )
    estimated = collect_rows(estimates.approx_overview_counts(spark, folder))
    for (period, *counts), (expected_period, *exact_counts) in zip(
        sorted(estimated), sorted(exact), strict=True
    ):
        assert period == expected_period
        assert counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    query = f"""
        WITH {SHOP_CTES} SELECT payment_type, list({as_double("payment_value")} ORDER BY payment_value)
        FROM shop_payments WHERE payment_value IS NOT NULL GROUP BY 1
    """
    values_by_type = dict(fetch_sql_rows(query, folder))
    for payment_type, count, *quantiles in collect_rows(
        estimates.approx_payment_quantiles(spark, folder)
    ):
        values = values_by_type.pop(payment_type)
        assert count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            tolerance = 0.002 * count + 1
            assert value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= probability * count
                <= bisect_right(values, value) + tolerance
            )
    assert not values_by_type


def test_reports_all_frequent_keys_and_excludes_rare_keys(spark, folder):
    reported = collect_rows(estimates.approx_frequent_keys(spark, folder))
    for column in ("seller_id", "product_id"):
        query = f"SELECT {column}, count(*) FROM raw_order_items WHERE {column} NOTNULL GROUP BY 1"
        exact = dict(fetch_sql_rows(query, folder))
        total = sum(exact.values())
        frequent_keys = {
            value: (estimate, row_count)
            for name, value, estimate, row_count in reported
            if name == column
        }
        assert {
            value for value, count in exact.items() if count >= 0.005 * total
        } <= set(frequent_keys)
        for value, (estimate, row_count) in frequent_keys.items():
            assert row_count == total
            assert (
                exact[value] >= 0.004 * total
                and abs(estimate - exact[value]) <= 0.001 * total
            )


def test_buyer_features_match_reference_sql(spark, folder):
    query = f"""
        WITH {SHOP_CTES},
        owned AS (
            SELECT customer_unique_id, order_id, max({PURCHASE_TIME})::DATE AS day
            FROM shop_customers JOIN shop_orders USING (customer_id)
            WHERE customer_unique_id NOTNULL AND order_id NOTNULL AND year({PURCHASE_TIME}) < 2019 GROUP BY 1, 2
        )
        SELECT customer_unique_id, DATE '2019-01-01' - max(day), count(DISTINCT order_id),
               {as_double("coalesce(sum(payment_value) FILTER (payment_value > 0), 0)")}
        FROM owned LEFT JOIN shop_payments USING (order_id) GROUP BY 1
    """
    assert_rows(
        estimates.customer_segments(spark, folder).drop("segment"),
        fetch_sql_rows(query, folder),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_independent_of_partitioning(spark, scale):
    buyers = collect_rows(estimates.customer_segments(spark, data_dir(scale)))
    labels = np.array([buyer[-1] for buyer in buyers])
    points = np.log1p(np.array([buyer[1:-1] for buyer in buyers], dtype=float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()
    with scoped_conf(spark, MULTI_PARTITION_CONF):
        assert_rows(estimates.customer_segments(spark, data_dir(scale)), buyers)


def test_centroids_converge_on_full_data_from_small_seed_sample(spark, monkeypatch):
    monkeypatch.setattr(segments, "_SEED_BUYERS", 2)
    buyers = spark.range(1000).selectExpr(
        "1 AS recency_days", "1 AS order_count", "expm1(id / 100) AS spend"
    )
    sizes = collect_rows(
        segments.segment_buyers(buyers, segments=2)
        .groupBy("segment")
        .count()
        .select("count")
    )
    assert [size for (size,) in sizes] == pytest.approx([500, 500], abs=2)


def test_scaled_duration_is_strictly_increasing_and_bounded(spark):
    end_times = [
        (datetime(2018, 1, 1) + timedelta(days),)
        for days in (-17_000, -1, 0, 1, 120, 121, 30_000)
    ]
    score = delivery_risk.scale_duration(
        F.lit("2018-01-01").cast("timestamp_ntz"), F.col("end")
    )
    scores = [
        value
        for (value,) in collect_rows(
            create_local_dataframe(spark, end_times, "end timestamp_ntz").select(score)
        )
    ]
    assert scores == sorted(set(scores)) and 0 < scores[0] < scores[-1] < 1


def test_extreme_amounts_fall_into_separate_bins(spark):
    features = create_local_dataframe(
        spark, [("a", 1e20), ("b", 1e20), ("c", 1e30)], "order_id string, amount double"
    )
    reasons = order_anomalies.score_anomalies(features).drop("anomaly_score")
    assert_rows(reasons, [("a", None), ("b", None), ("c", "amount")])


def test_identical_buyers_share_one_segment(spark):
    buyers = create_local_dataframe(
        spark, [(3, 1, 9.5)] * 4, "recency_days int, order_count bigint, spend double"
    )
    assert_rows(segments.segment_buyers(buyers), [(3, 1, 9.5, 0)] * 4)


def test_every_valid_new_order_gets_a_risk_score(spark, folder):
    estimated_delivery = time_of("order_estimated_delivery_date")
    query = f"""
        WITH {SHOP_CTES}
        SELECT order_id, {time_of(DELIVERED_AT)}::DATE > {estimated_delivery}::DATE FROM shop_orders WHERE order_id NOTNULL
        QUALIFY count(*) OVER (PARTITION BY order_id) = 1 AND {PURCHASE_TIME} >= '2018-07-01' AND {estimated_delivery} NOTNULL
    """
    scored = collect_rows(estimates.late_delivery_risk(spark, folder))
    assert_rows([row[:2] for row in scored], fetch_sql_rows(query, folder))
    assert all(0 <= risk <= 1 for _, _, risk in scored)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risk_score_separates_late_from_on_time_orders(spark, scale):
    scored = collect_rows(estimates.late_delivery_risk(spark, data_dir(scale)))
    assert roc_auc((late, risk) for _, late, risk in scored if late is not None) >= 0.7


def test_risk_score_has_no_post_purchase_leakage(spark):
    dumps = DumpReader(spark, data_dir("sf0.01"))
    orders = dumps.distinct("orders")
    is_before_cutoff = F.col(PURCHASED_AT) < "2018-07-01"
    outcome_columns = ("order_status", APPROVED_AT, SHIPPED_AT, DELIVERED_AT)
    masked_orders = orders.withColumns(
        {name: F.when(is_before_cutoff, F.col(name)) for name in outcome_columns}
    )

    def score_orders(orders_df):
        items = dumps.raw("items").drop(SHIPPING_LIMIT)
        return delivery_risk.late_delivery_risk(
            dumps.raw("customers"), orders_df, items, date(2018, 7, 1)
        ).drop("was_late")

    baseline_scores = collect_rows(score_orders(orders))
    with scoped_conf(spark, MULTI_PARTITION_CONF):
        assert_rows(score_orders(masked_orders), baseline_scores)


def test_forecast_outperforms_recent_mean_baseline(spark):
    folder = data_dir("sf0.1")
    volumes = fetch_sql_rows(
        f"""
        SELECT state_code, {PURCHASE_TIME}::DATE AS day, count(DISTINCT order_id)
        FROM raw_orders JOIN raw_customers USING (customer_id) JOIN state_codes ON customer_state = state_code
        WHERE day BETWEEN '2018-09-01' AND '2018-12-31' GROUP BY 1, 2
        """,
        folder,
    )
    forecast = collect_rows(estimates.order_volume_forecast(spark, folder))
    assert len(forecast) == 27 * 31 and all(row[3] >= 0 for row in forecast)
    assert_rows(
        [row[:3] for row in forecast if row[2]],
        [row for row in volumes if row[1].month == 12],
    )

    actual_by_day = Counter()
    predicted_by_day = Counter()
    for _, day, order_count, predicted in forecast:
        actual_by_day[day] += order_count
        predicted_by_day[day] += predicted
    recent_mean = (
        sum(order_count for _, day, order_count in volumes if day.month < 12) / 91
    )
    error = sum(
        abs(actual_by_day[day] - predicted_by_day[day]) for day in actual_by_day
    )
    assert error <= 0.8 * sum(
        abs(order_count - recent_mean) for order_count in actual_by_day.values()
    )


START_DATE = date(2018, 12, 1)


def forecast_from_volumes(spark, volumes):
    """Return a two-week forecast keyed by (state, day). State AA has all the orders and BB has none."""
    orders = [
        (f"{day}-{n}", "c", f"{day} 12:00:00")
        for day, count in volumes.items()
        for n in range(count)
    ]
    forecast = order_forecast.forecast_order_volume(
        create_local_dataframe(
            spark, [("c", "AA")], "customer_id string, customer_state string"
        ),
        create_local_dataframe(
            spark, orders, f"order_id string, customer_id string, {PURCHASED_AT} string"
        ),
        create_local_dataframe(spark, [("AA",), ("BB",)], "state_code string"),
        START_DATE,
        date(2018, 12, 14),
    )
    return {
        (state, day): predicted for state, day, _, predicted in collect_rows(forecast)
    }


def test_forecast_fits_trend_and_seasonality_ignoring_spikes_placeholders_and_future_data(
    spark,
):
    def baseline_volume(day):
        return round(
            (40 + (day - START_DATE).days / 10) * (0.5 if day.weekday() >= 5 else 1)
        )

    volumes = {
        START_DATE + timedelta(offset): baseline_volume(START_DATE + timedelta(offset))
        for offset in range(-183, 0)
    }
    volumes |= {date(2018, 11, 23): 900, date(1970, 1, 1): 300, START_DATE: 5_000}
    for (state, day), predicted in forecast_from_volumes(spark, volumes).items():
        assert predicted == pytest.approx(
            baseline_volume(day) if state == "AA" else 0, rel=0.08
        )


def test_forecast_uses_old_orders_and_is_stable_with_an_extra_day_of_history(spark):
    def make_rising_volumes(days):
        return {
            START_DATE - timedelta(days_ago): 70 - days_ago
            for days_ago in range(1, days + 1)
        }

    histories = (
        make_rising_volumes(55),
        make_rising_volumes(56),
        make_rising_volumes(56) | {date(2016, 8, day): 90 for day in range(1, 32)},
    )
    total_55_days, total_56_days, total_with_2016 = (
        sum(forecast_from_volumes(spark, history).values()) for history in histories
    )
    assert total_56_days == pytest.approx(
        total_55_days, rel=0.01
    ) and total_with_2016 != pytest.approx(total_56_days, rel=0.01)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_state_imputation_is_accurate_on_held_out_customers(spark, scale):
    query = f"""
        WITH {SHOP_CTES}
        SELECT shop_customers.*, state_code NOTNULL AND coalesce(customer_id[1] IN ('0', '1'), false)
        FROM shop_customers LEFT JOIN state_codes ON customer_state = state_code
    """
    customers = collect_rows(estimates.impute_customer_state(spark, data_dir(scale)))
    assert_rows([row[:-1] for row in customers], fetch_sql_rows(query, data_dir(scale)))
    assert {row[-1:] for row in customers} <= set(
        fetch_sql_rows("SELECT state_code FROM state_codes", data_dir(scale))
    )
    correct = [
        state == predicted for *_, state, held_out, predicted in customers if held_out
    ]
    assert sum(correct) >= 0.9 * len(correct)


def test_state_imputation_falls_back_from_zip_prefix_to_city_to_mode(spark):
    def make_customers_df(rows):
        return create_local_dataframe(
            spark, [(None, None, *row) for row in rows], CUSTOMERS.schema
        )

    train_df = make_customers_df(
        [("01001", "Alto", "AA")] * 3
        + [("01002", "Twin", "AA")]
        + [("55001", "Twin", "BB")] * 5
    )
    test_rows = [("1001", None, "AA"), ("01009", "Twin", "AA"), (None, " ALTO ", "AA")]
    test_rows += [("x", "New", "BB"), (None, None, "BB")]
    predictions = state_imputation.with_predicted_state(
        make_customers_df(test_rows), state_imputation.fit_state_lookup(train_df)
    )
    assert_rows(predictions, [(None, None, *row, row[-1]) for row in test_rows])

    untrained_predictions = state_imputation.with_predicted_state(
        train_df, state_imputation.fit_state_lookup(make_customers_df([]))
    )
    assert {row[-1] for row in collect_rows(untrained_predictions)} == {None}


def test_injected_outliers_get_high_anomaly_scores(spark):
    dumps = DumpReader(spark, data_dir("sf0.01"))
    is_overpriced = F.col("order_id").startswith("a1")
    is_backdated = F.col("order_id").startswith("b2")
    items = dumps.distinct("items").withColumn(
        "price", F.col("price") * F.when(is_overpriced, 500).otherwise(1)
    )
    orders = dumps.distinct("orders").withColumn(
        DELIVERED_AT,
        F.when(is_backdated, "2014-01-01 00:00:00").otherwise(F.col(DELIVERED_AT)),
    )
    features = order_anomalies.build_order_features(
        dumps.raw("customers"), orders, items, dumps.distinct("payments")
    )
    scored = collect_rows(order_anomalies.score_anomalies(features))

    assert len(scored) == orders.select("order_id").dropna().distinct().count()
    assert (
        roc_auc((order_id[:2] in ("a1", "b2"), score) for order_id, score, _ in scored)
        >= 0.9
    )
    assert (
        Counter(
            reason for order_id, _, reason in scored if order_id[:2] == "b2"
        ).most_common(1)[0][0]
        == "days_in_transit"
    )

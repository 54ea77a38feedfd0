"""Compare each plan's schema and rows with its DuckDB reference SQL; smoke-test plans without one."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tests.support import assert_matches_sql, data_dir
from tillgate.plans.catalog import all_plans, get_reference_sql

PLANS = all_plans()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the query plan has no keyless joins, broadcast hints or row-at-a-time Python UDFs."""
    execution = df._jdf.queryExecution()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        execution.sparkPlan().toString(),
    )
    assert "strategy=broadcast" not in execution.optimizedPlan().toString()


@pytest.fixture(scope="module")
def checked_steps(spark):
    """Apply the scalability checks to every intermediate DataFrame that a plan writes or checkpoints."""
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "write",
            property(lambda df: assert_scalable_plan(df) or original_write(df)),
        )
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: assert_scalable_plan(df) or original_checkpoint(df),
        )
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, empty_dir, checked_steps):
    """Run the selected comparisons concurrently, since each spends most of its time in small stages."""
    data_dirs = {"given": data_dir("sf0.01"), "odd": odd_dir, "empty": empty_dir}

    def check_plan(name: str, tables: str) -> None:
        plan, input_dir = PLANS[name], data_dirs[tables]
        result = plan(spark.newSession(), input_dir)
        assert_scalable_plan(result)
        if reference_sql := get_reference_sql(plan):
            assert_matches_sql(result, reference_sql, input_dir)
        else:
            assert result.toArrow().num_rows or tables != "given"

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(check_plan, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "odd", "empty"])
@pytest.mark.parametrize("name", PLANS)
def test_plan(comparisons, name, tables):
    comparisons[name, tables].result()

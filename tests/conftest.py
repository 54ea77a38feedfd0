from __future__ import annotations

import pytest

from tests.odd_dumps import make_edge_case_tables, write_dumps
from tillgate.session import build_session, scoped_conf
from tillgate.sources.store import Store


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny tasks, each of which would otherwise zero out a large memory page.
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.ui.showConsoleProgress": "false",
        # DST transitions in this zone skip midnight, which exposes code that depends on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def default_settings(spark):
    """Replace the recommended settings with Spark's defaults to simulate a caller-provided session."""
    conf = {
        "spark.sql.variant.allowDuplicateKeys": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.parquet.outputTimestampType": "INT96",
    }
    with scoped_conf(spark, conf):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins so that small inputs execute like large ones."""
    conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_conf(spark, conf):
        yield


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_dumps(make_edge_case_tables(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_dumps({}, tmp_path_factory.mktemp("empty"))

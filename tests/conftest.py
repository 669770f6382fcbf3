"""Shared fixtures. TEST_DATA_DIR must point to the directory containing sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from contextlib import chdir

import pytest

from ratingflow.operators import cleaning, lookup
from ratingflow.session import build_session, settings_applied
from tests import odd_shop
from tests.compare import checking_stored_steps


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Start outside the repository so workers can import the package only if the library ships it, as on a cluster.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session(settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def checked_plans():
    """Check the query plan of every DataFrame that a module's jobs checkpoint or write."""
    with checking_stored_steps():
        yield


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-shop")
    odd_shop.write(data_dir)
    return str(data_dir)


@pytest.fixture
def beyond_broadcast(spark, monkeypatch):
    """Disable broadcast joins and treat any key with more than 20 rows as a hot key."""
    settings = {
        lookup.BROADCAST_BYTES_CONF: "-1",
        lookup.HOT_KEY_ROWS_CONF: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    monkeypatch.setattr(cleaning, "MAX_INLINED_WORDS", 1)
    with settings_applied(spark, settings):
        yield

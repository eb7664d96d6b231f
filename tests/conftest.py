"""Shared Spark session for the tests (local mode, UTC, own checkpoint folder)."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from hotspot_analytics.session import build_session
    ckpt = tempfile.mkdtemp(prefix="hotspot-test-ckpt-")
    session = build_session("local[4]", app_name="hotspot-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": ckpt,
                                   "spark.ui.showConsoleProgress": "false",
                                   "spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="hotspot-test-")

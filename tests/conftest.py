"""Shared fixtures: one local Spark session and helpers that build small landing tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

import pytest

from pitwall.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", app_name="pitwall-tests", shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitwall-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def landing_tables(spark, files):
    """race_json, race_log and deliveries frames from (path, content, landed_second) triples.

    Deliveries get ids in list order; ``content=None`` records a delete of the path.
    """
    base = dt.datetime(2026, 1, 1, 12, 0, 0)
    jrows, lrows, drows = [], [], []
    for i, (path, content, second) in enumerate(files, start=1):
        kind = "log" if path.endswith(".details.log") else "json"
        landed = base + dt.timedelta(seconds=second)
        if content is None:
            drows.append((i, path, kind, "delete", "srv-test", landed, None, None))
            continue
        raw = content.encode("utf-8")
        drows.append((i, path, kind, "put", "srv-test", landed, len(raw), hashlib.sha256(raw).hexdigest()))
        (lrows if kind == "log" else jrows).append((i, path, "srv-test", landed, content))
    content_schema = "delivery_id bigint, path string, server string, landed_at timestamp, content string"
    deliveries_schema = ("delivery_id bigint, path string, kind string, action string, server string, "
                         "landed_at timestamp, size_bytes bigint, sha256 string")
    return (spark.createDataFrame(jrows, content_schema), spark.createDataFrame(lrows, content_schema),
            spark.createDataFrame(drows, deliveries_schema))

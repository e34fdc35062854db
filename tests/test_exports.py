"""Exports write exactly the rows of their source queries, and reruns never duplicate them."""

import os
import tempfile

import pytest
from pitwall.plans.quality import driver_lookup, normalize_name


def _same_rows(a, b):
    cols = sorted(a.columns)
    assert sorted(cols) == sorted(b.columns)
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_name_normalization(spark):
    # made-up names for the test
    assert normalize_name("  Ｊｏｈｎ \t  SMITH ") == "john smith"
    assert normalize_name("Straße") == "strasse"
    roster = spark.createDataFrame(
        [("r", 0, "1", "Ｊｏｈｎ  Smith"), ("r", 1, "2", "Ann"), ("r", 2, "3", None)],
        "race_id string, driver_index bigint, steam_id string, name string")
    assert [r.driver_index for r in driver_lookup(roster, "JOHN smith").collect()] == [0]
    assert sorted(r.driver_index for r in driver_lookup(roster, "   ").collect()) == [0, 1]

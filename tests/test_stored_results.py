"""Jobs that store their table: it is read back from shared storage, and a rerun gives the same."""

import os

import pytest

from tessera.plans import fx, taxi
from tessera.session import checkpoint_root


def test_unreadable_times_are_set_aside(spark, tmp_path):
    rows = [(1, 1, "2018-03-01 00:00:00", 5), (1, 1, "yesterday", 6)]  # made up for the test
    (spark.createDataFrame(rows, "zone_id long, feed_id long, datetime string, num_orders long")
     .selectExpr("*", "timestamp_ntz'2018-03-01 00:10:00' AS received_at").write.parquet(f"{tmp_path}/taxi_counts.parquet"))
    assert [r.value for r in taxi.taxi_ingest(spark, str(tmp_path)).collect()] == [5.0]
    root = checkpoint_root(spark).removeprefix("file:")
    aside = [spark.read.parquet(f"{root}/{name}") for name in os.listdir(root) if name.startswith("taxi_quarantine-")]
    assert sorted(r.datetime for table in aside for r in table.collect())[-1] == "yesterday"

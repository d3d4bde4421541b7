"""Plan shape: the properties that keep the jobs scalable."""

import os
import re

import pytest

from tessera.plans import daily, fx, images, taxi


def executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = executed(taxi.split_counts(spark, os.path.join(data_dir, "sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for s in schemas:
        assert "received_at" not in s


def test_images_never_shuffle_pixels(spark, data_dir):
    plan = executed(images.image_reconstruct(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("Exchange") <= 1


@pytest.mark.parametrize("job", [taxi.taxi_lag_sweep, daily.daily_ar70_holdout, daily.daily_lag_sweep],
                         ids=lambda j: j.__name__)
def test_fits_build_no_lag_columns(spark, data_dir, job):
    """Fits shuffle narrow series rows: no window lag columns and no design arrays in the plan."""
    plan = executed(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "lag(" not in plan
    assert "MapInArrow" not in plan


def test_sweep_grids_are_not_joined(spark, data_dir):
    plan = executed(daily.daily_lag_sweep(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_positions_read_the_raw_table_once(spark, data_dir):
    """Numbering stores the cleaned rows in one pass; nothing after it goes back to the reports."""
    plan = executed(taxi.taxi_lag_sweep(spark, os.path.join(data_dir, "sf0.001")))
    assert "taxi_counts" not in plan and "positions-" in plan

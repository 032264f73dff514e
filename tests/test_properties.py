"""Results do not depend on partitioning; lookups can be limited to requested names."""

from __future__ import annotations

import pytest

from convoy.operators import lookups
from convoy.plans import jobs
from fleet_fixture import d, fleet

def _rows(df):
    # Double sums may differ in their last bits when the summation order changes.
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


PARTITION_SENSITIVE = ["dim_destinations", "fact_driver_tasks", "fact_mechanic_tasks", "availability_by_day", "destinations_count"]


@pytest.mark.parametrize("name", PARTITION_SENSITIVE)
def test_same_result_with_other_shuffle_partitions(spark, small_dir, name):
    baseline = _rows(getattr(jobs, name)(spark, small_dir))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = _rows(getattr(jobs, name)(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert other == baseline


def test_lookups_limited_to_requested_names(spark):
    t = fleet(spark)
    asked = spark.createDataFrame([("bo",), ("nobody",)], "username string")
    assert lookups.driver_vehicle_of_day(t["drivers"], t["driver_tasks"], d(3, 4), asked).collect()[0]["matricule"] == "X2"
    assert [r["username"] for r in lookups.driver_route_of_day(t["drivers"], t["rehla"], d(3, 4), asked).collect()] == ["bo", "bo"]
    assert lookups.mechanic_agenda(t["mecano"], t["mecano_tasks"], d(3, 4), asked).count() == 0

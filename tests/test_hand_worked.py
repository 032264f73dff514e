"""Hand-worked answers on the tiny fleet, including its deliberately odd rows."""

from __future__ import annotations

import pytest

from convoy.operators import activity, availability, dimensions, facts
from convoy.plans.warehouse import fleet_warehouse
from fleet_fixture import AS_OF, DRIVER_TASKS, d, fleet


@pytest.fixture(scope="module")
def t(spark):
    return fleet(spark)


@pytest.fixture(scope="module")
def w(t):
    return fleet_warehouse(t, AS_OF)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_task_dimension_keeps_every_row(t):
    assert dimensions.dim_tasks(t["driver_tasks"], t["mecano_tasks"]).count() == 9


def test_calendar_spans_user_and_vehicle_dates(t):
    cal = dimensions.dim_date_from_data(t["users"], t["trucks"]).orderBy("date_key").collect()
    assert len(cal) == 10
    assert cal[0]["date_key"] == d(3, 1) and cal[-1]["date_key"] == d(3, 10)
    assert cal[0]["day_of_week"] == 4 and cal[0]["day_name"] == "Friday"


def test_fixed_calendar(spark):
    cal = dimensions.dim_date_fixed(spark)
    assert cal.count() == 366
    assert {r["date"]: r["date_id"] for r in cal.where("date_id in (0, 63)").collect()} == {d(1, 1): 0, d(3, 4): 63}


def test_destination_occurrences_numbered_in_trip_order(t):
    got = rows(dimensions.dim_destinations(t["rehla"]).orderBy("destination_id"))
    assert got == [(1, "A"), (2, "B"), (3, "C"), (4, "A"), (5, " B"), (6, "")]


def test_user_measures(t):
    got = {r["user_id"]: (r["retention_rate"], r["engagement_score"]) for r in facts.fact_user_management(t["users"]).collect()}
    assert set(got) == {1, 2, 4}
    assert got[1] == (1.0, pytest.approx(0.8))
    assert got[2] == (0.0, pytest.approx(0.5))
    assert got[4] == (None, None)


def test_vehicle_maintenance(t):
    got = {r[0]: (r[4], r[5]) for r in facts.fact_vehicle_maintenance(t["users"], t["trucks"], AS_OF).collect()}
    assert got == {"X1": (9, 10), "X2": (None, None), "X3": (-2, None)}


def test_mechanic_fact(t):
    got = {r["task_id"]: r for r in facts.fact_mechanic_tasks(t["users"], t["trucks"], t["driver_tasks"], t["mecano_tasks"]).collect()}
    assert set(got) == {"1", "2", "3", "4"}
    for r in got.values():
        assert (r["total_tasks"], r["total_done_tasks"], r["percentage_tasks_done"]) == (4, 1, 25.0)
    for task in ("1", "2"):
        r = got[task]
        assert (r["tasks_done_per_model"], r["total_tasks_per_model"], r["percentage_tasks_done_per_model"]) == (1, 2, 50.0)
    for task in ("3", "4"):
        r = got[task]
        assert (r["tasks_done_per_model"], r["total_tasks_per_model"], r["percentage_tasks_done_per_model"]) == (None, None, None)
    assert got["4"]["task_date_key"] is None and got["4"]["vehicle_id"] is None


def test_driver_fact_counts_totals_at_trip_grain(t):
    got = {r["task_id"]: r for r in facts.fact_driver_tasks(t["users"], t["trucks"], t["driver_tasks"], t["rehla"]).collect()}
    assert set(got) == {"T1", "T3"}
    assert (got["T1"]["km_covered"], got["T1"]["destinations"]) == (40.0, "A,B")
    assert (got["T3"]["km_covered"], got["T3"]["destinations"]) == (5.0, "A, B")
    for r in got.values():
        assert (r["total_km_covered"], r["total_tasks"]) == (85.0, 3)
        assert r["average_km_per_task"] == pytest.approx(85 / 3)


def test_trip_destination_fact(t):
    got = rows(facts.fact_driver_destinations(t["users"], t["driver_tasks"], t["mecano_tasks"], t["rehla"]))
    assert len(got) == 6
    assert (1, 92, "", None) in got


def test_operational_analytics(t):
    months = rows(activity.monthly_distance(t["drivers"], t["rehla"]))
    assert months == [("ana", "2024-03", 40.0), ("ana", "2024-04", 7.0), ("bo", "2024-03", 5.0)]
    ratios = rows(activity.task_done_ratio(t["mecano_tasks"]))
    assert ratios == [(d(3, 4), 0.3333), (d(3, 5), 1.0), (d(4, 1), 0.0)]
    stops = sorted(r[1] for r in activity.driver_destination_counts(t["drivers"], t["rehla"], "ana").collect())
    assert stops == ["", "A", "B", "C"]


def test_stops_are_counted_in_as_many_tasks_as_the_trips_need(spark, monkeypatch):
    monkeypatch.setattr(activity, "TRIPS_PER_TASK", 10)
    trips = spark.createDataFrame([(n, n % 3, "A,B,A" if n % 2 else "") for n in range(120)], "id_r bigint, id_d bigint, destinations string")
    counts = activity.stop_counts(trips)
    assert counts.rdd.getNumPartitions() == 13
    assert sorted(rows(counts)) == sorted((k, stop, n) for k in range(3) for stop, n in [("", 20), ("A", 40), ("B", 20)])


def test_availability(t, spark):
    assert rows(availability.free_mechanics(t["mecano"], t["mecano_tasks"], d(3, 4))) == [(4, "di")]
    assert rows(availability.free_drivers(t["drivers"], t["driver_tasks"], d(3, 5), "truck")) == [(1, "ana")]
    assert rows(availability.free_vehicles(t["trucks"], t["driver_tasks"], d(3, 3), "truck")) == [("X1", "truck")]
    assert rows(availability.free_vehicles(t["trucks"], t["driver_tasks"], d(3, 3), "truck", strict=True)) == []


def test_undated_task_without_driver_blocks_everyone(spark):
    extra = DRIVER_TASKS + [("T9", None, "spare", d(3, 6), "X2", "pending", "no")]
    t = fleet(spark, driver_tasks=extra)
    assert rows(availability.free_drivers(t["drivers"], t["driver_tasks"], d(3, 5), "truck")) == []


def test_driver_task_shadows_mechanic_task_done(spark):
    extra = DRIVER_TASKS + [("2", 1, "shadow", d(3, 4), "X1", "pending", "yes")]
    t = fleet(spark, driver_tasks=extra)
    fact = facts.fact_mechanic_tasks(t["users"], t["trucks"], t["driver_tasks"], t["mecano_tasks"])
    assert {r["total_done_tasks"] for r in fact.collect()} == {2}


def test_planning_grid_matches_single_day_queries(t, spark):
    grid = availability.availability_by_day(
        spark, t["drivers"], t["mecano"], t["trucks"], t["driver_tasks"], t["mecano_tasks"], d(3, 1), d(3, 10)
    )
    by_key = {(r["date"], r["type"]): r for r in grid.collect()}
    assert len(by_key) == 30
    for day_number in range(1, 11):
        day = d(3, day_number)
        for vehicle_type in ("pickup", "truck", "semi"):
            r = by_key[(day, vehicle_type)]
            assert r["free_drivers"] == availability.free_drivers(t["drivers"], t["driver_tasks"], day, vehicle_type).count()
            assert r["free_vehicles"] == availability.free_vehicles(t["trucks"], t["driver_tasks"], day, vehicle_type).count()
            assert r["free_mechanics"] == availability.free_mechanics(t["mecano"], t["mecano_tasks"], day).count()


def test_exact_repeat_of_a_driver_task_counts_twice(spark):
    repeated = DRIVER_TASKS + [DRIVER_TASKS[0]]
    t = fleet(spark, driver_tasks=repeated)
    got = {r["task_id"]: r for r in facts.fact_driver_tasks(t["users"], t["trucks"], t["driver_tasks"], t["rehla"]).collect()}
    assert got["T1"]["km_covered"] == 80.0
    assert (got["T1"]["total_tasks"], got["T1"]["total_km_covered"]) == (5, 2 * 2 * 80.0 + 5.0)


def test_json_records_keep_nulls_and_types(spark):
    import json

    from convoy.sources.sinks import to_json_records

    t = fleet(spark)
    records = {r["matricule"]: json.loads(r["json"]) for r in to_json_records(t["trucks"], key="matricule").collect()}
    assert records["X2"]["last_maintenance_date"] is None and "model" in records["X3"] and records["X3"]["model"] is None
    assert records["X1"]["year"] == 2020 and records["X1"]["next_maintenance_date"] == "2024-03-10"

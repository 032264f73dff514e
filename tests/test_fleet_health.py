"""Fleet-health reports on the hand-made fleet, with deliberately odd trips made up for the test."""

from __future__ import annotations

from convoy.operators import fleet_health
from fleet_fixture import REHLA, d, fleet

ODD_TRIPS = REHLA + [
    (5, 1, d(3, 6), None, None, "T2"),
    (6, 1, d(3, 6), "Q", -3.0, "T3"),
    (7, 2, d(3, 7), "R", 99999.0, "T404"),
    (8, 2, d(3, 7), "", 0.0, None),
]


def test_trip_anomalies_count_each_kind(spark):
    t = fleet(spark, rehla=ODD_TRIPS)
    got = {r["username"]: r for r in fleet_health.trip_anomalies(t["drivers"], t["driver_tasks"], t["rehla"]).collect()}
    ana, bo = got["ana"], got["bo"]
    assert (ana["trips"], ana["missing_km"], ana["non_positive_km"], ana["missing_stops"]) == (5, 1, 1, 2)
    assert (ana["unknown_task"], ana["other_drivers_task"]) == (0, 1)
    assert (bo["trips"], bo["implausible_km"], bo["non_positive_km"], bo["unknown_task"], bo["missing_stops"]) == (3, 1, 1, 1, 1)


def test_maintenance_due_within_horizon(spark):
    t = fleet(spark)
    got = {r["matricule"]: r for r in fleet_health.maintenance_due(t["trucks"], t["mecano_tasks"], d(3, 1), horizon_days=5).collect()}
    assert set(got) == {"X3"}
    assert (got["X3"]["days_until_due"], got["X3"]["open_tasks"]) == (3, 0)
    later = {r["matricule"]: r for r in fleet_health.maintenance_due(t["trucks"], t["mecano_tasks"], d(3, 9), horizon_days=0).collect()}
    assert set(later) == {"X2", "X3"} and later["X2"]["days_until_due"] == -1 and later["X2"]["open_tasks"] == 1


def test_vehicle_utilization_per_month(spark):
    t = fleet(spark)
    got = {(r["matricule"], r["month"]): r for r in fleet_health.vehicle_utilization(t["trucks"], t["driver_tasks"], t["rehla"], 2024).collect()}
    assert set(got) == {("X1", "2024-03"), ("X2", "2024-03")}
    x1, x2 = got[("X1", "2024-03")], got[("X2", "2024-03")]
    assert (x1["busy_days"], x1["trips"], x1["km"]) == (2, 2, 40.0) and abs(x1["utilization"] - 2 / 31) < 1e-12
    assert (x2["busy_days"], x2["trips"], x2["km"]) == (1, 1, 5.0)

"""Options of the builders and helpers, checked on the hand-made fleet."""

from __future__ import annotations

from pyspark.sql import functions as F

from convoy.operators import changes, dimensions, facts
from convoy.sources import schemas, sinks
from convoy.sources.tables import read_query, table_path
from fleet_fixture import MECANO_TASKS, d, fleet


def test_totals_at_task_grain(spark):
    t = fleet(spark)
    got = facts.fact_driver_tasks(t["users"], t["trucks"], t["driver_tasks"], t["rehla"], totals_grain="task").collect()
    assert {(r["total_tasks"], r["total_km_covered"]) for r in got} == {(2, 45.0)}


def test_other_mechanic_role(spark):
    t = fleet(spark)
    got = facts.fact_mechanic_tasks(t["users"], t["trucks"], t["driver_tasks"], t["mecano_tasks"], mechanic_role="mechanic").collect()
    assert [(r["task_id"], r["total_tasks"], r["total_done_tasks"]) for r in got] == [("5", 1, 1)]


def test_confirmation_limited_to_the_vehicle(spark):
    same_text = [tuple("shared" if i == 2 else v for i, v in enumerate(row)) if row[0] in (2, 3) else row for row in MECANO_TASKS]
    t = fleet(spark, mecano_tasks=same_text)
    batch = spark.createDataFrame([(40, d(3, 7), "shared", "X1", "reparation")], "request_id long, day date, task string, matricule string, task_type string")
    done = {r["idmecano_tasks"]: r["done"] for r in changes.confirm_tasks(t["trucks"], t["mecano_tasks"], batch, match_vehicle=True)["mecano_tasks"].collect()}
    assert done[2] == "yes" and done[3] == "no"


def test_calendar_with_extra_dates(spark):
    t = fleet(spark)
    bounds = dimensions.date_bounds(t["users"], t["trucks"], extra_dates=[t["mecano_tasks"].select("date")]).first()
    assert (bounds["lo"], bounds["hi"]) == (d(3, 1), d(4, 1))


def test_parameterised_query_and_empty_table(spark, tmp_path):
    t = fleet(spark)
    source = str(tmp_path / "source")
    for name in ["users", "drivers", "mecano", "chef", "trucks", "pickup", "driver_tasks", "mecano_tasks", "rehla", "mecano_reports", "notifications", "api_requests"]:
        t[name].write.parquet(table_path(source, name))
    got = read_query(spark, source, "SELECT sum(km) AS km FROM rehla WHERE id_d = :driver", {"driver": 1}).first()["km"]
    assert got == 47.0
    empty = sinks.ensure_table(spark, str(tmp_path / "store"), "rehla", schemas.REHLA)
    assert empty.count() == 0 and empty.columns == schemas.REHLA.fieldNames()
    assert sinks.ensure_table(spark, str(tmp_path / "store"), "rehla", schemas.REHLA).where(F.lit(True)).count() == 0


def test_user_fact_in_two_steps_equals_the_fused_one(spark, data_root):
    from convoy.sources.tables import SourceTables

    for folder in ("sf0.001", "odd"):
        users = SourceTables(spark, str(data_root / folder))["users"]
        fused = facts.fact_user_management(users)
        stepwise = facts.user_measures(facts.fact_users(users)).select(*fused.columns)
        assert fused.exceptAll(stepwise).count() == 0 and stepwise.exceptAll(fused).count() == 0

"""Quarter ends build on each other; a strict load refuses tables with broken keys.

The request log here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from compare import assert_same_rows
from convoy.plans.strict_load import STRICT_WAREHOUSE_LOAD_SQL, strict_warehouse_load, strict_warehouse_load_job
from convoy.sources.sinks import read_stored
from fleet_fixture import AS_OF, DRIVER_TASKS, REHLA, fleet


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_strict_load_matches_reference_sql(spark, data_root, folder):
    source = str(data_root / folder)
    assert_same_rows(strict_warehouse_load_job(spark, source), source, STRICT_WAREHOUSE_LOAD_SQL)


def test_refused_table_keeps_its_contents_and_can_stop_the_load(spark, tmp_path):
    target = str(tmp_path / "warehouse")
    good = {r["table_name"]: r for r in strict_warehouse_load(spark, fleet(spark), target, AS_OF).collect()}
    assert good["task_dimension"]["stored_rows"] == 9
    repeated = fleet(spark, driver_tasks=DRIVER_TASKS + DRIVER_TASKS[:1], rehla=REHLA)
    report = {r["table_name"]: r for r in strict_warehouse_load(spark, repeated, target, AS_OF).collect()}
    assert (report["task_dimension"]["key_violations"], report["task_dimension"]["stored_rows"]) == (2, 0)
    assert read_stored(spark, target, "task_dimension").count() == 9
    with pytest.raises(ValueError, match="task_dimension: 2 rows break the key \\(task_id\\)"):
        strict_warehouse_load(spark, repeated, target, AS_OF, stop=True)

"""How trips move between stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.functions.columns import split_pieces


def destination_flows(rehla: DataFrame) -> DataFrame:
    """How often trips go straight from one stop to the next, per ordered pair of stops.

    Stops compare in lower case without surrounding spaces; empty ones are
    dropped before neighbours are paired.  legs counts every such move, trips
    the trips with at least one, drivers their different drivers.  Legs are
    summed per driver first, so a busy driver or stop is one row per map task.
    """
    stops = F.filter(F.transform(split_pieces("destinations"), lambda stop: F.lower(F.trim(stop))), lambda stop: stop != "")
    trips = rehla.select("id_d", stops.alias("stops")).where(F.size("stops") > 1)
    moves = F.transform(
        F.slice("stops", F.lit(1), F.greatest(F.size("stops") - 1, F.lit(0))),
        lambda stop, i: F.struct(stop.alias("from_stop"), F.get(F.col("stops"), i + 1).alias("to_stop")),
    )
    marked = F.transform("moves", lambda move, i: F.struct(move.alias("move"), (F.array_position("moves", move) == i + 1).alias("first")))
    legs = trips.select("id_d", moves.alias("moves")).select("id_d", F.explode(marked).alias("leg"))
    per_driver = legs.groupBy("leg.move.from_stop", "leg.move.to_stop", "id_d").agg(
        F.count(F.lit(1)).alias("legs"), F.count_if("leg.first").alias("trips")
    )
    return per_driver.groupBy("from_stop", "to_stop").agg(
        F.sum("legs").alias("legs"), F.sum("trips").alias("trips"), F.count("id_d").alias("drivers")
    )


# Reference SQL (DuckDB, over a view named after the trip table); tests
# compare the report with it.

DESTINATION_FLOWS_SQL = """
WITH trips AS (
  SELECT row_number() OVER () AS trip, id_d,
    list_filter(list_transform(string_split(destinations, ','), lambda s: lower(trim(s))), lambda s: s <> '') AS stops
  FROM rehla WHERE destinations IS NOT NULL
),
legs AS (SELECT *, unnest(range(1, len(stops))) AS i FROM trips)
SELECT stops[i] AS from_stop, stops[i + 1] AS to_stop, count(*) AS legs,
  count(DISTINCT trip) AS trips, count(DISTINCT id_d) AS drivers
FROM legs GROUP BY ALL
"""

"""Keyed helpers: lowest-id lookups, dense numbering, latest change per key."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lowest_id_per_name(frame: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """One row per distinct name with the lowest id holding it.

    Names compare exactly.  This is how a login name resolves to one
    account when names repeat.  The aggregate is partial (map-side), so a
    name held by many rows does not load one task.
    """
    return frame.groupBy(name_col).agg(F.min(id_col).alias(id_col))


def single_row(frame: DataFrame) -> DataFrame:
    """Mark a one-row DataFrame (a global aggregate) for broadcasting."""
    return F.broadcast(frame)


def range_bounds(keys: DataFrame, key: Column, count: int | None = None) -> list[float]:
    """Bounds that cut the rows of ``keys`` into ranges of about equal size; ``key`` is numeric.

    They are quantiles of the data, read once when a plan is made and then fixed
    in it, so every use of a frame and every recomputed task deals the rows alike.
    """
    count = count or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / count for k in range(1, count)] or [0.5]
    return sorted(set(keys.select(key.cast("double").alias("_key")).agg(F.percentile_approx("_key", shares, 20 * count)).first()[0] or [0.0]))


def with_ranges(frame: DataFrame, key: Column, range_col: str, bounds: list[float]) -> DataFrame:
    """Add the number of the range that each row's ``key`` lies in."""
    ranges = Bucketizer(splits=[float("-inf"), *bounds, float("inf")], inputCol="_key", outputCol=range_col)
    return ranges.transform(frame.withColumn("_key", key.cast("double"))).withColumn(range_col, F.col(range_col).cast("int")).drop("_key")


def with_dense_ids(
    frame: DataFrame,
    order_cols: list[str],
    id_col: str,
    base: DataFrame | int = 0,
    buckets: int | None = None,
    bucket_key: Column | None = None,
    taken: Column | None = None,
    bounds: list[float] | None = None,
) -> DataFrame:
    """Add ``id_col`` = base + 1, base + 2, ... in ``order_cols`` order, with no gaps.

    ``order_cols`` must be unique per row.  ``bucket_key`` is a numeric
    expression that never decreases along that order (by default the first
    ordering column, which must then be numeric; ``text_order_key`` gives
    one for text).  ``base`` is an integer or a one-row, one-column
    DataFrame (for example the current maximum id).  With ``taken`` a row takes
    that many ids and gets the first of them.

    A global running sum would pull every row into one task.  Instead the rows are
    cut into ranges of about equal size, summed inside each range by a window, and
    shifted by the sums of all earlier ranges.  Only these sums (one row per
    range) meet in one place, and they are broadcast back.  ``bounds`` of the
    ranges can come from a frame with such keys that is cheaper to read.
    """
    key = bucket_key if bucket_key is not None else F.col(order_cols[0])
    ranged = with_ranges(frame, key, "_range", bounds or range_bounds(frame, key, buckets)).withColumn("_taken", F.lit(1) if taken is None else taken)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.sum("_taken").alias("_sum"))
    offsets = offsets.select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    before = Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ranged.withColumn("_before", F.sum("_taken").over(before) - F.col("_taken")).join(F.broadcast(offsets), "_range")
    if isinstance(base, DataFrame):
        base_col = base.columns[0]
        numbered = numbered.crossJoin(single_row(base.select(F.coalesce(F.col(base_col).cast("long"), F.lit(0)).alias("_base"))))
        start = F.col("_base")
    else:
        start = F.lit(int(base))
    out = numbered.withColumn(id_col, (start + F.col("_offset") + F.col("_before") + 1).cast("long"))
    return out.drop("_range", "_taken", "_before", "_offset", "_base")


def with_running_min(frame: DataFrame, keys: list[str], order_col: str, value_col: str, min_col: str, bounds: list[float] | None = None) -> DataFrame:
    """Add the lowest value so far in each group, in ``order_col`` order, the row's own included.

    A window over a whole group would make one task of it however large it is.
    The rows are cut into ranges of about equal size first; each range starts from
    the lowest value that the earlier ranges of its group hold.  NULL values
    don't count.
    """
    ranged = with_ranges(frame, F.col(order_col), "_range", bounds or range_bounds(frame, F.col(order_col)))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    lowest = ranged.groupBy(*keys, "_range").agg(F.min(value_col).alias("_min"))
    carried = lowest.select(*[F.col(key).alias(f"_of_{key}") for key in keys], F.col("_range").alias("_at_range"), F.min("_min").over(earlier).alias("_carried"))
    same = F.col("_range") == F.col("_at_range")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_of_{key}"))
    within = Window.partitionBy(*keys, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = ranged.withColumn("_own", F.min(value_col).over(within)).join(carried, same, "left")
    return own.withColumn(min_col, F.least("_own", "_carried")).select(*frame.columns, min_col)


def text_order_key(col: Column) -> Column:
    """A BIGINT that never decreases in the string order of ``col``.

    It reads the first seven UTF-8 bytes as a number (shorter texts padded
    with zero bytes), which follows Spark's binary string order.
    """
    prefix = F.substring(F.encode(col, "UTF-8"), 1, 7)
    return F.conv(F.rpad(F.hex(prefix), 14, "0"), 16, 10).cast("long")


def latest_per_key(changes: DataFrame, keys: list[str], order_col: str, value_cols: list[str]) -> DataFrame:
    """The values of the change with the highest ``order_col`` for each key.

    ``max_by`` aggregates partially on each partition before the shuffle,
    so a key with very many changes still ends as one small row per map task.
    """
    packed = F.struct(*[F.col(c) for c in value_cols])
    agg = changes.groupBy(*keys).agg(F.max_by(packed, F.col(order_col)).alias("_latest"))
    return agg.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in value_cols])


def last_write(value: Column, writes: Column, order: Column) -> tuple[Column, Column]:
    """Aggregates for a per-column last-writer-wins update.

    Returns (written, value): ``written`` is true when some change in the
    group writes the column; ``value`` is what the latest such change wrote
    (possibly NULL).  Changes that do not write the column are ignored.
    """
    written = F.max(writes.cast("int")) == F.lit(1)
    latest = F.max_by(F.struct(value.alias("v")), F.when(writes, order))["v"]
    return written, latest

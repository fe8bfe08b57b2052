"""Time-window building blocks: bucketed forward windows, as-of matches, numbering.

A zone can hold a large share of all rows, so none of these helpers partitions
by the zone alone. Rows are also keyed by a coarse time bucket, and rows near
a bucket's start are copied into the previous bucket so that every forward
window that starts in a bucket sees all the rows it can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchpost.functions.columns import HOUR_US, micros
from watchpost.session import materialize

DEFAULT_BUCKET_US = 6 * HOUR_US


def bucket_of(us_col: F.Column, bucket_us: int) -> F.Column:
    """Exact integer bucket ``floor(us / bucket_us)`` of a microsecond count."""
    width = F.lit(bucket_us).cast("long")
    return ((us_col - F.pmod(us_col, width)) / width).cast("long")


def fit_bucket_us(df: DataFrame, key: str, ts_col: str, reach_us: int,
                  rows_per_bucket: int = 5_000_000, max_bucket_us: int = DEFAULT_BUCKET_US,
                  probe_us: int = HOUR_US) -> int:
    """A bucket width that keeps the densest (key, bucket) near ``rows_per_bucket``.

    One aggregate counts rows per key and ``probe_us`` slice (partial counts
    are combined map-side, so a hot key costs nothing extra); the width is
    the largest whole number of slices whose densest bucket stays under the
    target, never below ``reach_us`` (the window must fit in one bucket plus
    its overlap) nor above ``max_bucket_us``.
    """
    [row] = (df.groupBy(key, bucket_of(micros(ts_col), probe_us).alias("_p")).count()
               .agg(F.max("count").alias("densest")).collect())
    densest = row["densest"] or 0
    slices = max(1, rows_per_bucket // densest) if densest else max_bucket_us // probe_us
    width = min(max(slices * probe_us, reach_us), max_bucket_us)
    return max(width, reach_us)


def with_overlap_buckets(df: DataFrame, t_us: str, reach_us: int, bucket_us: int,
                         home_flag: str = "_home") -> DataFrame:
    """Key rows by time bucket ``_b``; rows within ``reach_us`` of their bucket's
    start are also copied, with ``home_flag`` false, into the previous bucket.

    One ``explode`` emits the row and its copy, so the input is read once.
    """
    if bucket_us < reach_us:
        raise ValueError("bucket width must be at least the window reach")
    b = bucket_of(F.col(t_us), bucket_us)
    near_start = F.col(t_us) - b * F.lit(bucket_us) <= F.lit(reach_us)
    home = F.struct(b.alias("_b"), F.lit(True).alias(home_flag))
    copy = F.struct((b - 1).alias("_b"), F.lit(False).alias(home_flag))
    placed = F.explode(F.when(near_start, F.array(home, copy)).otherwise(F.array(home)))
    rest = [c for c in df.columns if c not in ("_b", home_flag)]
    return (df.select(*rest, placed.alias("_placed"))
              .select(*rest, "_placed._b", f"_placed.{home_flag}"))


def forward_lead(df: DataFrame, group_cols: list[str], ts_col: str, order_cols: list[str],
                 offset: int, reach_us: int, bucket_us: int = DEFAULT_BUCKET_US,
                 out_col: str = "_lead_us") -> DataFrame:
    """Adds ``out_col``: micros of the row ``offset`` places later in
    ``order_cols`` order within ``group_cols``.

    The value is exact whenever it lies within ``reach_us`` of the row's own
    time, which is all a forward count window needs; otherwise it is null or
    farther away. The window is partitioned by group and time bucket.
    """
    base = df.withColumn("_t_us", micros(ts_col))
    spread = with_overlap_buckets(base, "_t_us", reach_us, bucket_us)
    w = Window.partitionBy(*group_cols, "_b").orderBy(*order_cols)
    out = (spread.withColumn(out_col, F.lead("_t_us", offset).over(w))
                 .filter("_home").drop("_home", "_b"))
    return out


def first_match_forward(left: DataFrame, right: DataFrame, key: str, anchor_us: F.Column,
                        span_us: int, right_ts: str, right_tiebreak: str,
                        right_payload: list[str], bucket_us: int = DEFAULT_BUCKET_US,
                        out_col: str = "match") -> DataFrame:
    """For each ``left`` row, the first ``right`` row with the same ``key`` whose
    time lies in ``[anchor, anchor + span]``, first by (time, tiebreak).

    Both sides are unioned into one time-ordered stream per (key, bucket) and
    scanned newest first with a running ``last(ignorenulls)``, so each left row
    picks up the nearest right row at or after its anchor without any pairs
    being formed. Left rows without a match are dropped. The match is a struct
    column ``out_col`` holding ``right_payload`` plus ``_t_us``.
    """
    left_cols = [c for c in left.columns]
    lhs = (left.filter(F.col(key).isNotNull())
               .select(F.col(key).alias("_k"), anchor_us.cast("long").alias("_t_us"),
                       F.lit(1).alias("_side"), F.lit(None).cast("string").alias("_tb"),
                       F.struct(*left_cols).alias("_l")))
    rhs = (right.filter(F.col(key).isNotNull())
                .select(F.col(key).alias("_k"), micros(right_ts).alias("_t_us"),
                        F.lit(0).alias("_side"), F.col(right_tiebreak).cast("string").alias("_tb"),
                        F.struct(*right_payload, micros(right_ts).alias("_t_us")).alias("_r")))
    lhs = lhs.withColumn("_b", bucket_of(F.col("_t_us"), bucket_us)).withColumn(
        "_r", F.lit(None).cast(rhs.schema["_r"].dataType))
    rhs = with_overlap_buckets(rhs, "_t_us", span_us, bucket_us).drop("_home").withColumn(
        "_l", F.lit(None).cast(lhs.schema["_l"].dataType))
    stream = lhs.unionByName(rhs)
    w = (Window.partitionBy("_k", "_b")
               .orderBy(F.desc("_t_us"), F.asc("_side"), F.desc("_tb"))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = stream.withColumn("_m", F.last("_r", ignorenulls=True).over(w))
    hits = scanned.filter((F.col("_side") == 1) & F.col("_m").isNotNull()
                          & (F.col("_m._t_us") <= F.col("_t_us") + F.lit(span_us)))
    return hits.select("_l.*", F.col("_m").alias(out_col))


def number_rows(df: DataFrame, order_cols: list, out_col: str = "row_number") -> DataFrame:
    """Adds a dense 1-based ``out_col`` in ``order_cols`` order without a global window.

    The data is range-sorted and checkpointed once; each row's number is its
    partition's offset (from a per-partition count, one row per partition) plus
    its position within the partition.
    """
    ordered = materialize(df.sort(*order_cols))
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
                     .withColumn("_mono", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").count()
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("count").over(before), F.lit(0))
                            .alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(out_col, (F.col("_offset") + local + 1).cast("long")).drop(
        "_pid", "_mono", "_offset")


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only when a bounded count shows at most ``max_rows`` rows;
    otherwise return it unchanged for a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

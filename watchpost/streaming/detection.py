"""Continuous detection over the camera and badge feeds as streams.

Both feeds arrive as Parquet landing folders read in ``received_at`` order.
A row is late, and ignored, when its event time is more than the allowed
lateness (two hours) earlier than the greatest event time among rows of the
same feed received strictly earlier. Late rows are counted, not dropped
silently.

Spark's own watermark works per micro-batch and cannot express "received
strictly earlier", so each feed keeps a small clock table instead: the
greatest ``received_at`` seen (R), the greatest event time among rows received
before R (M_lt) and among rows received at R (M_eq). Within a batch, the
running maximum by ``received_at`` is a two-level prefix: one over the few
minutes of the batch, and a window within a minute for rows it can decide.

Emission is final, never retracted: future on-time rows of a feed have event
times of at least M_lt - lateness, the feed's bound. A candidate is emitted
only once nothing at or after that bound can change it:

* intrusion: at once (it needs its event and the static zones only);
* cross anomaly: when its later time plus the window is below the badge bound;
* tailgate with door: when the tailgate time plus the window is below it;
* repeated denials: when the burst start plus the window is below it, and only
  for zones without an emitted burst (the first burst of a zone is final).

Each batch runs the batch detectors on a slice of accepted rows near the
bounds, read from date partitions, so a batch never rescans history. At the
end of input, :func:`flush` emits whatever is still pending.

State lives in tables under one job folder and every write is idempotent:
accepted rows and incidents are anti-joined on their keys, clock and count
rows carry the batch id, so a batch replayed after a crash changes nothing
twice. Incident ids are hashes of rule and evidence, stable across restarts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchpost.functions.columns import MINUTE_US, HOUR_US
from watchpost.operators import detect as D
from watchpost.operators import incidents as I
from watchpost.operators.normalize import canonical_event_rows, canonical_log_rows
from watchpost.schemas import BADGE_SWIPES, CAMERA_FEED, CANONICAL_EVENTS, CANONICAL_LOGS
from watchpost.streaming.ingest import in_dates, read_feed_stream, read_if_present

DEFAULT_LATENESS_US = 2 * HOUR_US
FEED_COLUMN = "_feed"
DATE_COLUMN = "_d"
# Incidents that repairs added, changed or withdrew.
CORRECTIONS = "incident_corrections"
OUTPUT_COLUMNS = ["incident_id", "rule", "incident_type", "site_id", "zone_id",
                  "incident_start", "incident_end", "linked_event_ids", "linked_log_ids",
                  "risk_score", "risk_band"]


@dataclass(frozen=True)
class Feed:
    name: str
    raw_schema: object
    canonical_columns: list
    id_col: str
    ts_col: str


CAMERA = Feed("camera", CAMERA_FEED, CANONICAL_EVENTS.fieldNames(), "event_id",
              "event_timestamp")
BADGE = Feed("badge", BADGE_SWIPES, CANONICAL_LOGS.fieldNames(), "log_id", "log_timestamp")


@dataclass(frozen=True)
class Clock:
    """Progress of one feed: greatest received_at (micros), greatest event time
    received before it and at it. Any value may be None before the first row."""
    received: int | None = None
    before: int | None = None
    at: int | None = None

    def bound(self, lateness_us: int) -> int | None:
        """Least event time an on-time future row can have."""
        return None if self.before is None else self.before - lateness_us


@dataclass
class DetectionJob:
    """Paths and settings of one continuous detection job."""
    root: str
    zones: DataFrame
    cfg: D.DetectionConfig = field(default_factory=D.DetectionConfig)
    lateness_us: int = DEFAULT_LATENESS_US

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def checkpoint(self) -> str:
        return self.path("checkpoint")


def _us(col: str) -> F.Column:
    return F.unix_micros(F.col(col))


def _max_or_none(*values):
    present = [v for v in values if v is not None]
    return max(present) if present else None


# ---------------------------------------------------------------- lateness


def mark_late(raw: DataFrame, feed: Feed, clock: Clock, lateness_us: int) -> DataFrame:
    """Add ``_late`` to a batch of raw feed rows, given the feed's clock before
    the batch. Rows arrive in received_at order, so rows received before the
    batch's rows are the earlier batches' (summed up by the clock) and the
    batch's rows with a smaller received_at.

    The greatest event time before a row's minute decides for nearly all rows,
    which stay where they are. Only rows that a newer event of their own minute
    could make late, and such newer events, are put in order within the minute."""
    rows = (raw.withColumn("_t", _us(feed.ts_col)).withColumn("_r", _us("received_at"))
               .withColumn("_min", F.floor(F.col("_r") / F.lit(MINUTE_US))))
    earlier = Window.unboundedPreceding
    minutes = (rows.groupBy("_min").agg(F.max("_t").alias("_top"))
                   .withColumn("_before", F.max("_top").over(Window.orderBy("_min").rowsBetween(earlier, -1))))
    from_clock = F.lit(None).cast("long")
    if clock.received is not None:
        older = F.lit(clock.before).cast("long")
        all_seen = F.lit(_max_or_none(clock.before, clock.at)).cast("long")
        from_clock = F.when(F.col("_r") > F.lit(clock.received), all_seen).otherwise(older)
    t, before, lateness = F.col("_t"), F.col("_before"), F.lit(lateness_us)
    rows = rows.join(minutes, "_min").withColumn("_before", F.greatest("_before", from_clock))
    within = F.coalesce(before.isNull() | (t > before) | ((t >= before - lateness) & (t < F.col("_top") - lateness)),
                        F.lit(False))
    in_minute = Window.partitionBy("_min").orderBy("_r").rangeBetween(earlier, -1)
    ordered = rows.filter(within).withColumn("_before", F.greatest("_before", F.max("_t").over(in_minute)))
    return (rows.filter(~within).unionByName(ordered)
                .withColumn("_late", F.coalesce(t < before - lateness, F.lit(False)))
                .drop("_before", "_top", "_min"))


def advance_clock(marked: DataFrame, clock: Clock) -> tuple[Clock, int]:
    """The feed's clock after a batch (all rows count, late ones included) and
    the batch's number of late rows."""
    [stats] = marked.agg(F.max("_r").alias("r"), F.count_if("_late").alias("late")).collect()
    if stats["r"] is None:
        return clock, 0
    received = _max_or_none(clock.received, stats["r"])
    [split] = marked.agg(
        F.max(F.when(F.col("_r") < received, F.col("_t"))).alias("lt"),
        F.max(F.when(F.col("_r") == received, F.col("_t"))).alias("eq")).collect()
    moved = clock.received is None or received > clock.received
    before = _max_or_none(clock.before, clock.at if moved else None, split["lt"])
    at = _max_or_none(None if moved else clock.at, split["eq"])
    return Clock(received, before, at), stats["late"]


# ---------------------------------------------------------------- state tables


def _append_if_any(df: DataFrame, path: str) -> None:
    """Append ``df`` (a small result) unless it is empty, so bookkeeping tables
    grow only when something changed, not with every micro-batch."""
    df = df.persist()
    try:
        if not df.isEmpty():
            df.write.mode("append").parquet(path)
    finally:
        df.unpersist()


def read_clock(spark: SparkSession, job: DetectionJob, feed: Feed, batch_id: int) -> Clock:
    """The feed's clock as left by the latest batch before ``batch_id``.

    The clock table is partitioned by batch id, so the usual case (the
    previous batch) reads one small folder however long the stream has run.
    """
    latest = None
    if batch_id > 0:
        latest = read_if_present(spark, os.path.join(job.path("clock"), f"batch_id={batch_id - 1}"))
        if latest is not None:
            latest = latest.withColumn("batch_id", F.lit(batch_id - 1))
    if latest is None:
        latest = read_if_present(spark, job.path("clock"))
    if latest is None:
        return Clock()
    rows = (latest.filter((F.col("feed") == feed.name) & (F.col("batch_id") < batch_id))
                  .orderBy(F.desc("batch_id")).limit(1).collect())
    if not rows:
        return Clock()
    return Clock(rows[0]["received"], rows[0]["before"], rows[0]["at"])


def _write_clocks(spark: SparkSession, job: DetectionJob, batch_id: int,
                  clocks: dict[str, Clock]) -> None:
    """Append the batch's clocks; a replayed batch appends the same values."""
    rows = [(name, batch_id, c.received, c.before, c.at) for name, c in clocks.items()]
    (spark.createDataFrame(rows, "feed string, batch_id long, received long, before long, "
                                 "at long")
          .write.mode("append").parquet(
              os.path.join(job.path("clock"), f"batch_id={batch_id}")))


def _append_by_date(df: DataFrame, path: str) -> None:
    """Append to a table in date partitions. Rows of a date are brought together
    first; otherwise every task would write a small file for every date."""
    df.hint("rebalance", DATE_COLUMN).write.mode("append").partitionBy(DATE_COLUMN).parquet(path)


def _accept(job: DetectionJob, feed: Feed, rows: DataFrame) -> None:
    """Append canonical on-time rows whose id the accepted table lacks."""
    spark = rows.sparkSession
    path = job.path(f"accepted_{feed.name}")
    rows = rows.withColumn(DATE_COLUMN, F.to_date(feed.ts_col))
    new = rows.dropDuplicates([feed.id_col])
    table = read_if_present(spark, path)
    if table is not None:
        # The dates one batch touches: a short list that prunes the read.
        dates = [r[0] for r in rows.select(DATE_COLUMN).distinct().collect()]
        stored = table.filter(in_dates(dates, DATE_COLUMN)).select(
            F.col(DATE_COLUMN).alias("_sd"), F.col(feed.id_col).alias("_sid"))
        new = new.join(stored, F.col(DATE_COLUMN).eqNullSafe(F.col("_sd"))
                       & (F.col(feed.id_col) == F.col("_sid")), "left_anti")
    _append_by_date(new.select(*feed.canonical_columns, DATE_COLUMN), path)


def _record_first_denials(job: DetectionJob, logs: DataFrame, batch_id: int) -> None:
    """Per zone, the batch's first denial (time, id, site), written only where
    it comes before the zone's stored first denial: the table stays near one
    row per zone, and the first denial overall is the least row per zone."""
    spark = logs.sparkSession
    denials = logs.filter((F.col("access_result") == "denied") & F.col("zone_id").isNotNull())
    first = denials.groupBy("zone_id").agg(
        F.min(F.struct("log_timestamp", "log_id", "site_id")).alias("_f"))
    stored = read_if_present(spark, job.path("first_denials"))
    if stored is not None:
        known = stored.groupBy("zone_id").agg(
            F.min(F.struct("log_timestamp", "log_id", "site_id")).alias("_k"))
        first = (first.join(known, "zone_id", "left")
                      .filter(F.col("_k").isNull() | (F.col("_f") < F.col("_k"))))
    _append_if_any(first.select(F.lit(batch_id).alias("batch_id"), "zone_id", "_f.*"),
                   job.path("first_denials"))


def _zone_first_site(spark: SparkSession, job: DetectionJob) -> DataFrame | None:
    table = read_if_present(spark, job.path("first_denials"))
    if table is None:
        return None
    return table.groupBy("zone_id").agg(
        F.min(F.struct("log_timestamp", "log_id", "site_id"))["site_id"].alias("_first_site"))


def _slice(spark: SparkSession, job: DetectionJob, feed: Feed, low_us: int | None) -> DataFrame:
    table = read_if_present(spark, job.path(f"accepted_{feed.name}"))
    if table is None:
        return spark.createDataFrame([], CANONICAL_EVENTS if feed is CAMERA else CANONICAL_LOGS)
    if low_us is not None:
        low = F.timestamp_micros(F.lit(low_us))
        table = table.filter((F.col(DATE_COLUMN) >= F.to_date(low))
                             & (F.col(feed.ts_col) >= low))
    return table.select(*feed.canonical_columns)


# ---------------------------------------------------------------- emission


def _final(badge_bound_us: int | None, low_us: int | None, end_of_input: bool,
           cfg: D.DetectionConfig) -> F.Column:
    """Whether a candidate can no longer change and all its evidence lies in
    the slice read from ``low_us`` on. Before the badge feed has a bound only
    intrusions are final; at the end of input everything is."""
    cross_us = cfg.cross_window_minutes * MINUTE_US
    whole = F.lit(True) if low_us is None else \
        F.unix_micros("incident_start") - F.lit(cross_us) >= F.lit(low_us)
    if end_of_input:
        closed = {"cross_anomaly": F.lit(True), "tailgate_door": F.lit(True),
                  "repeated_denials": F.lit(True)}
    elif badge_bound_us is None:
        closed = {"cross_anomaly": F.lit(False), "tailgate_door": F.lit(False),
                  "repeated_denials": F.lit(False)}
    else:
        bound = F.lit(badge_bound_us)
        closed = {
            "cross_anomaly": F.unix_micros("incident_end") + F.lit(cross_us) < bound,
            "tailgate_door": F.unix_micros("incident_start")
            + F.lit(cfg.tailgate_window_minutes * MINUTE_US) < bound,
            "repeated_denials": F.unix_micros("incident_start")
            + F.lit(cfg.denial_window_minutes * MINUTE_US) < bound,
        }
    return (F.when(F.col("rule") == "intrusion_restricted", F.lit(True))
             .when(F.col("rule") == "cross_anomaly", closed["cross_anomaly"] & whole)
             .when(F.col("rule") == "tailgate_door", closed["tailgate_door"])
             .when(F.col("rule") == "repeated_denials", closed["repeated_denials"])
             .otherwise(F.lit(False)))


def incident_key_id(rule: str = "rule") -> F.Column:
    """Stable id from rule and sorted evidence."""
    text = F.concat_ws("|", F.col(rule), F.array_join(F.array_sort("linked_event_ids"), ","),
                       F.array_join(F.array_sort("linked_log_ids"), ","))
    return F.concat(F.lit("INC-"), F.upper(F.sha2(text, 256)))


def emit(spark: SparkSession, job: DetectionJob, low_us: int | None,
         badge_bound_us: int | None, end_of_input: bool = False) -> None:
    """Emit the candidates that became final, once each.

    ``low_us`` is the earliest event time any pending or new candidate can
    reach (None: the whole history); ``badge_bound_us`` the badge feed's bound
    (ignored at the end of input, when everything is final). A candidate of a
    rule that looks back (cross anomaly) is taken only when its look-back lies
    inside the slice; one older than that was final, and emitted, before.
    """
    events = _slice(spark, job, CAMERA, low_us)
    logs = _slice(spark, job, BADGE, low_us)
    cands = I.union_candidates(I.rule_candidates(events, logs, job.zones, job.cfg))
    final = I.dedup_candidates(
        cands.filter(_final(badge_bound_us, low_us, end_of_input, job.cfg))).persist()
    try:
        _emit_new(spark, job, final, low_us)
    finally:
        final.unpersist()


def _emit_new(spark: SparkSession, job: DetectionJob, final: DataFrame,
              low_us: int | None) -> None:
    fresh = final
    emitted = read_if_present(spark, job.path("incidents"))
    if emitted is not None:
        if low_us is not None:
            # Evidence fixes the start, which is at most one cross window
            # before the slice, so older partitions cannot hold a match.
            oldest = F.timestamp_micros(F.lit(
                low_us - job.cfg.cross_window_minutes * MINUTE_US))
            emitted = emitted.filter(F.col(DATE_COLUMN) >= F.to_date(oldest))
        fresh = fresh.join(emitted.select("incident_id"),
                           incident_key_id() == F.col("incident_id"), "left_anti")
    corrected = read_corrections(spark, job)
    if corrected is not None:
        fresh = fresh.join(corrected.select("incident_id"), incident_key_id() == F.col("incident_id"), "left_anti")
    zones_done = read_if_present(spark, job.path("denial_zones"))
    if zones_done is not None:
        zones_done = zones_done.select("zone_id", F.lit(True).alias("_done")).distinct()
        fresh = (fresh.join(zones_done, "zone_id", "left")
                      .filter(~((F.col("rule") == "repeated_denials")
                                & F.coalesce(F.col("_done"), F.lit(False))))
                      .drop("_done"))
    first_site = _zone_first_site(spark, job)
    if first_site is not None:
        fresh = (fresh.join(first_site, "zone_id", "left")
                      .withColumn("site_id", F.when(F.col("rule") == "repeated_denials",
                                                    F.col("_first_site"))
                                  .otherwise(F.col("site_id")))
                      .drop("_first_site"))
    scored = I.score_candidates(fresh)
    out = scored.select(incident_key_id().alias("incident_id"), *OUTPUT_COLUMNS[1:])
    _append_by_date(out.withColumn(DATE_COLUMN, F.to_date("incident_start")), job.path("incidents"))
    # Zones whose first burst is out, written after the incidents: a replay
    # of a batch that stopped in between finds the burst emitted and records
    # its zone. At most one row per zone and batch, so later batches need not
    # scan the incidents for it.
    _append_if_any(final.filter(F.col("rule") == "repeated_denials").select("zone_id"),
                   job.path("denial_zones"))


# ---------------------------------------------------------------- batches


def _low(clocks: dict, lateness_us: int, cfg: D.DetectionConfig) -> int | None:
    """Earliest event time a pending or new candidate can reach: the lower of
    the two bounds, less the longest rule window and a cross window."""
    bounds = [c.bound(lateness_us) for c in clocks.values()]
    if any(b is None for b in bounds):
        return None
    reach = (max(cfg.denial_window_minutes, cfg.tailgate_window_minutes,
                 cfg.cross_window_minutes) + cfg.cross_window_minutes) * MINUTE_US
    return min(bounds) - reach


def process_batch(job: DetectionJob, batch: DataFrame, batch_id: int) -> None:
    """One micro-batch: mark late rows, accept on-time rows, emit final candidates."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        before = {f.name: read_clock(spark, job, f, batch_id) for f in (CAMERA, BADGE)}
        low = _low(before, job.lateness_us, job.cfg)
        after, late = {}, []
        for feed in (CAMERA, BADGE):
            raw = batch.filter(F.col(FEED_COLUMN) == feed.name).select(
                *feed.raw_schema.fieldNames())
            marked = mark_late(raw, feed, before[feed.name], job.lateness_us).persist()
            on_time = marked.filter(~F.col("_late")).select(*feed.raw_schema.fieldNames())
            canonical = (canonical_event_rows(on_time) if feed is CAMERA
                         else canonical_log_rows(on_time))
            _accept(job, feed, canonical)
            if feed is BADGE:
                _record_first_denials(job, canonical, batch_id)
            after[feed.name], n_late = advance_clock(marked, before[feed.name])
            late.append((feed.name, batch_id, n_late))
            marked.unpersist()
        emit(spark, job, low, after[BADGE.name].bound(job.lateness_us))
        late = [row for row in late if row[2] > 0]
        if late:
            spark.createDataFrame(late, "feed string, batch_id long, n_late long") \
                 .write.mode("append").parquet(job.path("late_rows"))
        _write_clocks(spark, job, batch_id, after)
    finally:
        batch.unpersist()


def feeds_stream(spark: SparkSession, camera_landing: str, badge_landing: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Both landing folders as one stream of raw rows tagged with their feed."""
    cam = read_feed_stream(spark, camera_landing, CAMERA_FEED, max_files_per_trigger)
    badge = read_feed_stream(spark, badge_landing, BADGE_SWIPES, max_files_per_trigger)
    return (cam.withColumn(FEED_COLUMN, F.lit(CAMERA.name))
               .unionByName(badge.withColumn(FEED_COLUMN, F.lit(BADGE.name)),
                            allowMissingColumns=True))


def start_detection(job: DetectionJob, stream: DataFrame,
                    available_now: bool = True) -> StreamingQuery:
    """Start continuous detection; progress is kept in the job's checkpoint."""
    writer = (stream.writeStream
                    .foreachBatch(lambda batch, batch_id: process_batch(job, batch, batch_id))
                    .option("checkpointLocation", job.checkpoint)
                    .queryName("incident_detection"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def flush(spark: SparkSession, job: DetectionJob) -> None:
    """At the end of input: emit every candidate still pending."""
    clocks = {f.name: read_clock(spark, job, f, 1 << 62) for f in (CAMERA, BADGE)}
    emit(spark, job, _low(clocks, job.lateness_us, job.cfg), None, end_of_input=True)


def read_corrections(spark: SparkSession, job: DetectionJob) -> DataFrame | None:
    """Corrected incidents by the number of their repair, or None before the first one."""
    return read_if_present(spark, job.path(CORRECTIONS))


def read_incidents(spark: SparkSession, job: DetectionJob) -> DataFrame:
    """The incidents emitted so far, as the latest repairs left them."""
    table = read_if_present(spark, job.path("incidents"))
    if table is None:
        return spark.createDataFrame([], ", ".join(
            ["incident_id string", "rule string", "incident_type string", "site_id string",
             "zone_id string", "incident_start timestamp", "incident_end timestamp",
             "linked_event_ids array<string>", "linked_log_ids array<string>",
             "risk_score int", "risk_band string"]))
    table = table.select(*OUTPUT_COLUMNS)
    corrected = read_corrections(spark, job)
    if corrected is None:
        return table
    latest = (corrected.groupBy("incident_id").agg(F.max_by(F.struct(*OUTPUT_COLUMNS[1:], "withdrawn"), "repair").alias("_row"))
                       .select("incident_id", "_row.*"))
    return (table.join(latest, "incident_id", "left_anti")
                 .union(latest.filter(~F.col("withdrawn")).select(*OUTPUT_COLUMNS)))


def late_row_counts(spark: SparkSession, job: DetectionJob) -> DataFrame:
    """Rows ignored as late, one row per feed (a replayed batch counts once)."""
    feeds = spark.createDataFrame([(CAMERA.name,), (BADGE.name,)], "feed string")
    table = read_if_present(spark, job.path("late_rows"))
    if table is None:
        return feeds.withColumn("n_late", F.lit(0).cast("long"))
    counts = (table.dropDuplicates(["feed", "batch_id"])
                   .groupBy("feed").agg(F.sum("n_late").alias("n_late")))
    return (feeds.join(counts, "feed", "left")
                 .select("feed", F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late")))

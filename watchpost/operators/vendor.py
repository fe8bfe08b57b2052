"""Third-party uploads: map vendor columns, validate rows with a first-failure
reason, recode enums, and report what was kept and rejected.

Validation is one projection: a ``when`` chain names the first failing check
per row, and kept and rejected rows are two filters of the same frame.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchpost.functions.columns import is_blank, lookup, strip_ws
from watchpost.operators.normalize import REASON_OF_RESULT, event_description
from watchpost.session import materialize
from watchpost.sources.tables import require_columns

# Vendor camera export columns renamed to canonical event columns.
VENDOR_EVENT_COLUMNS = {"ts": "event_timestamp", "site": "site_id", "zone": "zone_id",
                        "kind": "event_type", "conf": "confidence_score", "device": "device_id"}
# Vendor event kinds mapped to canonical types, and the types accepted unmapped.
VENDOR_EVENT_VALUES = {"person": "person_detected", "vehicle": "vehicle_detected",
                       "motion": "anomaly", "intrusion": "anomaly"}
LEGAL_EVENT_TYPES = ("person_detected", "vehicle_detected", "anomaly")
REQUIRED_EVENT_COLUMNS = ("site_id", "zone_id", "event_timestamp", "event_type",
                          "confidence_score")

# Vendor badge export columns, result values and accepted access results.
VENDOR_ACCESS_COLUMNS = {"ts": "log_timestamp", "site": "site_id", "zone": "zone_id",
                         "result": "access_result", "user": "user_id"}
VENDOR_ACCESS_VALUES = {"tailgated": "tailgate", "invalid_credential": "invalid",
                        "fail": "denied"}
LEGAL_ACCESS_RESULTS = ("granted", "denied", "invalid", "tailgate")
REQUIRED_ACCESS_COLUMNS = ("site_id", "zone_id", "log_timestamp", "access_result")

# Badge exports whose vendor sends a reason code with every record.
REASONED_ACCESS_COLUMNS = {"ts": "log_timestamp", "site": "site_id", "zone": "zone_id",
                           "result": "access_result", "holder": "user_id"}
VENDOR_REASONS = {"valid": "ok", "not_found": "unknown_badge", "forced": "forced_door"}
LEGAL_REASONS = ("ok", "expired", "wrong_zone", "revoked", "unknown_badge", "forced_door")

# Accepted timestamp text: date, space or T, time, optional fraction, optional Z or offset.
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
# Accepted confidence text after trimming: a plain decimal number.
DECIMAL_SHAPE = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def map_columns(df: DataFrame, column_map: dict[str, str]) -> DataFrame:
    """Rename all mapped columns at once; absent sources and empty targets are
    ignored and every other column is kept."""
    renames = {src: dst for src, dst in column_map.items() if dst and src in df.columns}
    return df.select([F.col(c).alias(renames.get(c, c)) for c in df.columns])


def parse_timestamp(text: Column) -> Column:
    """Timestamp of text in the accepted shape (zoneless means UTC), else null."""
    return F.when(text.rlike(TIMESTAMP_SHAPE), text.try_cast("timestamp"))


def parse_decimal(text: Column) -> Column:
    t = strip_ws(text)
    return F.when(t.rlike(DECIMAL_SHAPE), t.try_cast("double"))


def map_value(c: Column, value_map: dict[str, str]) -> Column:
    """A mapping wins; an unmapped value passes through."""
    return lookup(value_map, c)


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, reason) if expr is None else expr.when(failed, reason)
    return expr.otherwise(F.lit(None))


def located_rows(df: DataFrame) -> DataFrame:
    """The upload with ``_cells``, its record as delivered, and ``_row``, which tells rows apart, repeats included.

    Rows of Parquet files are known by file and position. Other sources have no
    stable position, so their rows are checkpointed and numbered.
    """
    cells = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    try:
        place = F.concat_ws("|", "_metadata.file_path", F.col("_metadata.row_index").cast("string"))
        placed = df.select("*", cells.alias("_cells"), place.alias("_place"))
    except AnalysisException:
        placed = materialize(df).select("*", cells.alias("_cells"), F.monotonically_increasing_id().cast("string").alias("_place"))
    return placed.withColumn("_row", F.sha2(F.concat_ws("|", "_place", F.to_json("_cells")), 256)).drop("_place")


def row_id(prefix: str) -> Column:
    return F.concat(F.lit(prefix), F.substring("_row", 1, 32))


def supplied(df: DataFrame, column: str) -> Column:
    """Text of a column that an upload may bring; null where it is absent or blank."""
    return F.when(~is_blank(column), F.col(column).cast("string")) if column in df.columns else F.lit(None).cast("string")


def validate_vendor_events(df: DataFrame, column_map: dict[str, str] = VENDOR_EVENT_COLUMNS,
                           value_map: dict[str, str] = VENDOR_EVENT_VALUES) -> DataFrame:
    """Every input row with ``reject_reason`` (null when kept) and canonical columns.

    A description that the upload brings is kept; others are made from the row.
    ``_cells`` holds the record as delivered.
    """
    require_columns(map_columns(df, column_map), REQUIRED_EVENT_COLUMNS, "vendor camera upload")
    mapped = map_columns(located_rows(df), column_map)
    raw_type = F.col("event_type").cast("string")
    ts = parse_timestamp(F.col("event_timestamp").cast("string"))
    conf = parse_decimal(F.col("confidence_score").cast("string"))
    etype = map_value(raw_type, value_map)
    missing = F.lit(False)
    for c in REQUIRED_EVENT_COLUMNS:
        missing = missing | is_blank(c)
    reason = _first_failure([
        ("missing_required", missing), ("bad_timestamp", ts.isNull()),
        ("bad_confidence", conf.isNull()),
        ("bad_value_event_type", ~F.coalesce(etype.isin(*LEGAL_EVENT_TYPES), F.lit(False)))])
    device = F.col("device_id") if "device_id" in mapped.columns else F.lit(None).cast("string")
    extras = [c for c in mapped.columns if c not in
              (*REQUIRED_EVENT_COLUMNS, "device_id", "event_id", "anomaly", "description", "_row")]
    out = mapped.select(
        row_id("VEV-").alias("event_id"),
        F.col("site_id").cast("string").alias("site_id"),
        F.col("zone_id").cast("string").alias("zone_id"), device.alias("device_id"),
        ts.alias("event_timestamp"), etype.alias("event_type"), conf.alias("confidence_score"),
        (etype == "anomaly").alias("anomaly"),
        F.coalesce(supplied(mapped, "description"), event_description(device, etype, F.col("zone_id"))).alias("description"),
        *extras, raw_type.alias("_raw_value"), reason.alias("reject_reason"))
    return out


EVENT_OUTPUT = ["event_id", "site_id", "zone_id", "device_id", "event_timestamp", "event_type",
                "confidence_score", "anomaly", "description"]


def kept_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason").isNull()).drop("reject_reason", "_raw_value", "_cells")


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Rejected records as delivered: ``reject_reason, cells``."""
    return validated.filter(F.col("reject_reason").isNotNull()).select("reject_reason", F.col("_cells").alias("cells"))


def validate_vendor_access(df: DataFrame, column_map: dict[str, str] = VENDOR_ACCESS_COLUMNS,
                           value_map: dict[str, str] = VENDOR_ACCESS_VALUES,
                           reason_map: dict[str, str] = VENDOR_REASONS) -> DataFrame:
    """Every badge-export row with ``reject_reason`` (null when kept) and canonical columns.

    A reason that the upload brings is mapped and validated; where there is
    none, it follows from the result. ``_cells`` holds the record as delivered.
    """
    require_columns(map_columns(df, column_map), REQUIRED_ACCESS_COLUMNS, "vendor badge upload")
    mapped = map_columns(located_rows(df), column_map)
    raw = F.col("access_result").cast("string")
    ts = parse_timestamp(F.col("log_timestamp").cast("string"))
    result = map_value(raw, value_map)
    missing = F.lit(False)
    for c in REQUIRED_ACCESS_COLUMNS:
        missing = missing | is_blank(c)
    given = map_value(supplied(mapped, "reason"), reason_map)
    reason = _first_failure([
        ("missing_required", missing), ("bad_timestamp", ts.isNull()),
        ("bad_value_access_result",
         ~F.coalesce(result.isin(*LEGAL_ACCESS_RESULTS), F.lit(False))),
        ("bad_value_reason", ~F.coalesce(given.isin(*LEGAL_REASONS), F.lit(True)))])
    user = F.col("user_id") if "user_id" in mapped.columns else F.lit(None).cast("string")
    extras = [c for c in mapped.columns if c not in
              (*REQUIRED_ACCESS_COLUMNS, "user_id", "log_id", "reason", "_row")]
    return mapped.select(
        row_id("VLG-").alias("log_id"),
        F.col("site_id").cast("string").alias("site_id"),
        F.col("zone_id").cast("string").alias("zone_id"), ts.alias("log_timestamp"),
        user.alias("user_id"), result.alias("access_result"),
        F.coalesce(given, lookup(REASON_OF_RESULT, result)).alias("reason"), *extras,
        raw.alias("_raw_value"), reason.alias("reject_reason"))


ACCESS_OUTPUT = ["log_id", "site_id", "zone_id", "log_timestamp", "user_id", "access_result",
                 "reason"]


def check_reasoned_access(df: DataFrame, column_map: dict[str, str] = REASONED_ACCESS_COLUMNS,
                          value_map: dict[str, str] = VENDOR_ACCESS_VALUES,
                          reason_map: dict[str, str] = VENDOR_REASONS) -> DataFrame:
    """Every record of a badge export that brings its own reasons, with its verdict.

    ``status`` is the first failing check or ``kept``, ``bad_value`` the cell that
    failed it, ``log`` the mapped values and ``cells`` the record as delivered. The
    supplied reason is mapped and validated, never derived from the result. Records
    need no checkpoint, as upload and record number identify them.
    """
    mapped = map_columns(df.withColumn("_cells", F.struct(*df.columns)), column_map)
    require_columns(mapped, (*REQUIRED_ACCESS_COLUMNS, "reason"), "vendor badge upload")
    ts = parse_timestamp(F.col("log_timestamp"))
    result, reason = map_value(F.col("access_result"), value_map), map_value(F.col("reason"), reason_map)
    missing = F.lit(False)
    for c in REQUIRED_ACCESS_COLUMNS:
        missing = missing | is_blank(c)
    checks = [("missing_required", missing, F.lit(None)), ("bad_timestamp", ts.isNull(), F.col("log_timestamp")),
              ("bad_value_access_result", ~F.coalesce(result.isin(*LEGAL_ACCESS_RESULTS), F.lit(False)), F.col("access_result")),
              ("bad_value_reason", ~F.coalesce(reason.isin(*LEGAL_REASONS), F.lit(False)), F.col("reason"))]
    status = F.coalesce(_first_failure([(name, failed) for name, failed, _ in checks]), F.lit("kept"))
    bad_value = F.coalesce(*[F.when(F.col("status") == name, cell) for name, _, cell in checks])
    user = F.col("user_id") if "user_id" in mapped.columns else F.lit(None).cast("string")
    log = F.struct("site_id", "zone_id", ts.alias("log_timestamp"), user.alias("user_id"),
                   result.alias("access_result"), reason.alias("reason"))
    return mapped.withColumn("status", status).select(
        "upload_id", "record_no", "status", bad_value.alias("bad_value"), log.alias("log"), F.col("_cells").alias("cells"))


def status_report(checked: DataFrame, n_samples: int = 5) -> DataFrame:
    """Records per upload and status, with the first distinct bad values of each."""
    keys = ["upload_id", "status"]
    by_value = checked.groupBy(*keys, "bad_value").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.asc_nulls_last("bad_value")))
    sample = F.when(F.col("_place") <= n_samples, F.col("bad_value"))
    return (by_value.withColumn("_place", place).groupBy(*keys)
                    .agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(sample)).alias("samples")))


def reject_report(validated: DataFrame, group_col: str = "upload_id",
                  value_reason: str = "bad_value_event_type", n_samples: int = 5) -> DataFrame:
    """Per group, rows kept and rows rejected by first failing check, with the
    first ``n_samples`` distinct offending raw values (code-point order)."""
    g = F.col(group_col) if group_col in validated.columns else F.lit(None).cast("string")
    tagged = validated.select(g.alias("_grp"), F.coalesce("reject_reason", F.lit("kept"))
                              .alias("reason"), "_raw_value")
    counts = tagged.groupBy("_grp", "reason").agg(F.count(F.lit(1)).alias("n"))
    bad = (tagged.filter(F.col("reason") == value_reason).select("_grp", "_raw_value")
                 .filter(F.col("_raw_value").isNotNull()).distinct())
    w = Window.partitionBy("_grp").orderBy("_raw_value")
    samples = (bad.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n_samples)
                  .groupBy("_grp").agg(F.sort_array(F.collect_list("_raw_value")).alias("_s"),
                                       F.lit(value_reason).alias("reason")))
    c, s = counts.alias("c"), samples.alias("s")
    same = F.col("c._grp").eqNullSafe(F.col("s._grp")) & (F.col("c.reason") == F.col("s.reason"))
    return (c.join(s, same, "left")
                  .select(F.col("c._grp").alias(group_col), "c.reason", "n",
                          F.coalesce("_s", F.array().cast("array<string>")).alias("samples")))


def reason_counts(validated: DataFrame) -> DataFrame:
    """Kept and rejected row counts by reason; an upload with no rows reports ``empty``."""
    counts = (validated.select(F.coalesce("reject_reason", F.lit("kept")).alias("reason"))
                       .groupBy("reason").agg(F.count(F.lit(1)).alias("n")))
    return counts


def empty_upload_counts(spark) -> DataFrame:
    return spark.createDataFrame([("empty", 0)], "reason string, n long")


def enum_profile(df: DataFrame, column: str = "kind") -> DataFrame:
    """Distinct non-null values of a vendor column (exact text) with row counts."""
    return (df.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))

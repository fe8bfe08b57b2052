"""Hash-chained audit log: reading, verifying, sealing and browsing records.

Each chain is one triage turn. Verification cuts chains into segments by their
sequence numbers, so that many tasks share a long one, and compares the hashes
at segment boundaries afterwards. Sealing is serial within a chain: one ordered
pass that remembers only the last hash.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchpost.functions import jsonvals as J
from watchpost.functions.canonical_json import canonical_body, record_template

# Seed text whose SHA-256 is the prev_hash of every chain's first record.
GENESIS_SEED = "genesis-p6-audit"
# Sequence numbers of a chain that one task checks together.
SEGMENT_RECORDS = 100_000
AUDIT_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
AUDIT_TS_TEXT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def genesis_hash() -> F.Column:
    return F.sha2(F.lit(GENESIS_SEED), 256)


def read_audit_lines(lines: DataFrame) -> DataFrame:
    """Typed envelope columns of every line; the raw line is kept unchanged."""
    v = F.try_parse_json("line")
    parsed = J.is_object(v)

    def field(name, typ):
        return F.when(parsed, F.try_variant_get(v, f"$.{name}", typ))

    ts = F.try_to_timestamp(field("ts", "string"), F.lit(AUDIT_TS_FORMAT))
    return lines.select(
        "chain_id", parsed.alias("parsed"), field("seq", "bigint").alias("seq"),
        field("kind", "string").alias("kind"), field("node", "string").alias("node"),
        field("actor", "string").alias("actor"), ts.alias("ts"),
        field("prev_hash", "string").alias("prev_hash"),
        field("this_hash", "string").alias("this_hash"), "line")


def verify_chains(lines: DataFrame, segment_records: int = SEGMENT_RECORDS) -> DataFrame:
    """Per chain: record count, validity, first bad position and last hash.

    A record is bad when its seq is not its position, its prev_hash is not the
    previous record's this_hash (the genesis hash first), or its this_hash is
    not SHA-256 of prev_hash followed by its canonical body. Within a segment
    positions count from its first record; what comes before it is known from
    one row per segment. Records without a seq come last.
    """
    read = read_audit_lines(lines)
    segment = F.coalesce(F.expr(f"seq div {int(segment_records)}"), F.lit(2**63 - 1))
    records = (read.filter("parsed").withColumn("_segment", segment)
                   .withColumn("_body", canonical_body(F.col("line"))))
    w = Window.partitionBy("chain_id", "_segment").orderBy(F.col("seq").asc_nulls_last(), "line")
    recomputed = F.sha2(F.concat(F.coalesce("prev_hash", F.lit("")), "_body"), 256)
    placed = records.select(
        "chain_id", "_segment", "seq", "prev_hash", "this_hash", (F.col("this_hash") == recomputed).alias("_hashed"),
        (F.row_number().over(w) - 1).cast("long").alias("_at"), F.first("seq").over(w).alias("_start"),
        F.coalesce(F.lag("this_hash").over(w), genesis_hash()).alias("_expected"))
    follows = (F.col("prev_hash") == F.col("_expected")) & (F.try_subtract("seq", "_at") == F.col("_start"))
    good = F.coalesce(F.col("_hashed") & ((F.col("_at") == 0) | follows), F.lit(False))
    segments = placed.groupBy("chain_id", "_segment").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.when(~good, F.col("_at"))).alias("_bad"),
        F.min_by("seq", "_at").alias("_start"), F.min_by("prev_hash", "_at").alias("_prev"),
        F.max_by("this_hash", "_at").alias("_last"))
    chain = Window.partitionBy("chain_id").orderBy("_segment")
    before = F.coalesce(F.sum("_n").over(chain.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    joined = segments.withColumn("_before", before).withColumn(
        "_expected", F.coalesce(F.lag("_last").over(chain), genesis_hash()))
    continues = F.coalesce((F.col("_start") == F.col("_before")) & (F.col("_prev") == F.col("_expected")), F.lit(False))
    per_chain = joined.groupBy("chain_id").agg(
        F.sum("_n").alias("n_records"),
        F.min(F.col("_before") + F.when(continues, F.col("_bad")).otherwise(0)).alias("first_bad_seq"),
        F.max_by("_last", "_segment").alias("last_hash"))
    unparsed = read.groupBy("chain_id").agg(F.count_if(~F.col("parsed")).alias("_n_bad_lines"))
    return (unparsed.join(per_chain, "chain_id", "left")
                    .select("chain_id", F.coalesce("n_records", F.lit(0)).alias("n_records"),
                            (F.col("first_bad_seq").isNull() & (F.col("_n_bad_lines") == 0))
                            .alias("valid"),
                            "first_bad_seq", "last_hash"))


def audit_trail(lines: DataFrame, chain_ids: list[str] | None = None,
                kind: str | None = None) -> DataFrame:
    """Parsed records of chosen chains and kind, in seq order, with a detail
    column that depends on the record's kind."""
    read = read_audit_lines(lines).filter("parsed")
    if chain_ids is not None:
        read = read.filter(F.col("chain_id").isin(list(chain_ids)))
    if kind is not None:
        read = read.filter(F.col("kind") == kind)
    v = F.parse_json("line")

    def get(name):
        return F.coalesce(F.try_variant_get(v, f"$.{name}", "string"), F.lit("-"))

    detail = (F.when(F.col("kind") == "decision",
                     F.concat(get("decision"), F.lit(": "), get("rationale")))
               .when(F.col("kind") == "call",
                     F.concat(get("action"), F.lit(" -> "), get("result_summary")))
               .when(F.col("kind") == "human_approval",
                     F.concat(get("action"), F.lit(" granted="), get("granted")))
               .when(F.col("kind") == "block",
                     F.concat(get("action"), F.lit(" blocked: "), get("block_reason")))
               .otherwise(F.lit("")))
    return (read.select("chain_id", "seq", "kind", "node", "actor", "ts", detail.alias("detail"))
                .orderBy("chain_id", "seq"))


def chain_tails(lines: DataFrame) -> DataFrame:
    """Next seq and last hash of each stored chain."""
    read = read_audit_lines(lines).filter("parsed")
    return read.groupBy("chain_id").agg(
        (F.coalesce(F.max("seq"), F.lit(-1)) + 1).alias("_next_seq"),
        F.max_by("this_hash", "seq").alias("_tail_hash"))


def new_records(events: DataFrame, verdicts: DataFrame, decisions: DataFrame,
                sealed_at: dt.datetime) -> DataFrame:
    """Audit records (canonical templates awaiting seq and hashes) for the events
    of a triage run, stamped with the run time ``sealed_at``.

    ``events`` has turn_id, seq, step_index, kind and action; ``verdicts`` the
    policy verdicts with args; ``decisions`` the recorded approvals.
    """
    v = verdicts.select("turn_id", "step_index", "route", "violations", "block_reason", "args")
    d = decisions.select("turn_id", "step_index", "decision", "approver")
    e = (events.join(v, ["turn_id", "step_index"], "left")
               .join(d, ["turn_id", "step_index"], "left"))
    kind = F.col("kind")
    node = (F.when(kind == "decision", "reviewer").when(kind == "call", "worker")
             .when(kind == "block", "reviewer").otherwise("human_approval"))
    actor = (F.when(kind.isin("decision", "block"), "policy").when(kind == "call", "agent")
              .otherwise(F.col("approver")))
    ts_text = F.date_format(F.lit(sealed_at).cast("timestamp"), AUDIT_TS_TEXT)
    base = F.to_json(F.struct(
        F.col("turn_id"), node.alias("node"), kind.alias("kind"), actor.alias("actor"),
        ts_text.alias("ts"),
        F.when(kind == "decision", F.col("route")).alias("decision"),
        F.when(kind == "decision", F.concat(F.col("action"), F.lit(" reviewed")))
         .alias("rationale"),
        F.when(kind != "decision", F.col("action")).alias("action"),
        F.when(kind == "call", F.col("action")).alias("tool"),
        F.when(kind == "call", F.lit("ok")).alias("result_summary"),
        F.when(kind == "block", F.col("violations")).alias("violations"),
        F.when(kind == "block", F.col("block_reason")).alias("block_reason"),
        F.when(kind == "human_approval", F.col("decision") == "granted").alias("granted")))
    args = F.when(kind.isin("call", "block"), F.coalesce(F.col("args"), F.lit("{}")))
    return e.select(F.col("turn_id").alias("chain_id"), F.col("seq").alias("_order"),
                    "kind", record_template(base, args).alias("_template"))


SEALED_RECORDS = "chain_id string, seq long, kind string, prev_hash string, this_hash string, line string"


def _seal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link records that arrive in chain order; only the last hash is carried on."""
    chain, seq, prev = object(), 0, ""
    for rows in batches:
        sealed = []
        for name, kind, (start, middle, end), first_seq, tail in zip(
                rows["chain_id"], rows["kind"], rows["_template"], rows["_next_seq"], rows["_tail_hash"]):
            if name != chain:
                chain, seq, prev = name, int(first_seq), tail
            body = f"{start}{prev}{middle}{seq}{end}"
            this = hashlib.sha256((prev + body).encode()).hexdigest()
            sealed.append((name, seq, kind, prev, this, f'{body[:-1]},"this_hash":"{this}"}}'))
            seq, prev = seq + 1, this
        yield pd.DataFrame(sealed, columns=["chain_id", "seq", "kind", "prev_hash", "this_hash", "line"])


def seal_records(records: DataFrame, stored_lines: DataFrame | None) -> DataFrame:
    """Append new records to their chains, continuing from the stored tails.

    Each chain's new records (ordered by ``_order``) get seq numbers after the
    stored tail and SHA-256 links. A chain may be of any length.
    Returns chain_id, seq, kind, prev_hash, this_hash and the JSON line to append.
    """
    if stored_lines is not None:
        records = records.join(chain_tails(stored_lines), "chain_id", "left")
    else:
        records = records.withColumns({"_next_seq": F.lit(None).cast("long"), "_tail_hash": F.lit(None).cast("string")})
    return (records.select("chain_id", "_order", "kind", "_template", F.coalesce("_next_seq", F.lit(0)).alias("_next_seq"),
                           F.coalesce("_tail_hash", genesis_hash()).alias("_tail_hash"))
                   .repartition("chain_id").sortWithinPartitions("chain_id", "_order", "kind", "_template")
                   .mapInPandas(_seal, SEALED_RECORDS))

import datetime as dt
import hashlib
import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, canon
from watchpost.operators import audit as AU
from watchpost.operators import history as H
from watchpost.plans import records as R
from watchpost.plans import records_sql as Q

CASES = [
    (R.audit_envelopes, Q.AUDIT_ENVELOPES_SQL),
    (R.recent_history, Q.RECENT_HISTORY_SQL),
    (R.owner_turn_history, Q.OWNER_TURN_HISTORY_SQL),
    (R.retention_report, Q.RETENTION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


GENESIS = hashlib.sha256(b"genesis-p6-audit").hexdigest()


def _verify_in_python(lines: pd.DataFrame):
    out = {}
    for chain, grp in lines.groupby("chain_id"):
        recs, bad_line = [], False
        for line in grp.line:
            try:
                r = json.loads(line)
            except ValueError:
                bad_line = True
                continue
            if not isinstance(r, dict):
                bad_line = True
                continue
            recs.append((r.get("seq") if isinstance(r.get("seq"), int) else None, line, r))
        recs.sort(key=lambda x: (x[0] is None, x[0] if x[0] is not None else 0, x[1]))
        first_bad, prev = None, GENESIS
        for pos, (seq, _, r) in enumerate(recs):
            body = {k: v for k, v in r.items() if k != "this_hash"}
            text = json.dumps(body, sort_keys=True, separators=(",", ":"), ensure_ascii=True)
            h = hashlib.sha256((str(r.get("prev_hash")) + text).encode()).hexdigest()
            bad = seq != pos or r.get("prev_hash") != prev or r.get("this_hash") != h
            if bad and first_bad is None:
                first_bad = pos
            prev = r.get("this_hash")
        out[chain] = (chain, len(recs), first_bad is None and not bad_line, first_bad,
                      recs[-1][2].get("this_hash") if recs else None)
    return out


@pytest.mark.parametrize("segment", [1, 3, AU.SEGMENT_RECORDS])
def test_chain_verification_matches_python(spark, sf001, segment):
    lines = pd.read_parquet(f"{sf001}/audit_lines.parquet")
    want = _verify_in_python(lines)
    stored = spark.read.parquet(f"{sf001}/audit_lines.parquet")
    got = {r["chain_id"]: tuple(r) for r in AU.verify_chains(stored, segment).collect()}
    assert got == want
    assert sum(not v[2] for v in got.values()) > 0


def _chain(records):
    prev, lines = GENESIS, []
    for i, r in enumerate(records):
        rec = {**r, "seq": i, "prev_hash": prev}
        text = json.dumps(rec, sort_keys=True, separators=(",", ":"), ensure_ascii=True)
        h = hashlib.sha256((prev + text).encode()).hexdigest()
        lines.append(json.dumps({**rec, "this_hash": h}))
        prev = h
    return lines


def test_edited_middle_record_breaks_at_seq_1(spark):
    recs = [{"turn_id": "T", "kind": "decision", "note": "café"}, {"turn_id": "T", "kind": "call"},
            {"turn_id": "T", "kind": "call"}]
    lines = _chain(recs)
    edited = lines[1].replace('"call"', '"block"')
    df = spark.createDataFrame([("T", lines[0]), ("T", edited), ("T", lines[2])],
                               "chain_id string, line string")
    r = AU.verify_chains(df).first()
    assert (r["valid"], r["first_bad_seq"], r["n_records"]) == (False, 1, 3)
    ok = AU.verify_chains(spark.createDataFrame([("T", x) for x in lines],
                                                "chain_id string, line string")).first()
    assert ok["valid"] and ok["first_bad_seq"] is None
    missing = AU.verify_chains(spark.createDataFrame([("T", lines[0]), ("T", lines[2])],
                                                     "chain_id string, line string")).first()
    assert (missing["valid"], missing["first_bad_seq"]) == (False, 1)


def test_sealed_records_extend_valid_chains(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/audit_lines.parquet")
    before = {r["chain_id"]: r for r in AU.verify_chains(stored).collect()}
    sealed = R.sealed_triage_records(spark, sf001)
    combined = stored.unionByName(sealed.select("chain_id", "line"))
    after = {r["chain_id"]: r for r in AU.verify_chains(combined).collect()}
    added = {r["chain_id"]: r["n"] for r in sealed.groupBy("chain_id")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    intact = [c for c, r in before.items() if r["valid"]]
    assert intact and all(after[c]["valid"] for c in intact)
    assert all(after[c]["n_records"] == before[c]["n_records"] + added.get(c, 0) for c in intact)


def test_sealing_new_chains_from_genesis(spark):
    pieces = lambda kind: ['{"kind":"%s","prev_hash":"' % kind, '","seq":', "}"]
    recs = spark.createDataFrame([("C", 0, "decision", pieces("decision")), ("C", 1, "call", pieces("call"))],
                                 "chain_id string, _order long, kind string, _template array<string>")
    sealed = AU.seal_records(recs, None).orderBy("seq").collect()
    assert [r["seq"] for r in sealed] == [0, 1] and sealed[0]["prev_hash"] == GENESIS
    v = AU.verify_chains(spark.createDataFrame([("C", r["line"]) for r in sealed],
                                               "chain_id string, line string")).first()
    assert v["valid"] and v["n_records"] == 2


def test_long_chain_is_sealed_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        template = F.array(F.lit('{"kind":"call","prev_hash":"'), F.lit('","seq":'), F.lit("}"))
        recs = spark.range(1000).select(F.when(F.col("id") < 900, "long").otherwise("short").alias("chain_id"),
                                        (-F.col("id")).alias("_order"), F.lit("call").alias("kind"), template.alias("_template"))
        lines = AU.seal_records(recs, None).select("chain_id", "line")
        got = {r["chain_id"]: (r["n_records"], r["valid"]) for r in AU.verify_chains(lines, 70).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {"long": (900, True), "short": (100, True)}


EMAIL = re.compile(r"[\w.+-]+@[\w-]+\.[\w.-]+")
PHONE = re.compile(r"\b\d{10}\b")
SSN = re.compile(r"\b\d{3}-\d{2}-\d{4}\b")


def _redact_py(text):
    text = EMAIL.sub("[EMAIL-REDACTED]", text)
    text = PHONE.sub("[PHONE-REDACTED]", text)
    return SSN.sub("[SSN-REDACTED]", text)


def test_redaction_matches_python_re(spark, sf001):
    hist = pd.read_parquet(f"{sf001}/turn_history.parquet").drop_duplicates(
        ["user_id", "turn_id", "seq"])
    want = canon((r.user_id, r.turn_id, r.seq, r.kind, _redact_py(r.content))
                 for r in hist.itertuples())
    got = canon(tuple(r) for r in R.redacted_history(spark, sf001).collect())
    assert got == want
    assert any("[PHONE-REDACTED]" in r[4] for r in got)


def test_redaction_unicode_cases(spark):
    # Made-up contact details for the test.
    texts = ["mail josé.núñez@exämple.org now", "call 5551234567 or 555123456789",
             "ssn 123-45-6789.", "", "é5551234567"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from watchpost.functions.redact import redact
    got = [r[0] for r in df.select(redact("t")).collect()]
    assert got == [_redact_py(t) for t in texts]


def test_history_append_numbers_after_stored_tail(spark):
    ts = dt.datetime(2026, 7, 1)
    store = spark.createDataFrame([("U", "T1", 0, ts, "user", "a"), ("U", "T1", 1, ts, "assistant", "b")],
                                  "user_id string, turn_id string, seq int, ts timestamp, "
                                  "kind string, content string")
    entries = spark.createDataFrame(
        [("U", "T1", ts + dt.timedelta(minutes=1), "user", "c"),
         ("U", "T2", ts, "user", "d"), ("U", "T2", ts, "user", "d")],
        "user_id string, turn_id string, ts timestamp, kind string, content string")
    got = sorted(tuple(r)[:3] for r in H.number_new_entries(store, entries).collect())
    assert got == [("U", "T1", 2), ("U", "T2", 0), ("U", "T2", 1)]


def test_append_job_keeps_stored_rows(spark, tmp_path):
    ts = dt.datetime(2026, 7, 1)
    entries = spark.createDataFrame([("U", "T1", ts, "user", "a")],
                                    "user_id string, turn_id string, ts timestamp, kind string, "
                                    "content string")
    path = str(tmp_path / "history")
    R.append_history(spark, path, entries)
    R.append_history(spark, path, entries)
    assert sorted(r["seq"] for r in spark.read.parquet(path).collect()) == [0, 1]


def test_numbers_go_on_after_stored_entries_expired(spark, tmp_path):
    ts = dt.datetime(2026, 7, 1)
    entries = spark.createDataFrame([("U", "T1", ts, "user", "a"), ("U", "T2", ts, "user", "b")],
                                    "user_id string, turn_id string, ts timestamp, kind string, content string")
    # A store from before last numbers were kept: they are taken from its entries once.
    path = str(tmp_path / "history")
    entries.limit(1).withColumn("seq", F.lit(6)).select(*H.HISTORY_COLUMNS).write.parquet(path)
    assert sorted(r["seq"] for r in R.append_history(spark, path, entries).collect()) == [0, 7]
    spark.createDataFrame([], spark.read.parquet(path).schema).write.mode("overwrite").parquet(path)
    assert sorted(r["seq"] for r in R.append_history(spark, path, entries).collect()) == [1, 8]


def test_retention_job_rewrites_tables(spark, sf001, tmp_path):
    counts = {r["table_name"]: r for r in R.run_retention(spark, sf001, str(tmp_path)).collect()}
    kept = spark.read.parquet(str(tmp_path / "badge_swipes.parquet")).count()
    assert kept == counts["badge_swipes"]["n_kept"]

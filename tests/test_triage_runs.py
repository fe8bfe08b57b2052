"""Two triage runs over the same stores, with approvals arriving in between."""

import datetime as dt

from pyspark.sql import functions as F

from watchpost.operators import audit as AU
from watchpost.plans import governance as G
from watchpost.sources.tables import read_json_lines, read_table


def test_later_run_resumes_pending_turns_without_repeats(spark, sf0001, tmp_path):
    out = str(tmp_path)
    approvals = read_table(spark, sf0001, "approvals")
    early = approvals.filter(F.col("decided_at") < F.lit(G.RESUME_CUTOFF))
    when = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)

    def lines():
        return {r.chain_id: r.n for r in read_json_lines(spark, f"{out}/audit_log").groupBy("chain_id")
                .agg(F.count("line").alias("n")).collect()}

    def run(decided):
        return {r.turn_id: r.turn_status for r in G.run_governed_triage(spark, sf0001, out, when, decided).collect()}

    first, before = run(early), lines()
    second, after = run(approvals), lines()
    resumed = {r.turn_id: r for r in G.resumed_turns(spark, sf0001).collect()}
    assert resumed and set(resumed) == {t for t, status in first.items() if status == "pending"}
    assert any(r.decision != "pending" for r in resumed.values())
    for turn, status in second.items():
        assert status == (resumed[turn].turn_status if turn in resumed else first[turn])
        assert after[turn] - before[turn] == (resumed[turn].n_new_records if turn in resumed else 0)
    assert run(approvals) == second and lines() == after
    assert AU.verify_chains(read_json_lines(spark, f"{out}/audit_log")).filter("NOT valid").isEmpty()
    finished = {t for t, status in second.items() if status != "pending"}
    recaps = [r.turn_id for r in spark.read.parquet(f"{out}/history").collect()]
    assert sorted(recaps) == sorted(finished)
    escalations = spark.read.parquet(f"{out}/escalations")
    assert escalations.count() == escalations.select("turn_id", "step_index").distinct().count() > 0

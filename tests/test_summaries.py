import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from watchpost.operators import summaries as SU

T0 = dt.datetime(2026, 7, 1, 10, 0)
INC_DDL = ("incident_id string, site_id string, zone_id string, incident_start timestamp, "
           "incident_end timestamp, incident_type string, linked_event_ids array<string>, "
           "linked_log_ids array<string>, risk_score int, risk_band string, summary_text string, "
           "recommended_action string, citation_doc_ids array<string>, "
           "human_review_required boolean, rule string")
RET_DDL = "incident_id string, rank int, doc_id string, title string, category string, body string"


@pytest.fixture()
def frames(spark):
    incidents = spark.createDataFrame([
        (f"INC-00000{i}", "S", "S::ZONE-D", T0, T0, "suspected_unauthorized_entry", ["E1"], [],
         82, "critical", "", "", [], True, "intrusion_restricted") for i in (1, 2, 3)], INC_DDL)
    retrieved = spark.createDataFrame([
        ("INC-000001", 1, "KB-00001", "Intrusion", "intrusion", "Lock down."),
        ("INC-000001", 2, "KB-00002", "Denials", "denials", "Check badges."),
        ("INC-000002", 1, "KB-00003", "Tailgate", "tailgate", "Review door."),
        ("INC-000003", 1, "KB-00004", "Privacy", "privacy", "Redact.")], RET_DDL)
    return incidents, retrieved


def _answer(summary, cites, action="Act."):
    return json.dumps({"summary": summary, "recommended_action": action, "citations": cites})


def scripted(spark_unused=None):
    # Made-up model answers for the test: INC-000001 cites well, INC-000002 cites an
    # unretrieved id first and a good one on retry, INC-000003 never cites a retrieved id.
    def responder(systems, users):
        out = []
        for u in users:
            retry = "previous answer cited no permitted document" in u
            if "INC-000001" in u:
                out.append("Sure! " + _answer("Zone breach, see KB-00002.", ["KB-00001"]))
            elif "INC-000002" in u:
                out.append(_answer("Door issue.", ["KB-00003"] if retry else ["KB-09999"]))
            else:
                out.append("no json here " + ("x" * 300))
        return out
    return responder


def test_guard_paths(spark, frames):
    incidents, retrieved = frames
    prompts = SU.render_prompts(incidents, retrieved)
    got = {r["incident_id"]: r for r in SU.citation_guard(prompts, scripted()).collect()}
    assert got["INC-000001"]["status"] == "ok" and got["INC-000001"]["attempt"] == 1
    assert got["INC-000001"]["citation_doc_ids"] == ["KB-00002", "KB-00001"]
    assert got["INC-000002"]["status"] == "ok" and got["INC-000002"]["attempt"] == 2
    assert got["INC-000002"]["citation_doc_ids"] == ["KB-00003"]
    r3 = got["INC-000003"]
    assert r3["status"] == "needs_review" and r3["citation_doc_ids"] == []
    assert r3["summary_text"] == SU.NEEDS_REVIEW_PREFIX + "no json here " + "x" * 300


def test_parse_variants(spark):
    rows = [("a", 'noise {"summary": ["Two", "parts"], "recommended_action": "Go",'
                  ' "citations": [{"doc_id": "KB-00007"}, "KB-00008"]} tail'),
            ("b", "  plain text answer \n"), ("c", '{"summary": "x", "citations": "KB-00001"}')]
    df = spark.createDataFrame(rows, "incident_id string, response_text string").withColumn(
        "attempt", F.lit(1))
    got = {r["incident_id"]: r for r in SU.parse_responses(df).collect()}
    assert (got["a"]["summary"], got["a"]["recommended_action"], got["a"]["citations"]) == (
        "Two parts", "Go", ["KB-00007", "KB-00008"])
    assert (got["b"]["parsed"], got["b"]["summary"], got["b"]["citations"]) == (
        False, "plain text answer", [])
    assert got["c"]["citations"] == []


def test_citation_order_of_first_appearance(spark):
    df = spark.createDataFrame([("KB-00003 then KB-00001", "use KB-00003 and KB-00002",
                                 ["KB-00004", "KB-00001"])],
                               "summary string, recommended_action string, citations array<string>")
    assert SU.extract_citations(df).first()["cited_ids"] == [
        "KB-00003", "KB-00001", "KB-00002", "KB-00004"]


def test_templates_and_merge(spark, frames):
    incidents, retrieved = frames
    stubs = SU.template_summaries(incidents, retrieved.filter("incident_id != 'INC-000003'"))
    got = {r["incident_id"]: r for r in stubs.collect()}
    assert got["INC-000001"]["status"] == "stub" and got["INC-000001"]["citation_doc_ids"] == ["KB-00001"]
    assert got["INC-000003"]["status"] == "needs_review"
    merged = SU.merge_summaries(incidents, stubs.filter("incident_id = 'INC-000002'"))
    rows = {r["incident_id"]: r for r in merged.collect()}
    assert len(rows) == 3 and rows["INC-000001"]["summary_text"] == ""
    assert rows["INC-000002"]["citation_doc_ids"] == ["KB-00003"]
    assert merged.columns == incidents.columns


def test_responder_runs_once_per_prompt(spark, frames):
    incidents, retrieved = frames
    prompts = SU.render_prompts(incidents, retrieved)
    out = SU.generate_responses(prompts, scripted())
    assert out.count() == 3 and out.select("incident_id").distinct().count() == 3

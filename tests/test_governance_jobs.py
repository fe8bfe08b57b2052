import json

import pytest

from tests import brute_governance as B
from tests.compare import canon
from watchpost.operators import policy as PO
from watchpost.plans import governance as G


@pytest.fixture(scope="module")
def truth(sf001):
    actions, rules, approvals = B.load(sf001)
    v = B.verdicts(actions, rules)
    d = B.decisions(v, approvals)
    o = B.outcomes(v, d)
    return {"rules": rules, "actions": actions, "verdicts": v, "decisions": d, "outcomes": o}


def _spark(df):
    return canon(tuple(r) for r in df.collect())


def test_policy_verdicts(spark, sf001, truth):
    want = canon((r["turn_id"], r["step_index"], r["action"], r["allow"], r["require_human"],
                  r["violations"], r["route"], r["block_reason"]) for r in truth["verdicts"])
    assert _spark(G.policy_verdicts(spark, sf001)) == want


def test_constraint_failures(spark, sf001, truth):
    rules = truth["rules"]
    want = []
    for a in truth["actions"].to_dict("records"):
        rule = rules.get(a["action"]) if a["action"] else None
        if rule is not None and rule["constraints"] is not None:
            want.append((a["turn_id"], a["step_index"], a["action"],
                         B.violations_of(B._args(a["args"]), json.loads(rule["constraints"]))))
    assert _spark(G.constraint_failures(spark, sf001)) == canon(want)


def test_approval_decisions(spark, sf001, truth):
    want = canon((k[0], k[1], next(v["action"] for v in truth["verdicts"]
                                   if (v["turn_id"], v["step_index"]) == k),
                  d["decision"], d["approver"], d["decided_at"])
                 for k, d in truth["decisions"].items())
    assert _spark(G.approval_decisions(spark, sf001)) == want


def test_step_outcomes(spark, sf001, truth):
    want = canon((r["turn_id"], r["step_index"], r["action"], r["outcome"], r["turn_status"])
                 for r in truth["outcomes"])
    assert _spark(G.step_outcomes(spark, sf001)) == want


def test_escalations_and_turns(spark, sf001, truth):
    esc = B.escalations(truth["outcomes"])
    assert _spark(G.cleared_escalations(spark, sf001)) == canon(tuple(e.values()) for e in esc)
    turns = {}
    for r in truth["outcomes"]:
        t = turns.setdefault(r["turn_id"], {"status": r["turn_status"], "n": 0, "run": 0,
                                            "blocked": 0, "denied": 0, "pending": 0})
        t["n"] += 1
        if r["outcome"] in t:
            t[r["outcome"]] += 1
    escalated = {e["turn_id"] for e in esc if e["escalated"]}
    want = canon((k, t["status"], t["n"], t["run"], t["blocked"], t["denied"], t["pending"],
                  k in escalated) for k, t in turns.items())
    assert _spark(G.governed_turns(spark, sf001)) == want


def test_audit_records(spark, sf001, truth):
    want = canon(B.audit(truth["outcomes"], truth["decisions"]))
    assert _spark(G.triage_audit_records(spark, sf001)) == want


RULE_DDL = ("name string, side_effect boolean, allow boolean, require_human boolean, "
            "constraints string, require_fields array<string>, block_reason string")
ACTION_DDL = ("turn_id string, step_index int, action string, reason string, "
              "expected_side_effect boolean, args string")


def _verdict(spark, rules, action, args):
    r = spark.createDataFrame(rules, RULE_DDL)
    a = spark.createDataFrame([("T", 0, action, "", False, args)], ACTION_DDL)
    return PO.evaluate_policy(a, r).first()


def test_spend_cap_le(spark):
    rules = [("camera.export", True, True, False, '{"spend_cap_usd": {"le": 500}}', [], "cap")]
    assert _verdict(spark, rules, "camera.export", '{"spend_cap_usd": 300}')["violations"] == []
    v = _verdict(spark, rules, "camera.export", '{"spend_cap_usd": 600}')
    assert v["violations"] == ["constraint_failed:spend_cap_usd:le:500"] and v["route"] == "block"


def test_missing_fields_reported_in_order(spark):
    rules = [("x.act", False, True, False, None, ["a", "b"], "r")]
    v = _verdict(spark, rules, "x.act", '{"c": 1, "b": ""}')
    assert v["violations"] == ["missing_required_field:a", "missing_required_field:b"]


def test_not_allowed_and_unknown(spark):
    rules = [("case.close", True, False, True, None, [], "analyst only")]
    v = _verdict(spark, rules, "case.close", "{}")
    assert (v["violations"], v["require_human"], v["block_reason"]) == (
        ["action_not_allowed"], True, "analyst only")
    u = _verdict(spark, rules, "shell.run", "{}")
    assert (u["violations"], u["require_human"], u["block_reason"]) == (["unknown_action"], False, None)
    n = _verdict(spark, rules, "", "{}")
    assert n["violations"] == ["no_action"]


def test_gate_of_75(spark):
    rules = [("incident.escalate", True, True, True, '{"risk_band_score": {"ge": 75}}',
              ["incident_id", "risk_band_score"], "gate")]
    hi = _verdict(spark, rules, "incident.escalate", '{"incident_id": "I", "risk_band_score": 90}')
    lo = _verdict(spark, rules, "incident.escalate", '{"incident_id": "I", "risk_band_score": 40}')
    text = _verdict(spark, rules, "incident.escalate",
                    '{"incident_id": "I", "risk_band_score": "90"}')
    assert hi["route"] == "require_human" and lo["route"] == "block" and text["route"] == "block"


def test_truncated_args_count_as_empty(spark):
    rules = [("visitor.lookup", False, True, False, '{"site_id": {"ne": "SITE-000"}}',
              [], None)]
    v = _verdict(spark, rules, "visitor.lookup", '{"site_id": "SITE-0')
    assert v["violations"] == [] and v["route"] == "allow"

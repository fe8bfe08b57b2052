"""Plain-Python statement of the governance rules, used to check the Spark jobs."""

from __future__ import annotations

import json
import math
import re

import pandas as pd


def _num(x):
    return isinstance(x, int | float) and not isinstance(x, bool)


def _eq(a, b):
    if _num(a) and _num(b):
        return float(a) == float(b)
    if isinstance(a, bool) or isinstance(b, bool):
        return type(a) is type(b) and a == b
    return a == b


def _plain(v):
    if isinstance(v, list):
        return "[" + ", ".join(repr(x) for x in v) + "]"
    return str(v)


def _args(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return {}
    return v if isinstance(v, dict) else {}


def violations_of(args: dict, constraints: dict) -> list[str]:
    out = []
    for field, preds in constraints.items():
        value = args.get(field)
        for pred, operand in preds.items():
            if pred in ("gt", "ge", "lt", "le"):
                ok = _num(value) and _num(operand) and {
                    "gt": value > operand, "ge": value >= operand,
                    "lt": value < operand, "le": value <= operand}[pred]
            elif pred == "eq":
                ok = _eq(value, operand)
            elif pred == "ne":
                ok = not _eq(value, operand)
            elif pred == "in":
                ok = isinstance(operand, list) and any(_eq(x, value) for x in operand)
            elif pred == "regex_match":
                ok = isinstance(value, str) and isinstance(operand, str) and \
                    re.search(operand, value) is not None
            else:
                out.append(f"unknown_predicate:{pred}")
                continue
            if not ok:
                out.append(f"constraint_failed:{field}:{pred}:{_plain(operand)}")
    return out


def load(data_dir):
    actions = pd.read_parquet(f"{data_dir}/proposed_actions.parquet")
    actions = actions.drop_duplicates(["turn_id", "step_index"])
    rules = {r["name"]: r for r in pd.read_parquet(f"{data_dir}/action_rules.parquet")
             .to_dict("records")}
    approvals = pd.read_parquet(f"{data_dir}/approvals.parquet")
    return actions, rules, approvals


def _flag(v):
    return bool(v) if v is not None and not (isinstance(v, float) and math.isnan(v)) else False


def verdicts(actions, rules):
    rows = []
    for a in actions.to_dict("records"):
        action, args = a["action"], _args(a["args"])
        rule = rules.get(action) if action else None
        if not action:
            v = (False, False, ["no_action"], "block", None)
        elif rule is None:
            v = (False, False, ["unknown_action"], "block", None)
        elif not _flag(rule["allow"]):
            v = (False, _flag(rule["require_human"]), ["action_not_allowed"], "block",
                 rule["block_reason"])
        else:
            fields = list(rule["require_fields"]) if rule["require_fields"] is not None else []
            viol = [f"missing_required_field:{f}" for f in fields
                    if args.get(f) is None or args.get(f) == ""]
            if rule["constraints"] is not None:
                viol += violations_of(args, json.loads(rule["constraints"]))
            human = _flag(rule["require_human"])
            if viol:
                v = (False, _flag(rule["side_effect"]) or human, viol, "block", rule["block_reason"])
            else:
                v = (True, human, [], "require_human" if human else "allow", None)
        rows.append({"turn_id": a["turn_id"], "step_index": a["step_index"], "action": action,
                     "allow": v[0], "require_human": v[1], "violations": v[2], "route": v[3],
                     "block_reason": v[4], "args": a["args"]})
    return rows


def decisions(verdict_rows, approvals):
    latest = {}
    rank = {False: 2, None: 1, True: 0}
    for r in approvals.to_dict("records"):
        g = None if pd.isna(r["granted"]) else bool(r["granted"])
        key = (r["turn_id"], r["step_index"])
        cand = (r["decided_at"], rank[g], g, r["approver"])
        if key not in latest or cand[:2] > latest[key][:2]:
            latest[key] = cand
    out = {}
    for v in verdict_rows:
        if v["route"] != "require_human":
            continue
        got = latest.get((v["turn_id"], v["step_index"]))
        g = got[2] if got else None
        out[(v["turn_id"], v["step_index"])] = {
            "decision": {True: "granted", False: "denied", None: "pending"}[g],
            "approver": got[3] if got else None, "decided_at": got[0] if got else None}
    return out


def outcomes(verdict_rows, decision_map):
    by_turn = {}
    for v in verdict_rows:
        by_turn.setdefault(v["turn_id"], []).append(v)
    rows = []
    for turn, steps in by_turn.items():
        stopped = False
        turn_rows = []
        for v in sorted(steps, key=lambda s: s["step_index"]):
            if stopped:
                o = "not_reached"
            elif v["route"] == "allow":
                o = "run"
            elif v["route"] == "block":
                o = "blocked"
            else:
                o = {"granted": "run", "denied": "denied", "pending": "pending"}[
                    decision_map[(turn, v["step_index"])]["decision"]]
            stopped = stopped or o in ("blocked", "pending")
            turn_rows.append({**v, "outcome": o})
        kinds = {r["outcome"] for r in turn_rows}
        status = "blocked" if "blocked" in kinds else "pending" if "pending" in kinds else "done"
        rows += [{**r, "turn_status": status} for r in turn_rows]
    return rows


def band(s):
    return "critical" if s >= 80 else "high" if s >= 60 else "medium" if s >= 40 else "low"


def escalations(outcome_rows):
    out = []
    for r in outcome_rows:
        if r["action"] == "incident.escalate" and r["outcome"] == "run":
            args = _args(r["args"])
            s = args.get("risk_band_score")
            out.append({"turn_id": r["turn_id"], "step_index": r["step_index"],
                        "incident_id": args.get("incident_id"), "risk_band_score": s,
                        "risk_band": band(s), "escalated": s >= 80,
                        "action": "page_duty_manager"})
    return out


def audit(outcome_rows, decision_map):
    by_turn = {}
    for r in outcome_rows:
        by_turn.setdefault(r["turn_id"], []).append(r)
    out = []
    for turn, steps in by_turn.items():
        seq = 0
        for r in sorted(steps, key=lambda s: s["step_index"]):
            if r["outcome"] == "not_reached":
                continue
            kinds = ["decision"]
            d = decision_map.get((turn, r["step_index"]))
            if r["route"] == "require_human" and d and d["decision"] in ("granted", "denied"):
                kinds.append("human_approval")
            if r["outcome"] == "run":
                kinds.append("call")
            elif r["outcome"] == "blocked":
                kinds.append("block")
            for k in kinds:
                out.append((turn, seq, r["step_index"], k, r["action"]))
                seq += 1
    return out

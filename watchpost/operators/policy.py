"""Declarative action policy: constraint checks and verdicts for proposed actions.

Rules are a small dimension (one row per action name) joined to the proposed
steps; constraints are evaluated with higher-order functions over the parsed
constraint map, so each step's verdict is one projection with no shuffle
beyond the rule join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchpost.functions import jsonvals as J
from watchpost.operators.temporal import broadcast_if_small

# Predicates a constraint may use.
ORDERING = {"gt": lambda a, b: a > b, "ge": lambda a, b: a >= b,
            "lt": lambda a, b: a < b, "le": lambda a, b: a <= b}
KNOWN_PREDICATES = ("gt", "ge", "lt", "le", "eq", "ne", "in", "regex_match")


def _predicate_passes(pred: Column, value: Column, operand: Column) -> Column:
    ordered = None
    for name, op in ORDERING.items():
        test = J.is_number(value) & J.is_number(operand) & op(J.as_double(value),
                                                              J.as_double(operand))
        cond = F.when(pred == name, test)
        ordered = cond if ordered is None else ordered.when(pred == name, test)
    member = F.exists(operand.cast("array<variant>"), lambda x: J.json_equal(x, value))
    regex = J.is_text(value) & J.is_text(operand) & F.regexp_like(J.as_text(value), J.as_text(operand))
    return F.coalesce(
        ordered.when(pred == "eq", J.json_equal(value, operand))
               .when(pred == "ne", ~J.json_equal(value, operand))
               .when(pred == "in", J.is_list(operand) & F.coalesce(member, F.lit(False)))
               .when(pred == "regex_match", regex),
        F.lit(False))


def constraint_violations(args_map: Column, constraints_text: Column) -> Column:
    """Failures of every (field, predicate, operand) in declared order."""
    cmap = F.coalesce(F.from_json(constraints_text, "map<string, map<string, variant>>"),
                      F.create_map().cast("map<string, map<string, variant>>"))

    def per_field(f):
        value = F.element_at(args_map, f["key"])

        def per_pred(p):
            known = p["key"].isin(*KNOWN_PREDICATES)
            failed = F.concat_ws(":", F.lit("constraint_failed"), f["key"], p["key"],
                                 J.plain_text(p["value"]))
            return (F.when(~known, F.concat(F.lit("unknown_predicate:"), p["key"]))
                     .when(~_predicate_passes(p["key"], value, p["value"]), failed))
        return F.transform(F.map_entries(f["value"]), per_pred)

    nested = F.transform(F.map_entries(cmap), per_field)
    return F.filter(F.flatten(nested), lambda x: x.isNotNull())


def _steps(actions: DataFrame) -> DataFrame:
    """One row per (turn, step); exact re-sent copies collapse."""
    return actions.dropDuplicates(["turn_id", "step_index"])


def _rules(rules: DataFrame) -> DataFrame:
    r = rules.select(
        F.col("name").alias("_rule"), F.coalesce("side_effect", F.lit(False)).alias("_side"),
        F.coalesce("allow", F.lit(False)).alias("_allow"),
        F.coalesce("require_human", F.lit(False)).alias("_human"),
        F.col("constraints").alias("_constraints"),
        F.coalesce("require_fields", F.array().cast("array<string>")).alias("_fields"),
        F.col("block_reason").alias("_block_reason"))
    return broadcast_if_small(r)


def evaluate_constraints(actions: DataFrame, rules: DataFrame) -> DataFrame:
    """Constraint failures of each step whose action names a rule with constraints."""
    joined = _steps(actions).join(_rules(rules).filter(F.col("_constraints").isNotNull()),
                                  F.col("action") == F.col("_rule"))
    return joined.select("turn_id", "step_index", "action",
                         constraint_violations(J.json_object(F.col("args")),
                                               F.col("_constraints")).alias("violations"))


def evaluate_policy(actions: DataFrame, rules: DataFrame) -> DataFrame:
    """Verdict per step: allow, require_human, violations, route and block reason
    (plus the step's ``args`` for the steps that run).

    First match wins: no action, unknown action, action not allowed, then
    missing required fields followed by constraint failures.
    """
    steps = _steps(actions).join(_rules(rules), F.col("action") == F.col("_rule"), "left")
    args = J.json_object(F.col("args"))
    missing = F.filter(F.col("_fields"), lambda f: J.is_missing(F.element_at(args, f))
                       | F.coalesce(J.as_text(F.element_at(args, f)) == "", F.lit(False))
                       & J.is_text(F.element_at(args, f)))
    field_msgs = F.transform(missing, lambda f: F.concat(F.lit("missing_required_field:"), f))
    checks = F.concat(field_msgs, F.when(F.col("_constraints").isNotNull(),
                                         constraint_violations(args, F.col("_constraints")))
                      .otherwise(F.array().cast("array<string>")))
    no_action = F.col("action").isNull() | (F.col("action") == "")
    unknown = F.col("_rule").isNull()
    not_allowed = ~F.col("_allow")
    violations = (F.when(no_action, F.array(F.lit("no_action")))
                   .when(unknown, F.array(F.lit("unknown_action")))
                   .when(not_allowed, F.array(F.lit("action_not_allowed")))
                   .otherwise(checks))
    blocked = no_action | unknown | not_allowed | (F.size(checks) > 0)
    require_human = (F.when(no_action | unknown, F.lit(False))
                      .when(not_allowed, F.col("_human"))
                      .when(F.size(checks) > 0, F.col("_side") | F.col("_human"))
                      .otherwise(F.col("_human")))
    route = (F.when(blocked, "block").when(F.col("_human"), "require_human")
              .otherwise("allow"))
    return steps.select(
        "turn_id", "step_index", "action", (~blocked).alias("allow"),
        require_human.alias("require_human"), violations.alias("violations"),
        route.alias("route"),
        F.when(blocked & ~unknown & ~no_action, F.col("_block_reason")).alias("block_reason"),
        "args")


VERDICT_COLUMNS = ["turn_id", "step_index", "action", "allow", "require_human", "violations",
                   "route", "block_reason"]

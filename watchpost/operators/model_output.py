"""Planner and worker model output as tables.

A triage planner answers with text that should hold a JSON list of steps
(``action``, ``reason``, ``expected_side_effect``); a worker answers each step
with a JSON object (``action``, ``args``, ``side_effect``, ``cost_estimate``).
Models wrap JSON in code fences, drop fields or answer in prose, so both
parsers are forgiving: they recover what they can and fall back to a safe
value that the policy gate then judges.

Everything here is a row-wise expression over Spark's variant type, so
parsing runs in the JVM inside whole-stage code generation and needs no
shuffle: one answer's rows never meet another's.

Known differences from Python's ``json.loads``: text with a repeated object
key, or the bare words NaN and Infinity, is not valid JSON here and takes the
fallback.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchpost.functions import jsonvals as J

# Action given to the one step of a plan whose text holds no usable JSON.
UNKNOWN_ACTION = "unknown"

# White space stripped from the ends of model text: Unicode white space plus
# the four ASCII separator controls that Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
_FENCE = "```"

STEP_COLUMNS = ["step_index", "action", "reason", "expected_side_effect"]
INTENT_COLUMNS = ["action", "args", "side_effect", "cost_estimate", "from_model"]


def strip_text(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_SPACE, "")


def _with_unfenced(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``_t``: the model text without a surrounding code fence.

    When the stripped text starts with a fence and holds at least two, the
    part between the first two fences is kept; if that part starts (after
    white space) with a ``json`` or ``JSON`` tag and has a line break,
    everything up to its first line break goes too. Each stage is its own
    projection, so every expensive step runs once per row.
    """
    staged = df.withColumn("_s", strip_text(F.col(text_col)))
    staged = staged.withColumn(
        "_parts", F.when(F.col("_s").startswith(_FENCE), F.split("_s", _FENCE, -1)))
    staged = staged.withColumn(
        "_inner", F.when(F.size("_parts") >= 3, F.element_at("_parts", 2)))
    inner = F.col("_inner")
    cut = F.instr(inner, "\n")
    tagged = inner.rlike(r"(?U)^[\s\x1c-\x1f]*(json|JSON)") & (cut > 0)
    untagged = F.when(tagged, F.substr(inner, cut + 1)).otherwise(inner)
    staged = staged.withColumn(
        "_t", F.when(inner.isNull(), F.col("_s")).otherwise(strip_text(untagged)))
    return staged.drop("_s", "_parts", "_inner")


def _as_fields(v: Column) -> Column:
    """A JSON object's fields as ``map<string, variant>``; null for anything else."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def _has_action(fields: Column) -> Column:
    return F.coalesce(F.map_contains_key(fields, F.lit("action")), F.lit(False))


def truthy(v: Column) -> Column:
    """Python truth of a JSON value: false for null, false, 0, "" and empty
    lists or objects; true otherwise."""
    t = J.vtype(v)
    return (F.when(J.is_missing(v), F.lit(False))
             .when(t == "BOOLEAN", F.variant_get(v, "$", "boolean"))
             .when(t == "STRING", F.length(J.as_text(v)) > 0)
             .when(t.startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
             .when(t.startswith("OBJECT"), F.size(_as_fields(v)) > 0)
             .otherwise(F.coalesce(J.as_double(v) != 0, F.lit(True))))


def _step(fields: Column) -> Column:
    reason = F.element_at(fields, F.lit("reason"))
    ese = F.element_at(fields, F.lit("expected_side_effect"))
    return F.struct(
        J.as_text(F.element_at(fields, F.lit("action"))).alias("action"),
        F.when(reason.isNull(), F.lit("")).otherwise(J.as_text(reason)).alias("reason"),
        F.when(ese.isNull(), F.lit(False))
         .when(F.is_variant_null(ese), F.lit(None).cast("boolean"))
         .otherwise(truthy(ese)).alias("expected_side_effect"))


def with_plan_steps(answers: DataFrame, text_col: str = "raw") -> DataFrame:
    """Add ``_steps``, the steps of each planner answer as
    ``array<struct<action, reason, expected_side_effect>>``.

    A JSON list gives its objects that have an ``action`` key, in order (an
    empty list gives no steps); one object with an ``action`` gives one step;
    anything else gives one ``unknown`` step whose reason is the raw text. A missing reason is the empty string and a
    missing side-effect flag is false; a key present with JSON null stays null,
    and other flag values count by Python truth.
    """
    parsed = _with_unfenced(answers, text_col).withColumn("_v", F.try_parse_json("_t"))
    parsed = (parsed.withColumn("_items", F.try_variant_get("_v", "$", "array<variant>"))
                    .withColumn("_fields", _as_fields(F.col("_v"))))
    item_fields = F.filter(F.transform("_items", _as_fields), _has_action)
    fallback = F.array(F.struct(
        F.lit(UNKNOWN_ACTION).alias("action"),
        F.col(text_col).alias("reason"),
        F.lit(False).alias("expected_side_effect")))
    steps = (F.when(F.col("_items").isNotNull(), F.transform(item_fields, _step))
              .when(_has_action(F.col("_fields")), F.array(_step(F.col("_fields"))))
              .otherwise(fallback))
    return parsed.withColumn("_steps", steps).drop("_t", "_v", "_items", "_fields")


def extract_action_steps(answers: DataFrame, text_col: str = "raw",
                         keys: list[str] | None = None) -> DataFrame:
    """One row per parsed plan step of each planner answer.

    ``keys`` are the answer's identifying columns (default ``turn_id``);
    ``step_index`` numbers the kept steps of one answer from 0.
    """
    keys = keys if keys is not None else ["turn_id"]
    steps = with_plan_steps(answers.select(*keys, text_col), text_col).select(
        *keys, F.posexplode("_steps").alias("step_index", "_step"))
    return steps.select(*keys, F.col("step_index").cast("int").alias("step_index"),
                        "_step.action", "_step.reason", "_step.expected_side_effect")


def extract_action_intents(answers: DataFrame, text_col: str = "raw",
                           step_action_col: str = "action",
                           step_side_effect_col: str = "expected_side_effect") -> DataFrame:
    """The intended action of each worker answer, beside the planned step.

    An answer that is one JSON object with an ``action`` key gives that
    action, its ``args`` (an empty object when absent or empty), ``side_effect``
    by Python truth (the step's flag when absent) and ``cost_estimate``.
    Anything else keeps the planned step's action and side-effect flag with
    empty args, so the policy gate fails closed on it. Code fences are not
    stripped here. ``args`` is JSON text with sorted keys; ``from_model`` says
    whether the answer was used. Other columns of ``answers`` are kept, with
    the step's own action and flag replaced.
    """
    parsed = answers.withColumn("_fields", _as_fields(F.try_parse_json(F.col(text_col))))
    fields = F.col("_fields")
    used = _has_action(fields)
    args = F.element_at(fields, F.lit("args"))
    side = F.element_at(fields, F.lit("side_effect"))
    step_side = F.coalesce(F.col(step_side_effect_col), F.lit(False))
    intent = {
        "action": F.when(used, J.as_text(F.element_at(fields, F.lit("action"))))
                   .otherwise(F.col(step_action_col)),
        "args": F.when(used & truthy(args), F.to_json(args)).otherwise(F.lit("{}")),
        "side_effect": F.when(used & side.isNotNull(), truthy(side)).otherwise(step_side),
        "cost_estimate": F.when(used, J.as_double(F.element_at(fields, F.lit("cost_estimate"))))
                          .cast("double"),
        "from_model": used,
    }
    rest = [c for c in answers.columns
            if c not in (text_col, step_action_col, step_side_effect_col, *intent)]
    return parsed.select(*rest, *[col.alias(name) for name, col in intent.items()])

"""Grounded incident summaries: prompts, model responses, parsing and citation checks.

The model is a caller-supplied function from a batch of prompt texts to
response texts; it runs inside ``mapInPandas`` tasks, once per partition
batch, and its output is checkpointed before reuse so a re-run task cannot
change a response that later steps already used.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchpost.functions import jsonvals as J
from watchpost.session import materialize

Responder = Callable[[list[str], list[str]], list[str]]

CITATION_PATTERN = r"KB-\d{5}"
NEEDS_REVIEW_PREFIX = "[needs_review: no valid citation] "

SYSTEM_TEXT = (
    "You are a physical-security analyst assistant. Summarise the incident in two or "
    "three sentences and recommend one next action. Ground every statement in the "
    "policy documents provided and cite them by id. Answer with one JSON object with "
    "keys summary, recommended_action and citations (a list of document ids). Cite "
    "only these document ids: {allowed}.")
RETRY_NOTE = ("\nYour previous answer cited no permitted document. Cite at least one of: "
              "{allowed}.")


def _docs_of(retrieved: DataFrame) -> DataFrame:
    """Per incident, its ranked documents as a sorted array and the allowed ids."""
    docs = retrieved.groupBy("incident_id").agg(F.sort_array(F.collect_list(F.struct(
        "rank", "doc_id", "title", "category", "body"))).alias("docs"))
    return docs.withColumn("allowed_ids", F.array_sort(F.transform("docs", lambda d: d["doc_id"])))


def render_prompts(incidents: DataFrame, retrieved: DataFrame) -> DataFrame:
    """System and user prompt text per incident, holding its allowed document
    ids and ranked documents; ``retry_text`` is the user text of the retry."""
    docs = _docs_of(retrieved)
    base = incidents.join(docs, "incident_id", "left").withColumn(
        "allowed_ids", F.coalesce("allowed_ids", F.array().cast("array<string>")))
    allowed = F.array_join("allowed_ids", ", ")
    doc_lines = F.array_join(F.transform(F.coalesce("docs", F.array()), lambda d: F.format_string(
        "Document %s, category %s: %s\n%s\nEnd of %s", d["doc_id"], d["category"], d["title"], d["body"],
        d["doc_id"])), "\n")
    user = F.format_string(
        "Incident %s: %s in zone %s, site %s, from %s to %s. Risk %s (%s). Linked events: %s. "
        "Linked badge logs: %s.\n\nPolicy documents:\n%s",
        "incident_id", "incident_type", "zone_id", "site_id",
        F.date_format("incident_start", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.date_format("incident_end", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.col("risk_score").cast("string"), "risk_band",
        F.coalesce(F.nullif(F.array_join("linked_event_ids", ", "), F.lit("")), F.lit("none")),
        F.coalesce(F.nullif(F.array_join("linked_log_ids", ", "), F.lit("")), F.lit("none")),
        doc_lines)
    system = F.replace(F.lit(SYSTEM_TEXT), F.lit("{allowed}"), allowed)
    retry = F.concat(user, F.replace(F.lit(RETRY_NOTE), F.lit("{allowed}"), allowed))
    return base.select("incident_id", "allowed_ids", system.alias("system_text"),
                       user.alias("user_text"), retry.alias("retry_text"))


def generate_responses(prompts: DataFrame, responder: Responder, user_col: str = "user_text",
                       attempt: int = 1) -> DataFrame:
    """One response per prompt from ``responder`` (system texts, user texts) ->
    response texts, run per Arrow batch inside tasks; the result is checkpointed."""
    def run(batches):
        for pdf in batches:
            texts = responder(pdf["system_text"].tolist(), pdf[user_col].tolist())
            yield pd.DataFrame({"incident_id": pdf["incident_id"],
                                "attempt": attempt, "response_text": list(texts)})
    out = prompts.select("incident_id", "system_text", user_col).mapInPandas(
        run, "incident_id string, attempt int, response_text string")
    return materialize(out)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Summary, recommended action and citations from each response.

    The text from the first ``{`` to the last ``}`` must parse as a JSON object;
    list-valued summary or action text is joined with spaces, and citations may
    be ids or objects with a ``doc_id``. Otherwise the stripped text is the
    summary, with no action and no citations.
    """
    body = F.regexp_extract("response_text", r"(?s)(\{.*\})", 1)
    v = F.try_parse_json(F.nullif(body, F.lit("")))
    ok = J.is_object(v)

    def text_field(name: str) -> Column:
        f = F.try_variant_get(v, f"$.{name}", "variant")
        as_list = F.array_join(F.transform(f.cast("array<variant>"), lambda x: J.as_text(x)), " ")
        return F.coalesce(F.when(J.is_list(f), as_list).otherwise(J.as_text(f)), F.lit(""))

    cites_v = F.try_variant_get(v, "$.citations", "variant")
    cites = F.filter(F.transform(cites_v.cast("array<variant>"), lambda x: F.coalesce(
        J.as_text(F.try_variant_get(x, "$.doc_id", "variant")),
        F.when(J.is_text(x), J.as_text(x)))), lambda x: x.isNotNull())
    stripped = F.regexp_replace(F.coalesce("response_text", F.lit("")), r"(?U)^\s+|\s+$", "")
    return responses.select(
        "incident_id", "attempt", "response_text", ok.alias("parsed"),
        F.when(ok, text_field("summary")).otherwise(stripped).alias("summary"),
        F.when(ok, text_field("recommended_action")).otherwise(F.lit("")).alias("recommended_action"),
        F.when(ok & J.is_list(cites_v), cites).otherwise(F.array().cast("array<string>"))
         .alias("citations"))


def extract_citations(parsed: DataFrame) -> DataFrame:
    """Distinct document ids cited in summary, action and citations, in order of
    first appearance."""
    found = F.array_distinct(F.concat(
        F.regexp_extract_all("summary", F.lit(CITATION_PATTERN), 0),
        F.regexp_extract_all("recommended_action", F.lit(CITATION_PATTERN), 0),
        F.col("citations")))
    return parsed.withColumn("cited_ids", found)


def _checked(extracted: DataFrame, prompts: DataFrame) -> DataFrame:
    return (extracted.join(prompts.select("incident_id", "allowed_ids"), "incident_id")
                     .withColumn("valid_ids", F.filter("cited_ids", lambda c: F.array_contains(
                         F.col("allowed_ids"), c))))


def citation_guard(prompts: DataFrame, responder: Responder) -> DataFrame:
    """Keep only retrieved ids as citations; retry once those with none; mark
    ``needs_review`` (no citations, flagged summary) when the retry fails too.

    The prompts feed both attempts and both checks, so they are checkpointed
    once rather than rebuilt (with their retrieval) for each use."""
    prompts = materialize(prompts)
    first = _checked(extract_citations(parse_responses(generate_responses(prompts, responder))),
                     prompts)
    passed = first.filter(F.size("valid_ids") > 0)
    failed = first.filter(F.size("valid_ids") == 0).select("incident_id")
    retry_prompts = prompts.join(failed, "incident_id", "left_semi")
    second = _checked(extract_citations(parse_responses(generate_responses(
        retry_prompts, responder, "retry_text", attempt=2))), prompts)
    final = passed.unionByName(second)
    ok = F.size("valid_ids") > 0
    flagged = F.concat(F.lit(NEEDS_REVIEW_PREFIX), F.col("summary"))
    return final.select(
        "incident_id", "attempt",
        F.when(ok, F.col("summary")).otherwise(flagged).alias("summary_text"),
        F.col("recommended_action"),
        F.when(ok, F.col("valid_ids")).otherwise(F.array().cast("array<string>"))
         .alias("citation_doc_ids"),
        F.when(ok, "ok").otherwise("needs_review").alias("status"))


def template_summaries(incidents: DataFrame, retrieved: DataFrame) -> DataFrame:
    """Model-free summaries citing each incident's top document; status ``stub``,
    or ``needs_review`` when no document was retrieved."""
    top = retrieved.filter(F.col("rank") == 1).select("incident_id", F.col("doc_id").alias("_d"),
                                                      F.col("title").alias("_t"))
    j = incidents.join(top, "incident_id", "left")
    has = F.col("_d").isNotNull()
    summary = F.format_string("%s in zone %s, risk %s (%s).",
                              F.initcap(F.replace("incident_type", F.lit("_"), F.lit(" "))),
                              "zone_id", F.col("risk_score").cast("string"), "risk_band")
    return j.select(
        "incident_id",
        F.when(has, F.concat(summary, F.lit(" See "), F.col("_d"), F.lit(".")))
         .otherwise(F.concat(F.lit(NEEDS_REVIEW_PREFIX), summary)).alias("summary_text"),
        F.when(has, F.concat(F.lit("Follow "), F.col("_d"), F.lit(" ("), F.col("_t"), F.lit(")."))
               ).otherwise(F.lit("")).alias("recommended_action"),
        F.when(has, F.array("_d")).otherwise(F.array().cast("array<string>"))
         .alias("citation_doc_ids"),
        F.when(has, "stub").otherwise("needs_review").alias("status"))


def merge_summaries(incidents: DataFrame, summaries: DataFrame) -> DataFrame:
    """Update the three summary columns of matching incidents; every other row
    and column is kept and nothing is inserted."""
    s = summaries.select("incident_id", F.col("summary_text").alias("_s"),
                         F.col("recommended_action").alias("_a"),
                         F.col("citation_doc_ids").alias("_c"), F.lit(True).alias("_m"))
    j = incidents.join(s, "incident_id", "left")
    m = F.coalesce("_m", F.lit(False))
    cols = []
    for c in incidents.columns:
        if c == "summary_text":
            cols.append(F.when(m, F.col("_s")).otherwise(F.col(c)).alias(c))
        elif c == "recommended_action":
            cols.append(F.when(m, F.col("_a")).otherwise(F.col(c)).alias(c))
        elif c == "citation_doc_ids":
            cols.append(F.when(m, F.col("_c")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def status_counts(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


"""Summary jobs: prompts, responses, checked citations and the write-back.

``responder`` calls the language model: system and user texts to answers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from watchpost.operators import summaries as SU
from watchpost.plans.incidents import incidents_from
from watchpost.plans.retrieval import retrieval_from
from watchpost.sources.tables import write_table


def _inputs(spark, data_dir):
    return incidents_from(spark, data_dir), retrieval_from(spark, data_dir)


def incident_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    incidents, retrieved = _inputs(spark, data_dir)
    return SU.render_prompts(incidents, retrieved)


def model_responses(spark: SparkSession, data_dir: str, responder: SU.Responder) -> DataFrame:
    return SU.generate_responses(incident_prompts(spark, data_dir), responder)


def parsed_responses(spark: SparkSession, data_dir: str, responder: SU.Responder) -> DataFrame:
    return SU.parse_responses(model_responses(spark, data_dir, responder))


def cited_documents(spark: SparkSession, data_dir: str, responder: SU.Responder) -> DataFrame:
    return SU.extract_citations(parsed_responses(spark, data_dir, responder)).select(
        "incident_id", "summary", "recommended_action", "citations", "cited_ids")


def guarded_summaries(spark: SparkSession, data_dir: str, responder: SU.Responder) -> DataFrame:
    return SU.citation_guard(incident_prompts(spark, data_dir), responder)


def stub_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    incidents, retrieved = _inputs(spark, data_dir)
    return SU.template_summaries(incidents, retrieved)


def incidents_with_stub_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    incidents, retrieved = _inputs(spark, data_dir)
    return SU.merge_summaries(incidents, SU.template_summaries(incidents, retrieved))


def summarized_incidents(spark: SparkSession, data_dir: str, responder: SU.Responder) -> DataFrame:
    """Incidents with model summaries whose citations passed the guard."""
    incidents, retrieved = _inputs(spark, data_dir)
    guarded = SU.citation_guard(SU.render_prompts(incidents, retrieved), responder)
    return SU.merge_summaries(incidents, guarded)


def run_summaries(spark: SparkSession, data_dir: str, out_dir: str, responder: SU.Responder) -> DataFrame:
    """Write the summarized incidents to a new path and return counts per status."""
    incidents, retrieved = _inputs(spark, data_dir)
    guarded = SU.citation_guard(SU.render_prompts(incidents, retrieved), responder)
    write_table(SU.merge_summaries(incidents, guarded), os.path.join(out_dir, "incidents"))
    return SU.status_counts(guarded)

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from watchpost.operators.normalize import SENTINEL_OUTCOME, SENTINEL_USER
from watchpost.plans import incidents as P
from watchpost.plans import incidents_sql as Q
from watchpost.sources.tables import read_csv_table

CASES = [
    (P.canonical_events_table, Q.CANONICAL_EVENTS_SQL),
    (P.canonical_logs_table, Q.CANONICAL_LOGS_SQL),
    (P.intrusion_candidates, Q.INTRUSION_CANDIDATES_SQL),
    (P.repeated_denial_candidates, Q.REPEATED_DENIAL_CANDIDATES_SQL),
    (P.repeated_denials_per_day, Q.REPEATED_DENIALS_PER_DAY_SQL),
    (P.cross_anomaly_candidates, Q.CROSS_ANOMALY_CANDIDATES_SQL),
    (P.tailgate_candidates, Q.TAILGATE_CANDIDATES_SQL),
    (P.deduplicated_candidates, Q.DEDUPLICATED_CANDIDATES_SQL),
    (P.scored_candidates, Q.SCORED_CANDIDATES_SQL),
    (P.incidents_table, Q.INCIDENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_feed_job_writes_tables_and_counts_dropped_rows(spark, sf001, tmp_path):
    paths = P.run_feeds_to_incidents(spark, sf001, str(tmp_path))
    feed = pd.read_parquet(f"{sf001}/badge_swipes.parquet")
    sentinel = (feed["outcome"] == SENTINEL_OUTCOME) | (feed["user_id"] == SENTINEL_USER)
    counts = spark.read.parquet(paths["badge_feed_counts"]).collect()
    assert [r.asDict() for r in counts] == [{"rows_read": len(feed), "sentinels_dropped": int(sentinel.sum())}]
    assert spark.read.parquet(paths["canonical_logs"]).count() == feed[~sentinel]["log_id"].nunique()
    incidents = spark.read.parquet(paths["incidents"])
    mirror = read_csv_table(spark, paths["incidents_csv"])
    assert mirror.columns == incidents.columns
    as_text = incidents.select("incident_id", F.array_join("linked_log_ids", ",").alias("logs"))
    text = mirror.select("incident_id", F.coalesce("linked_log_ids", F.lit("")).alias("logs"))
    assert sorted(map(tuple, as_text.collect())) == sorted(map(tuple, text.collect())) != []

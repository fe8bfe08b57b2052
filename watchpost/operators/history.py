"""Analyst session history: redaction, appends, recent entries and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchpost.functions.redact import redact
from watchpost.operators.temporal import broadcast_if_small

HISTORY_KEY = ["user_id", "turn_id", "seq"]
HISTORY_COLUMNS = ["user_id", "turn_id", "seq", "ts", "kind", "content"]


def distinct_history(history: DataFrame) -> DataFrame:
    """One row per (user, turn, seq); repeated rows are identical copies."""
    return history.dropDuplicates(HISTORY_KEY)


def redact_history(history: DataFrame) -> DataFrame:
    """History with e-mail addresses, phone numbers and SSNs redacted."""
    return distinct_history(history).select("user_id", "turn_id", "seq", "kind",
                                            redact("content").alias("content"))


def number_new_entries(store: DataFrame, entries: DataFrame) -> DataFrame:
    """Seq numbers for new entries: after the highest stored seq of their
    (user, turn), or from 0, in order of ts, kind, content.

    ``store`` needs ``user_id, turn_id, seq`` only, so a table of each turn's last
    number serves as well as the entries themselves.
    """
    tails = store.groupBy("user_id", "turn_id").agg(F.max("seq").alias("_max"))
    w = Window.partitionBy("user_id", "turn_id").orderBy("ts", "kind", "content")
    numbered = (entries.join(tails, ["user_id", "turn_id"], "left")
                       .withColumn("seq", (F.coalesce("_max", F.lit(-1))
                                           + F.row_number().over(w)).cast("int")))
    return numbered.select(*HISTORY_COLUMNS)


def recent_entries(history: DataFrame, n: int = 5) -> DataFrame:
    """The newest ``n`` entries per user (ts, seq, turn_id descending), numbered
    oldest first. The ``row_number() <= n`` filter lets Spark keep only the top
    ``n`` per user in each task before the shuffle, so a busy user stays cheap."""
    newest = Window.partitionBy("user_id").orderBy(F.desc("ts"), F.desc("seq"), F.desc("turn_id"))
    top = (distinct_history(history).withColumn("_rn", F.row_number().over(newest))
                                    .filter(F.col("_rn") <= n))
    count = Window.partitionBy("user_id")
    return top.select("user_id", (F.count(F.lit(1)).over(count) - F.col("_rn") + 1)
                      .cast("int").alias("pos"), "turn_id", "seq", "ts", "kind", "content")


def render_recent(recent: DataFrame) -> DataFrame:
    """Per user, the recent entries as ``- kind: content`` lines, or ``(none)``."""
    lines = recent.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", F.concat(
            F.lit("- "), "kind", F.lit(": "), "content").alias("line")))).alias("_l"))
    text = F.array_join(F.transform("_l", lambda x: x["line"]), "\n")
    return lines.select("user_id", F.coalesce(F.nullif(text, F.lit("")), F.lit("(none)"))
                        .alias("recent_text"))


def turn_entries(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Entries of the requested (user, turn) keys in seq order (a semi join)."""
    k = broadcast_if_small(keys.select("user_id", "turn_id").distinct())
    return (distinct_history(history).join(k, ["user_id", "turn_id"], "left_semi")
                                     .select(*HISTORY_COLUMNS)
                                     .orderBy("user_id", "turn_id", "seq"))


def retention_split(df: DataFrame, ts: F.Column, as_of: dt.datetime, days: int) -> DataFrame:
    """Adds ``_expired``: the row's time is strictly before ``as_of - days``.
    Rows without a time are kept."""
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(days))
    return df.withColumn("_expired", F.coalesce(ts < cutoff, F.lit(False)))


def retention_counts(table_name: str, marked: DataFrame) -> DataFrame:
    return marked.agg(F.lit(table_name).alias("table_name"),
                      F.count_if("_expired").alias("n_removed"),
                      F.count_if(~F.col("_expired")).alias("n_kept"))

"""Badge grants checked against what each holder is authorized for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchpost.functions.columns import clean_zone


def check_grants(logs: DataFrame, holders: DataFrame) -> DataFrame:
    """Granted logs with ``known_holder``, ``wrong_zone`` and ``before_valid``.

    Zones are compared cleaned; an empty list authorizes nothing. Logs of unknown
    holders have neither fault.
    """
    held = holders.select("user_id", F.transform("authorized_zones", clean_zone).alias("zones"),
                          "valid_from", F.lit(True).alias("known_holder"))
    joined = logs.filter(F.col("access_result") == "granted").join(held, "user_id", "left")
    known = F.coalesce("known_holder", F.lit(False))
    allowed = F.coalesce(F.array_contains("zones", F.col("zone_id")), F.lit(False))
    early = F.coalesce(F.col("log_timestamp") < F.col("valid_from"), F.lit(False))
    return joined.select(*logs.columns, known.alias("known_holder"),
                         (known & ~allowed).alias("wrong_zone"), early.alias("before_valid"))


def grant_faults_per_day(checked: DataFrame) -> DataFrame:
    """Per site and day, the grants of `check_grants` and how many have each fault."""
    return (checked.groupBy("site_id", F.to_date("log_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_granted"), F.count_if(~F.col("known_holder")).alias("n_unknown_holder"),
                 F.count_if("wrong_zone").alias("n_wrong_zone"), F.count_if("before_valid").alias("n_before_valid"),
                 F.count_if(F.col("wrong_zone") | F.col("before_valid")).alias("n_violations")))

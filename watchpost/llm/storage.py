"""Tables that a job writes once and reads several times."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from watchpost.session import checkpoint_dir

# Stands for a missing id where ids must be numbers; it comes after all others.
NO_ID = 2**63 - 1


def scratch_path(spark: SparkSession) -> str:
    """A new path in the shared checkpoint folder, removed when the application ends."""
    path = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This cuts the lineage like a checkpoint; the copy is compressed, and later
    reads take only the columns they need. A lost executor costs nothing, as the
    files are on shared storage.
    """
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

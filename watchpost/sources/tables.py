"""Parquet and CSV tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from watchpost.schemas import RAW_TABLES


class MissingColumnsError(ValueError):
    """A required input column is absent."""


def require_columns(df: DataFrame, required, what: str = "input") -> None:
    """Raise naming every required column absent from ``df``."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Columns of the declared schema must be present; they are cast to the
    declared types and other columns are dropped, so the scan reads only them.
    """
    schema = schema if schema is not None else RAW_TABLES.get(name)
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    if schema is None:
        return df
    require_columns(df, schema.fieldNames(), what=f"table {name}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, partition_by=None) -> str:
    """Overwrite a Parquet table at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv_mirror(df: DataFrame, path: str, list_sep: str = ",") -> str:
    """Write a UTF-8 CSV mirror with a header; arrays are joined by ``list_sep``."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(f.name), list_sep).alias(f.name))
        else:
            cols.append(F.col(f.name))
    (df.select(cols).write.mode("overwrite")
       .option("header", True).option("encoding", "UTF-8").option("escape", '"')
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
    return path


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Read a CSV export with a header; every column is text unless a schema is given.

    ``null_tokens`` lists extra cell values read as missing (such as ``NA``).
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    df = reader.csv(path)
    if null_tokens:
        df = df.select([F.when(F.col(c).isin(list(null_tokens)), F.lit(None))
                        .otherwise(F.col(c)).alias(c) for c in df.columns])
    return df


# Separator of list cells (such as a holder's authorized zones) in dimension CSVs.
DIMENSION_LIST_SEP = ";"


def read_dimension_csv(spark: SparkSession, path: str, name: str,
                       list_sep: str = DIMENSION_LIST_SEP) -> DataFrame:
    """Read a site dimension (zones, devices, badge holders) exported as CSV.

    Every cell is read as text and cast to the table's declared type: flags
    such as ``restricted`` become booleans, list columns are split on
    ``list_sep`` (an empty cell is an empty list) and times are parsed.
    """
    schema = RAW_TABLES[name]
    df = read_csv_table(spark, path)
    require_columns(df, schema.fieldNames(), what=f"dimension {name}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.ArrayType):
            items = F.split(c, list_sep, -1)
            value = F.when(F.coalesce(c, F.lit("")) == "", F.array()).otherwise(F.transform(items, lambda x: F.trim(x)))
            cols.append(value.cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            cols.append(F.lower(F.trim(c)).cast("boolean").alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(cols)


def append_json_lines(lines: DataFrame, path: str,
                      columns: tuple[str, ...] = ("chain_id", "line")) -> str:
    """Append rows to a JSON-lines folder, one object per row.

    For the audit log each object holds the chain id beside the raw record
    text, so a record that was cut short still belongs to its chain.
    """
    lines.select(*columns).write.mode("append").json(path)
    return path


def read_json_lines(spark: SparkSession, path: str,
                    schema: str = "chain_id string, line string") -> DataFrame:
    """Read a JSON-lines folder with a fixed schema; only blank lines are skipped.

    Record text is returned exactly as written. A line that is no JSON object,
    such as one cut short in the file, keeps its raw text in the last column.
    """
    raw = spark.read.text(path).where(F.trim("value") != "")
    read = raw.select("value", F.from_json("value", schema).alias("r"))
    columns = read.select("r.*").columns
    broken = F.coalesce(*[F.col(f"r.{c}") for c in columns]).isNull()
    last = F.when(broken, F.col("value")).otherwise(F.col(f"r.{columns[-1]}"))
    return read.select(*[f"r.{c}" for c in columns[:-1]], last.alias(columns[-1]))

"""Typed access to JSON values held as variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    return F.coalesce(vtype(v).rlike(_NUMERIC), F.lit(False))


def is_text(v: Column) -> Column:
    return F.coalesce(vtype(v) == "STRING", F.lit(False))


def is_list(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("ARRAY"), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def is_missing(v: Column) -> Column:
    """Absent (SQL null) or JSON null."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def as_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def json_equal(a: Column, b: Column) -> Column:
    """Equality of two JSON values: numbers by value, others by canonical text;
    a missing value equals only JSON null."""
    both_num = is_number(a) & is_number(b)
    return (F.when(is_missing(a) | is_missing(b), is_missing(a) & is_missing(b))
             .when(both_num, as_double(a) == as_double(b))
             .otherwise(F.to_json(a) == F.to_json(b)))


def _scalar_text(v: Column, quote_text: bool) -> Column:
    t = vtype(v)
    text = as_text(v)
    return (F.when(is_missing(v), F.lit("None"))
             .when(t == "BOOLEAN", F.when(F.variant_get(v, "$", "boolean"), "True")
                   .otherwise("False"))
             .when(t == "STRING", F.concat(F.lit("'"), text, F.lit("'")) if quote_text else text)
             .otherwise(F.to_json(v)))


def plain_text(v: Column) -> Column:
    """A JSON value printed plainly: text as is, numbers as written, lists as
    ``['a', 'b']``."""
    items = F.transform(v.cast("array<variant>"), lambda x: _scalar_text(x, True))
    return F.when(is_list(v), F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))) \
        .otherwise(_scalar_text(v, False))


def json_object(text: Column) -> Column:
    """Parse text into ``map<string, variant>``; anything but one JSON object
    (invalid text, lists, single-quoted pseudo-JSON) gives an empty map."""
    v = F.try_parse_json(text)
    empty = F.create_map().cast("map<string, variant>")
    return F.when(is_object(v), F.from_json(text, "map<string, variant>")).otherwise(empty)

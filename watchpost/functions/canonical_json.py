"""Canonical JSON text of audit records, as hashed by the audit chain.

The chain hashes each record as JSON with sorted keys, no spaces and
non-ASCII escaped as \\uXXXX. Spark's own JSON writer differs in key order,
escaping and number formatting, so these two Arrow-batched helpers use the
standard library serializer; they work one record at a time.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _canonical(obj) -> str:
    return json.dumps(obj, sort_keys=True, separators=(",", ":"), ensure_ascii=True)


def _body_without_hash(line):
    if line is None:
        return None
    try:
        rec = json.loads(line)
    except ValueError:
        return None
    if not isinstance(rec, dict):
        return None
    rec.pop("this_hash", None)
    return _canonical(rec)


@F.pandas_udf(T.StringType())
def canonical_body(lines: pd.Series) -> pd.Series:
    """The record of a JSON line without ``this_hash``, canonically serialized;
    null when the line is not one JSON object."""
    return lines.map(_body_without_hash)


def _template(base, args):
    rec = json.loads(base)
    rec = {k: v for k, v in rec.items() if v is not None}
    if args is not None:
        try:
            parsed = json.loads(args)
        except ValueError:
            parsed = {}
        rec["args"] = parsed if isinstance(parsed, dict) else {}
    before = {k: v for k, v in rec.items() if k < "prev_hash"}
    between = {k: v for k, v in rec.items() if "prev_hash" < k < "seq"}
    after = {k: v for k, v in rec.items() if k > "seq"}
    fields = [_canonical(part)[1:-1] for part in (before, between, after)]
    return ["{" + fields[0] + "," * bool(fields[0]) + '"prev_hash":"',
            '"' + "," * bool(fields[1]) + fields[1] + ',"seq":',
            "," * bool(fields[2]) + fields[2] + "}"]


@F.pandas_udf(T.ArrayType(T.StringType()))
def record_template(base: pd.Series, args: pd.Series) -> pd.Series:
    """Canonical text of a new record in three pieces: up to the value of ``prev_hash``,
    from there to the value of ``seq``, and the rest.

    ``base`` is the record's JSON without args (null fields are left out);
    ``args`` is the action's argument text, parsed into the record.
    """
    return pd.Series([_template(b, a) for b, a in zip(base, args)])

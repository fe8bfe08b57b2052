"""Benchmark decontamination: passages of test questions and answers in documents.

The test items are cut into windows of ten words, and one Aho-Corasick automaton
over all windows scans every document once. Words are compared in lower case and
without punctuation; hits are mapped back to character offsets of the original.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchpost.llm.storage import stored, unused_name

WINDOW_WORDS = 10
# Windows per automaton, about 1 GB in a task at most; larger benchmarks take several scans.
MAX_WINDOWS = 1_000_000

RESULT = ("n_words long, n_hit long, items array<string>, "
          "spans array<struct<start: int, end: int>>")
# Words as bytes of UTF-8 text in lower case: digits, letters and all non-ASCII characters.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows with the items that hold them: ``window, items``.

    An item of fewer words is one window; an item without words has none.
    """
    lower = F.translate(F.coalesce(F.col(text_col), F.lit("")),
                        string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lower, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), 1)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    return (benchmark.select(F.col(id_col).cast("string").alias("item"), words.alias("words"))
            .where(F.size("words") > 0)
            .select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.array_join(F.slice("words", F.col("start") + 1, size), " ")
                    .alias("window"))
            .groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items")))


def build_automaton(windows: Iterable[tuple[str, list[str]]]) -> ahocorasick.Automaton:
    """Automaton over windows with a space at both ends, so that only whole words match.

    Text is handled as one character per UTF-8 byte.
    """
    automaton = ahocorasick.Automaton()
    for window, items in windows:
        key = f" {window} ".encode().decode("latin-1")
        automaton.add_word(key, (len(key), items))
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """Number of words, hit words, sorted items, and hit spans as character offsets."""
    data = (text or "").encode()
    lower = data.lower()
    words = _WORD.findall(lower)
    if not words:
        return 0, 0, [], []
    joined = b" %s " % b" ".join(words)
    hits = [(end - size + 1, end, items)
            for end, (size, items) in automaton.iter(joined.decode("latin-1"))]
    if not hits:
        return len(words), 0, [], []
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    hit = np.zeros(len(words) + 1, np.int64)
    np.add.at(hit, np.searchsorted(spaces, [h[0] for h in hits]), 1)
    np.add.at(hit, np.searchsorted(spaces, [h[1] for h in hits]), -1)
    inside = np.cumsum(hit)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    places = [m.span() for m in _WORD.finditer(lower)]
    spans, at, chars = [], 0, 0
    for first, last in edges.reshape(-1, 2):
        ends = []
        for to in (places[first][0], places[last - 1][1]):
            chars += len(data[at:to].decode())
            at = to
            ends.append(chars)
        spans.append(tuple(ends))
    return len(words), int(inside.sum()), sorted({i for h in hits for i in h[2]}), spans


def _scanner(windows: list[tuple[str, list[str]]]):
    @F.pandas_udf(RESULT)
    def scan(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(windows) if windows else None
        for texts in parts:
            found = [scan_text(t, automaton) if automaton else
                     (len(_WORD.findall((t or "").encode().lower())), 0, [], []) for t in texts]
            yield pd.DataFrame(found, columns=["n_words", "n_hit", "items", "spans"])

    return scan


def _merged(old: Column, new: Column, text: Column) -> Column:
    """Results of two scans of one text; spans that touch or overlap become one."""
    spans = F.array_sort(F.concat(old["spans"], new["spans"]))
    joined = F.aggregate(
        spans, F.lit(None).cast("array<struct<start: int, end: int>>"),
        lambda done, s: F.when(done.isNull(), F.array(s)).when(
            s["start"] <= F.element_at(done, -1)["end"],
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    spans = F.coalesce(joined, F.array().cast("array<struct<start: int, end: int>>"))
    return F.struct(old["n_words"].alias("n_words"), _hit_words(text, spans).alias("n_hit"),
                    F.array_sort(F.array_union(old["items"], new["items"])).alias("items"),
                    spans.alias("spans"))


def _hit_words(text: Column, spans: Column) -> Column:
    word = F.lit(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)")
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + F.size(F.regexp_extract_all(
        F.substring(text, s["start"] + 1, s["end"] - s["start"]), word, 1)))


def find_contamination(docs: DataFrame, benchmark: DataFrame, out_col: str,
                       text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text", size: int = WINDOW_WORDS,
                       max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Add ``out_col``: a struct of ``n_words, n_hit, items, spans`` per document.

    ``n_hit`` counts the words inside any occurrence of a window, ``items`` names
    the test items found, ``spans`` their places in the text. Null texts have no
    words. Windows beyond ``max_windows`` are scanned for in further passes over
    the documents, so an automaton always fits a task.
    """
    windows = stored(benchmark_windows(benchmark, item_id_col, item_text_col, size))
    blocks = max(1, -(-windows.count() // max_windows))
    block = F.pmod(F.xxhash64("window"), F.lit(blocks))
    for n in range(blocks):
        rows = [(r.window, list(r["items"])) for r in windows.where(block == n).collect()]
        found = _scanner(rows)(F.col(text_col))
        if n == 0:
            docs = docs.withColumn(out_col, found)
        else:
            new = unused_name(docs, "found")
            docs = stored(docs).withColumn(new, found)
            text = F.coalesce(F.col(text_col), F.lit(""))
            docs = docs.withColumn(out_col, _merged(F.col(out_col), F.col(new), text)).drop(new)
    return docs


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      **options) -> DataFrame:
    """The documents in which no window of a test item occurs, with all their columns."""
    out = unused_name(docs, "contamination")
    marked = find_contamination(docs, benchmark, out, text_col, **options)
    return marked.where(F.col(out)["n_hit"] == 0).drop(out)

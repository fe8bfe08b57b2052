"""Exact, near and line duplicates on small made-up rows, nulls and repeated rows included."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from watchpost.llm import components, exact_dedup, line_dedup, simhash
from watchpost.llm.components import connected_components

SCHEMA = "doc_id long, text string, digest string, row string"
ROWS = [(3, "a  b", "x", "y"), (1, "a\tb", None, "y"), (2, "a b c", "x", None), (4, None, "x", "y"), (5, "", "x", "y"),
        (5, "", "x", "y"), (None, "a b", "x", "y"), (None, "only here", "x", "y")]


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda content: F.lit("same")])
def test_exact_groups_compare_whole_texts(spark, digest):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept)
           for r in exact_dedup.exact_groups(docs, digest=digest).collect()}
    assert got == {(3, 1, 3, False), (1, 1, 3, True), (2, 2, 1, True), (4, 4, 3, True), (5, 4, 3, False),
                   (None, 1, 3, False), (None, None, 1, True)}
    kept = exact_dedup.drop_exact_copies(docs, digest=digest)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == ["", "a\tb", "a b c", "only here"]


def test_close_fingerprints_are_linked_for_any_number_of_blocks(spark, monkeypatch):
    rng = np.random.default_rng(1)
    values = [int(x) for x in rng.integers(-2**62, 2**62, 40)]
    values += [v ^ (1 << int(a)) ^ (1 << int(b)) for v in values[:20] for a, b in rng.integers(0, 63, (3, 2))]
    values = sorted(set(values))
    frame = spark.createDataFrame([(v,) for v in values], "fp long")
    group = {v: v for v in values}
    for _ in range(4):
        for a, b in itertools.combinations(values, 2):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    for count, size in ((1, 4096), (10**9, 4)):  # few long blocks; many short ones in split groups
        masks = simhash.block_masks(4, count)
        monkeypatch.setattr(simhash, "block_masks", lambda *_, masks=masks: masks)
        found = connected_components(simhash.link_fingerprints(frame, 4, size))
        got = {v: v for v in values} | {r.node: r.component for r in found.collect()}
        monkeypatch.undo()
        assert got == group


def test_fingerprint_tables_are_not_collected_on_the_driver(spark):
    prints = spark.createDataFrame([(1,), (3,), (1 << 40,)], "fp long")
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "e f g h")], "doc_id long, text string")
    links = prints.select("fp", F.lit(1).alias("v")).toDF("u", "v")
    for found in (simhash.link_fingerprints(prints), components._to_lowest(links, True), simhash.near_duplicates(docs),
                  simhash.drop_near_duplicates(docs)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_one_document_of_each_near_duplicate_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(2, text), (1, text + " more"), (3, "quite another text of a few words"), (4, None), (5, " "), (None, "x y")]
    docs = spark.createDataFrame([(*r, "k") for r in [*rows, rows[2]]], "doc_id long, text string, fp string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4]
    assert {r.fingerprint for r in simhash.near_duplicates(docs).where("doc_id in (4, 5)").collect()} == {"0" * 16}


def test_later_copies_of_long_runs_are_deleted(spark):
    run = [" ".join(f"w{i}-{j}" for j in range(20)) for i in range(3)]
    rows = [(1, "\n".join(["head", *run, "tail"])), (2, "\n".join([*run, "other"])), (3, run[0] + "\nown"),
            (4, None), (5, "\n".join(run)), (6, "head"), (6, "head")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_deleted) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("other", 3), 3: (rows[2][1], 0), 4: (None, 0), 5: ("", 3), 6: ("head", 0)}


def test_later_copies_are_deleted_to_their_last_line(spark):
    run = [" ".join(f"w{i}-{j}" for j in range(n)) for i, n in enumerate((60, 10, 10))]
    for lines in (run, run[::-1], [run[1], run[0], "", run[2], ""]):
        docs = spark.createDataFrame([(1, "\n".join(["head", *lines, "tail"])), (2, "\n".join(["own", *lines, "other"]))],
                                     "doc_id long, text string")
        got = {r.doc_id: (r.text, r.n_deleted) for r in line_dedup.drop_repeated_lines(docs).collect()}
        assert got == {1: (docs.first().text, 0), 2: ("own\nother", len(lines))}


def test_words_are_counted_between_any_white_space(spark):
    table = ["\t".join(f"cell{i}-{j}" for j in range(15)) for i in range(10)]
    spaced = [" " * 60 + "few words", "more" + " " * 60 + "words"]
    rows = [(1, "\n".join([*table, "one"])), (2, "\n".join([*table, "two"])), (3, "\n".join([*spaced, "three"])),
            (4, "\n".join([*spaced, "four"])), (5, "\u3000".join(map(str, range(50)))), (6, "\u3000".join(map(str, range(50))))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.n_deleted for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: 0, 2: 10, 3: 0, 4: 0, 5: 0, 6: 1}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for operator in (exact_dedup.exact_groups, exact_dedup.drop_exact_copies, simhash.near_duplicates,
                     simhash.drop_near_duplicates, line_dedup.drop_repeated_lines):
        assert operator(docs).count() == 0

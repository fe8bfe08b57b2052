"""Similar sets, phrases and ranked search against plain versions on small made-up rows."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest

from watchpost.llm import collocations, lexical_search, set_similarity
from watchpost.llm.grams import WordNumbers, window_hashes

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def some_texts(seed, n=60, words=12, length=60):
    rng = np.random.default_rng(seed)
    pool = [f"w{i}" for i in range(words)] + ["É", "Ab", "x-y"]
    texts = [" ".join(rng.choice(pool, rng.integers(1, length))) for _ in range(n)]
    return texts + [None, "", " \n", "one", "One", texts[0], texts[0].upper()]


def test_window_hashes_name_windows():
    words = WordNumbers()
    numbers = words.numbers([b"a", b"b", b"a", b"b", b"c"])
    for size in (1, 2, 3):
        hashes = window_hashes(words.hashes(numbers), size)
        windows = [tuple(numbers[i:i + size]) for i in range(6 - size)]
        assert len(hashes) == len(windows)
        assert [h == g for h, g in itertools.product(hashes, repeat=2)] == \
            [w == v for w, v in itertools.product(windows, repeat=2)]
    assert len(window_hashes(words.hashes(numbers), 6)) == 0


def test_bitmaps_differ_no_more_than_their_sets():
    rng = np.random.default_rng(4)
    pool = np.unique(rng.integers(0, 2**64, 5000, np.uint64))
    for n, m in ((10, 12), (300, 250), (250, 4000), (4000, 4600)):
        x, y = np.sort(rng.choice(pool, n, False)), np.sort(rng.choice(pool, m, False))
        found = set_similarity.differing_bits(set_similarity._bitmap(x), set_similarity._bitmap(y))
        assert 0 < found <= len(np.setxor1d(x, y)) and not set_similarity.differing_bits(*[set_similarity._bitmap(x)] * 2)


def test_wide_bitmaps_tell_long_unlike_sets_apart(spark):
    rng = np.random.default_rng(5)
    pool = np.unique(rng.integers(0, 2**64, 7000, np.uint64))
    pairs = [(pool[:4000], pool[2000:6000]), (pool[:4000], pool[100:4100])]  # a third and 95 percent of their union shared
    rows = [[(len(s), set_similarity._folded(set_similarity._bitmap(s)).tolist(), set_similarity._wide(s).tolist())
             for s in pair] for pair in pairs]
    side = "struct<n: long, folded: array<long>, wide: array<long>>"
    sets = spark.createDataFrame(rows, f"x {side}, y {side}")
    x, y = sets["x"], sets["y"]
    close = sets.select(set_similarity._close(x, y, 85),
                        set_similarity._close(x, y, 85, "wide", set_similarity.WIDE_BYTES)).collect()
    assert [tuple(r) for r in close] == [(True, False), (True, True)]
    assert set_similarity._wide(pool[:256]) is None and set_similarity._wide(pool[:257]) is not None


def test_only_similar_sets_share_keys():
    rng = np.random.default_rng(6)
    pool = np.unique(rng.integers(0, 2**64, 3000, np.uint64))  # a set holds a tenth of them
    sets = [np.sort(rng.choice(pool, 300, False)) for _ in range(60)]
    keys = [set(set_similarity.signatures(s, 85).tolist()) for s in sets]
    assert sum(not a.isdisjoint(b) for a, b in itertools.combinations(keys, 2)) < 20
    for n in (6, 7, 13, 40, 255, 256, 300):
        for _ in range(50):
            union = rng.permutation(pool)[:100 * n // 85]
            left_out = rng.integers(0, len(union) - n + 1)  # by the first set; the second lacks the others
            x, y = np.sort(union[left_out:]), np.sort(union[:n + left_out])
            assert 100 * len(np.intersect1d(x, y)) >= 85 * len(union)
            first, second = (set(set_similarity.signatures(s, 85).tolist()) for s in (x, y))
            assert np.array_equal(x, y) or not first.isdisjoint(second)


def plain_groups(docs, size, percent):
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]]
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return {(i, len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("limit", [0, 20, 1000])
@pytest.mark.parametrize("percent", [85, 60])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, limit, percent):
    rng = np.random.default_rng(limit)
    texts = some_texts(1)
    for text in texts[:25]:  # chains of ever more changed copies
        words = text.split()
        for _ in range(4):
            words = list(words)
            words[rng.integers(len(words))] = str(rng.choice(["new", "w1", "other"]))
            texts.append(" ".join(words))
    docs = [*enumerate(texts)]
    monkeypatch.setattr(set_similarity, "pair_limit", lambda *_: limit)
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, digest string")
    got = {tuple(r) for r in set_similarity.similar_groups(frame, size=2, percent=percent).collect()}
    assert got == plain_groups(docs, 2, percent)


def test_groups_of_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, "alone here"), (None, None), (3, "")]
    got = set_similarity.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 1, None), (None, 0, None), (3, 0, 3)]))


def plain_phrases(docs, count, min_count):
    found, totals = {}, Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                for k in range(len(words) - n + 1):
                    found.setdefault(lang or "und", Counter())[tuple(words[k:k + n])] += 1
    rows = set()
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[k:k + len(p)] == p for k in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:count], 1):
            rows.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return rows


@pytest.mark.parametrize("one_fingerprint", [False, True])
def test_phrases_equal_plain_counts(spark, monkeypatch, one_fingerprint):
    texts = [re.sub(r" w3 ", "! ", t or "") or None for t in some_texts(2, 80)] + ["always Together now\tw1, x"] * 12
    docs = [(["en", "fr", None][i % 3], t) for i, t in enumerate(texts)]
    if one_fingerprint:  # all sequences collide, so only their texts tell them apart
        monkeypatch.setattr(collocations._Block, "fingerprints", lambda self, size: np.zeros(
            max(0, len(self.numbers) - size + 1), np.uint64))
    frame = spark.createDataFrame([(*d, "x") for d in docs], "lang string, text string, phrase string")
    for count in (5, 2000):
        got = {tuple(r) for r in collocations.mine_collocations(frame, count, min_count=4).collect()}
        assert got == plain_phrases(docs, count, 4)


def plain_search(docs, queries, count):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(UPPER))
    tallies = [(i, Counter(split(t))) for i, t in docs]
    n_docs, n_words = sum(bool(t) for _, t in tallies), sum(t.total() for _, t in tallies)
    held = Counter(w for _, t in tallies for w in t)
    weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for w, h in held.items()}
    rows = set()
    for query, text in queries:
        scores = []
        for i, t in tallies:
            norm = 75 + 25 * t.total() * n_docs // n_words
            score = sum(weight[w] * (10**9 * t[w] // (1000 * t[w] + 12 * norm)) for w in split(text) if t[w])
            scores += [(-score, i)] * (score > 0)
        rows |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:count], 1)}
    return rows


@pytest.mark.parametrize("first_read", [1, 256])
def test_search_equals_scores_of_all_documents(spark, monkeypatch, first_read):
    monkeypatch.setattr(lexical_search, "FIRST_READ", first_read)
    docs = [(50 - i, t) for i, t in enumerate(some_texts(3, 300, words=40))]
    queries = [(0, "w1 W2 w2, é"), (1, None), (2, "unknown"), (3, "w5 x y ab"), (4, " ".join(f"w{i}" for i in range(40)))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    for count, most in ((5, 10_000), (20, 2)):
        got = [tuple(r) for r in lexical_search.search_documents(frame, asked, count, block_queries=most).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_search(docs, queries, count)


def test_bounds_close_over_several_segments(monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCS", 7)
    monkeypatch.setattr(lexical_search, "FIRST_READ", 1)
    import pandas as pd
    rng = np.random.default_rng(5)
    docs = [(i, " ".join(rng.choice(["a", "b", "c", "d"], rng.integers(1, 9)))) for i in range(60)]
    words = {b"a": 0, b"b": 1, b"c": 2, b"d": 3}
    rows = pd.DataFrame(docs, columns=["id", "text"])
    counted = pd.concat(lexical_search._count_terms(words)(iter([rows[:31], rows[31:]])))
    n_words = int(counted["n"].sum())
    held = Counter(w for c in counted["words"] for w in c)
    query = {w: lexical_search.word_weight(60, held[w]) for w in (0, 2)}
    [best] = lexical_search._searcher([query], 60, n_words, 4)(iter([counted[:31], counted[31:]]))
    assert {(0, r, i, s) for r, (i, s) in enumerate(zip(best["id"], best["score"]), 1)} == plain_search(docs, [(0, "a c")], 4)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert set_similarity.similar_groups(docs).count() == 0
    assert collocations.mine_collocations(docs).count() == 0
    assert lexical_search.search_documents(docs, items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0

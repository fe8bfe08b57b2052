"""Operators against plain Python that looks at all rows and pairs, on random texts of few words."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from watchpost.llm import decontaminate, exact_dedup, line_dedup, simhash

SCHEMA = "doc_id long, text string"


def random_texts(seed, n, most, words="ab Cd ef é", ends=(" ", "  ", "\t", "\n")):
    rng = np.random.default_rng(seed)
    pick = lambda: "".join(w + rng.choice(list(ends)) for w in rng.choice(words.split(), rng.integers(0, most)))
    return [*enumerate(pick() for _ in range(n)), (n, None), (n + 1, "")]


def test_decontamination(spark):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    docs = random_texts(1, 60, 40)
    items = [(i, t) for i, t in random_texts(2, 25, 14) if len(words(t)) not in (1, 2, 3)]
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for at in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[at:at + 10])].add(str(item))
    found = decontaminate.find_contamination(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), "found")
    got, n_hits = {r.doc_id: r.found for r in found.collect()}, 0
    for doc, text in docs:
        w, hit, held = words(text), set(), set()
        for window, of in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    held |= of
        assert (got[doc].n_words, got[doc].n_hit, sorted(got[doc]["items"])) == (len(w), len(hit), sorted(held))
        n_hits += bool(hit)
    assert 0 < n_hits < len(docs)


def test_exact_copies(spark):
    docs = random_texts(3, 80, 4)
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in docs}
    size, keep = Counter(plain.values()), {}
    for i in sorted(plain):
        keep.setdefault(plain[i], i)
    want = {(i, keep[t], size[t], keep[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in plain.items()}
    got = exact_dedup.exact_groups(spark.createDataFrame(docs, SCHEMA)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {tuple(r) for r in got.collect()} == want


def test_fingerprints_and_their_groups(spark):
    docs = random_texts(4, 60, 9)
    prints = {}
    for i, text in docs:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        shingles = [" ".join(words[at:at + 4]) for at in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


@pytest.mark.parametrize("min_words", [3, 7])
def test_repeated_runs_of_lines(spark, min_words):
    rng = np.random.default_rng(min_words)
    lines = ["a", "b b", "c c c", "", "d d d d"]
    docs = [(i, "\n".join(rng.choice(lines, rng.integers(1, 9)).tolist() + [f"own {i}"] * int(rng.integers(0, 2)))) for i in range(25)]
    first, runs = {}, []
    for i, text in docs:
        of = text.split("\n")
        for a in range(len(of)):
            for b in range(a + 1, len(of) + 1):
                if sum(len(x.split()) for x in of[a:b]) >= min_words:
                    runs.append((i, a, b))
                    first.setdefault(tuple(of[a:b]), (i, a))
    texts = dict(docs)
    gone = defaultdict(set)
    for i, a, b in runs:
        if first[tuple(texts[i].split("\n")[a:b])] != (i, a):
            gone[i].update(range(a, b))
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, SCHEMA), min_words=min_words).collect()
    assert any(gone.values())
    assert {r.doc_id: {p for run in r.runs for p in range(run["first"], run["last"] + 1)} for r in got} == {i: gone[i] for i, _ in docs}

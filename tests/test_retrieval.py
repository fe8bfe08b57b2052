import numpy as np
import pytest
from pyspark.sql import functions as F

from watchpost.operators import retrieval as RT


def _mmr_numpy(rel, vecs, k=3, lam=0.5):
    unit = [v / (np.linalg.norm(v) + 1e-12) for v in vecs]
    picked = []
    while len(picked) < min(k, len(rel)):
        best, best_val = None, None
        for i in range(len(rel)):
            if i in picked:
                continue
            pen = max((float(np.dot(vecs[i], vecs[j])) /
                       ((np.linalg.norm(vecs[i]) + 1e-12) * (np.linalg.norm(vecs[j]) + 1e-12))
                       for j in picked), default=0.0)
            val = lam * rel[i] - (1 - lam) * pen
            if best_val is None or val > best_val:
                best, best_val = i, val
        picked.append(best)
    del unit
    return picked


def test_mmr_matches_numpy_loop(spark):
    rng = np.random.default_rng(3)
    rows, vec_rows = [], []
    expected = {}
    for q in range(15):
        n = int(rng.integers(1, 11))
        vecs = [rng.normal(size=8) for _ in range(n)]
        rel = [float(x) for x in rng.uniform(-0.2, 1.2, size=n)]
        expected[q] = [q * 100 + i for i in _mmr_numpy(rel, vecs)]
        for i in range(n):
            rows.append((q, i + 1, q * 100 + i, rel[i], rel[i] - 0.1))
            vec_rows.append((q * 100 + i, [float(x) for x in vecs[i]]))
    boosted = spark.createDataFrame(rows, "query_id long, rank int, doc_id long, "
                                          "relevance double, score double")
    vectors = spark.createDataFrame(vec_rows, "doc_id long, embedding array<double>")
    got = {}
    for r in RT.mmr_rerank(boosted, vectors).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["doc_id"])
    assert got == expected


def test_pools_share_vectors_and_may_differ_in_length(spark):
    pools = [(q, i + 1, d, 1.0 - i / 10, 0.5) for q in range(600) for i, d in enumerate(("a", "b", "c") if q % 2 else ("x", "y"))]
    boosted = spark.createDataFrame(pools, "query_id long, rank int, doc_id string, relevance double, score double")
    vectors = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [1.0, 0.0]), ("c", [0.0, 1.0]), ("x", [1.0]), ("y", [2.0])],
                                    "doc_id string, embedding array<float>")
    assert RT.pool_vectors(boosted.selectExpr("*", "0 AS _g"), vectors).count() == 5
    got = {(r.query_id, r.rank): r.doc_id for r in RT.mmr_rerank(boosted, vectors, 3).collect()}
    assert got == {(q, i + 1): d for q in range(600) for i, d in enumerate("acb" if q % 2 else "xy")}


def test_top_n_ties_go_to_lower_doc_id(spark):
    q = spark.createDataFrame([(1, [1.0, 0.0])], "query_id long, embedding array<float>")
    d = spark.createDataFrame([(i, [1.0, 0.0]) for i in (9, 3, 5)] + [(7, [0.0, 1.0])],
                              "doc_id long, embedding array<float>")
    got = [(r["rank"], r["doc_id"]) for r in RT.cosine_top_n(q, d, 3).orderBy("rank").collect()]
    assert got == [(1, 3), (2, 5), (3, 9)]
    empty = spark.createDataFrame([], "doc_id long, embedding array<float>")
    assert RT.cosine_top_n(q, empty).count() == 0


def test_blocked_search_equals_single_block(spark):
    rng = np.random.default_rng(5)
    q = spark.createDataFrame([(i, [float(x) for x in rng.normal(size=6)]) for i in range(30)],
                              "query_id long, embedding array<float>")
    d = spark.createDataFrame([(i, [float(x) for x in rng.normal(size=6)]) for i in range(200)],
                              "doc_id long, embedding array<float>")
    one = sorted(tuple(r) for r in RT.cosine_top_n(q, d, 10).collect())
    many = sorted(tuple(r) for r in RT.cosine_top_n(q, d, 10, docs_per_block=17,
                                                    queries_per_block=7).collect())
    assert [r[:3] for r in one] == [r[:3] for r in many]


def test_document_lines_validated(spark):
    # Made-up policy lines for the test, including broken ones.
    lines = [(1, '{"doc_id": "KB-1", "title": "T", "category": "c", "body": "b", "x": 1}'),
             (2, "   "), (3, '{"doc_id": "KB-2", "title": "T"'),
             (4, "{'doc_id': 'KB-3', 'title': 'T', 'category': 'c', 'body': 'b'}"),
             (5, '{"doc_id": "KB-4", "title": "T", "category": "c", "body": null}'),
             (6, '[{"doc_id": "KB-5"}]'),
             (7, '{"doc_id": "KB-1", "title": " T2 ", "category": "c", "body": "b2"}')]
    df = spark.createDataFrame(lines, "line_no long, line string")
    docs, bad = RT.load_documents(df)
    assert [tuple(r) for r in docs.collect()] == [("KB-1", " T2 ", "c", "b2", 7)]
    assert sorted(tuple(r)[:2] for r in bad.collect()) == [
        (3, "bad_json"), (4, "bad_json"), (5, "missing_field"), (6, "bad_json")]
    with pytest.raises(RT.InvalidDocumentLineError, match="line 3"):
        RT.load_documents(df, strict=True)
    with pytest.raises(RT.NoValidDocumentsError):
        RT.load_documents(df.filter(F.col("line_no").isin(2, 3)))


def test_hashed_embeddings_are_unit_vectors(spark):
    df = spark.createDataFrame([("a", "Door forced open"), ("b", "")], "id string, t string")
    rows = RT.hashed_embedding(df, "t", dim=32).collect()
    assert abs(np.linalg.norm(rows[0]["embedding"]) - 1) < 1e-6 and len(rows[0]["embedding"]) == 32


def test_top_n_skips_unusable_vectors_and_keeps_lengths_apart(spark):
    from watchpost.operators.retrieval import cosine_top_n
    from watchpost.operators.vector_index import approx_top_n
    q = spark.createDataFrame(
        [(1, [1.0, 0.0, 0.0]), (2, None), (3, [1.0, 0.0]), (4, [])],
        "query_id bigint, embedding array<double>")
    d = spark.createDataFrame(
        [(10, [1.0, 0.0, 0.0]), (11, [0.0, 1.0, 0.0]), (12, None), (13, [0.0, 1.0]),
         (14, [1.0, None, 0.0])],
        "doc_id bigint, embedding array<double>")
    for search in (cosine_top_n, approx_top_n):
        got = sorted((r["query_id"], r["rank"], r["doc_id"]) for r in search(q, d, n=5).collect())
        assert got == [(1, 1, 10), (1, 2, 11), (3, 1, 13)]


def test_searching_a_table_with_its_own_rows_skips_only_the_row_itself(spark):
    rows = [(i, [1.0, 0.0]) for i in range(4)] + [(4, [0.0, 1.0]), (5, [float("nan"), 1.0])]
    d = spark.createDataFrame(rows, "doc_id long, embedding array<float>")
    q = d.withColumnRenamed("doc_id", "query_id")
    got = {}
    for r in RT.cosine_top_n(q, d, 3, docs_per_block=2, skip_self=True).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.doc_id)
    assert got == {0: [1, 2, 3], 1: [0, 2, 3], 2: [0, 1, 3], 3: [0, 1, 2], 4: [0, 1, 2]}


def test_index_finds_most_neighbours_in_few_lists(spark):
    from watchpost.operators import vector_index as VI
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(0, 40, 3000)] + 0.3 * rng.normal(size=(3000, 16))
    vectors[:700] = vectors[0]  # a list with many equal vectors is split
    d = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "doc_id long, embedding array<double>")
    q = d.withColumnRenamed("doc_id", "query_id").filter("query_id % 10 = 0")
    index = VI.build_index(d)
    probes = VI.choose_probes(index, q, 10, skip_self=True)
    assert probes <= len(index.centres) / 4
    exact = {(r.query_id, r.doc_id): r.score for r in RT.cosine_top_n(q, d, skip_self=True).collect()}
    for size in (20_000, 100):
        found = VI.search_index(index, q, 10, probes, True, size, size).collect()
        hits = [r for r in found if (r.query_id, r.doc_id) in exact]
        assert len(hits) >= 0.9 * len(exact) and len(found) == len(exact)
        assert all(abs(r.score - exact[r.query_id, r.doc_id]) < 1e-12 for r in hits)
    every = VI.search_index(index, q, 10, len(index.centres), True).collect()
    assert {(r.query_id, r.doc_id) for r in every} == set(exact)


def test_queries_with_short_lists_are_searched_exactly(spark):
    from watchpost.operators.vector_index import approx_top_n
    rng = np.random.default_rng(9)
    d = spark.createDataFrame([(i, rng.normal(size=4).tolist()) for i in range(30)], "doc_id long, embedding array<double>")
    got = approx_top_n(d.withColumnRenamed("doc_id", "query_id"), d, recall=0.1, skip_self=True)
    assert got.groupBy("query_id").count().filter("count = 10").count() == 30


def test_few_documents_go_to_the_queries(spark):
    rng = np.random.default_rng(4)
    d = spark.createDataFrame([(i, rng.normal(size=8).tolist()) for i in range(50)], "doc_id long, embedding array<double>")
    q = d.withColumnRenamed("doc_id", "query_id")
    q = q.union(q.filter("query_id < 5"))  # a repeated id still gets one ranking
    docs, queries = RT.usable_vectors(d), RT.usable_vectors(q)
    few = RT.small_index_top_n(queries, docs, 4, skip_self=True)
    plan = few._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInPandas" in plan and "CoGroups" not in plan
    assert sorted(map(tuple, RT.cosine_top_n(q, d, 4, skip_self=True).collect())) == sorted(map(tuple, few.collect()))
    blocked = RT.cosine_top_n(q, d, 4, docs_per_block=20, skip_self=True)
    assert sorted(map(tuple, blocked.collect())) == sorted(map(tuple, few.collect()))


def test_lists_are_bundled_without_losing_documents(spark):
    from watchpost.operators import vector_index as VI
    centres = np.eye(12)
    sizes = np.array([5, 0, 30, 7, 7, 7, 1, 1, 1, 1, 10, 30])
    start, bundles = VI._bundles(VI.VectorIndex(None, centres), sizes, 10)
    assert len(bundles) == 10
    for number, (first, size) in enumerate(zip(start, sizes)):
        for place in range(first, first + size):
            assert number in bundles[place // 10]

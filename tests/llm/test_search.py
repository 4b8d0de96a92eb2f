"""Vector codes, exact vector search and ranked text search against brute force on made-up rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerkit.llm import lexical_search, top_vectors, vector_codes
from ledgerkit.llm.top_vectors import top_vectors as search_vectors

VECTORS = "vec_id long, embedding array<float>, label int, id string, vector string"  # the last two clash with names used inside


@pytest.fixture
def vectors(rng):
    """Rows with groups of equal vectors, ties, null and non-finite components, and a null label."""
    base = [[rng.gauss(0, 0.4) for _ in range(16)] for _ in range(90)]
    base += [base[3]] * 60 + [[0.0] * 16] * 20 + [[round(x, 1) for x in rng.choice(base)] for _ in range(60)]
    rows = [(i, v, rng.choice([0, 1, 2, None])) for i, v in zip(rng.sample(range(900), len(base)), base, strict=True)]
    nan, inf = float("nan"), float("inf")
    bad = [(1000, None, 1), (1001, [None] * 16, 1), (1002, [0.5] * 15 + [nan], 1), (1003, [0.5] * 15 + [-inf], 2), (1004, [], 1), (1005, [0.1] * 8, 1)]
    return rows, bad


def vector_table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], VECTORS).repartition(3)


def whole(rows, scale):
    return np.floor(np.array([np.float32(v) for _, v, _ in rows], float) * scale).astype(np.int64)


@pytest.mark.parametrize(("rows", "entries", "reach"), [(1, 1, 2), (5, 3, 2), (900, 16, 1000), (700, 16, 2), (300, 5, 1), (600, 16, 0)])
def test_nearest_entries(rows, entries, reach):
    random = np.random.default_rng(rows)
    points = random.integers(-reach, reach + 1, (rows, 4)) + random.integers(0, 3, (rows, 1)) * 5000
    book = points[random.integers(0, rows, entries)]
    found = vector_codes.Nearest(vector_codes.Tree.build(points, 16), book)
    distance = ((points[:, None] - book) ** 2).sum(axis=2)
    code, error = found.codes()
    assert (code == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()
    sums = np.zeros((entries, 5), np.int64)
    np.add.at(sums, code, np.column_stack([np.ones(rows, np.int64), points]))
    assert (found.sums() == sums).all()


def test_separate_groups_are_assigned_whole():
    random = np.random.default_rng(5)
    book = np.arange(16)[:, None] * np.array([1000, -1000, 500])
    points = np.repeat(book, 64, axis=0) + random.integers(-20, 21, (1024, 3))
    found = vector_codes.Nearest(vector_codes.Tree.build(points, 16), book)
    assert not len(found.rows)
    assert (found.codes()[0] == np.repeat(np.arange(16), 64)).all() and (found.sums()[:, 0] == 64).all()


@pytest.mark.parametrize("block", [4096, 50])
def test_vector_codes(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", block)
    rows, bad = vectors
    rows = sorted(rows)
    numbers = whole(rows, 4096).reshape(-1, 4, 4)
    books = numbers[:16].transpose(1, 0, 2).copy()
    for left in range(6, -1, -1):
        distance = ((numbers[:, :, None] - books) ** 2).sum(axis=3)
        code = distance.argmin(axis=2)
        for part, entry in np.ndindex(4, 16) if left else []:
            own = numbers[code[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(axis=0) // len(own)
    expected = {(i, bytes(c.tolist()).hex(), int(e), label)
                for (i, _, label), c, e in zip(rows, code, distance.min(axis=2).sum(axis=1), strict=True)}
    got, found = vector_codes.compress_vectors(vector_table(spark, rows + bad), group_col="label", parts=4)
    assert (found == books).all()
    assert Counter(map(tuple, got.collect())) == Counter(expected)


def test_vector_codes_of_few_and_repeated_rows(spark):
    got, books = vector_codes.compress_vectors(vector_table(spark, []))
    assert got.count() == 0 and books.size == 0
    rows = [(None, [1.0] * 8, None), (4, [0.0] * 8, 1), (4, [0.0] * 8, 1)]
    got, books = vector_codes.compress_vectors(vector_table(spark, rows))
    assert Counter((r.vec_id, r.code, r.error) for r in got.collect()) == Counter([(None, "02" * 8, 0), (4, "00" * 8, 0), (4, "00" * 8, 0)])
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(vector_table(spark, [(1, [1.0] * 9, 1)]))


def test_vector_codes_job(spark, vectors, tmp_path):
    rows, bad = vectors
    vector_table(spark, rows + bad).drop("id", "vector").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vector_codes.run_vector_codes(spark, str(tmp_path)).collect()
    label = {i: x for i, _, x in rows}
    errors = Counter()
    for r in got:
        errors[label[r.vec_id]] += r.error
    assert len(got) == len(rows) and all(r.label_error == errors[label[r.vec_id]] for r in got)
    _, books = vector_codes.compress_vectors(spark.read.parquet(f"{tmp_path}/embeddings.parquet"))
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()}


@pytest.mark.parametrize(("block", "bins", "k"), [(2048, 4096, 10), (7, 16, 10), (2048, 64, 400)])
def test_top_vectors(spark, vectors, monkeypatch, block, bins, k):
    monkeypatch.setattr(top_vectors, "QUERY_BLOCK", block)
    monkeypatch.setattr(top_vectors, "BINS", bins)
    rows, bad = vectors
    numbers, ids = whole(rows, 1024), np.array([i for i, _, _ in rows])
    expected = []
    for query in np.flatnonzero(ids % 9 == 0).tolist():
        scores = numbers @ numbers[query]
        best = [c for c in np.lexsort((ids, -scores)).tolist() if c != query][:k]
        expected += [(ids[query], rank + 1, ids[c], scores[c]) for rank, c in enumerate(best)]
    table = vector_table(spark, [*rows, *bad, (None, [0.5] * 16, 1)])
    got = search_vectors(table.filter("vec_id % 9 = 0"), table, k)
    assert Counter(map(tuple, got.collect())) == Counter(expected)


def test_top_vectors_of_few_and_repeated_rows(spark):
    none = vector_table(spark, [])
    rows = vector_table(spark, [(1, [1.0, 0.0], 0), (1, [2.0, 0.0], 0), (2, [3.0, 0.0], 0), (2, [3.0, 0.0], 0)])
    assert search_vectors(none, rows).count() == search_vectors(rows, none).count() == 0
    unit = 1024 * 1024
    assert Counter(tuple(r)[1:] for r in search_vectors(rows.filter("vec_id = 1"), rows).collect()) == Counter([(1, 2, 3 * unit), (2, 2, 3 * unit)])


def test_large_components_stay_exact(spark):
    large = [(k, [30000.0 + k, 1 / 1024 * k], 0) for k in range(40)]
    numbers = [[int(x * 1024) for x in v] for _, v, _ in large]
    got = search_vectors(vector_table(spark, large[:1]), vector_table(spark, large), 3).collect()
    assert [r.score for r in sorted(got, key=lambda r: r["rank"])] == sorted(
        (sum(a * b for a, b in zip(numbers[0], n, strict=True)) for n in numbers[1:]), reverse=True)[:3]


def terms_of(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize(("postings", "docs_at_once", "short"), [(1_000_000, 4096, 1 / 32), (300, 5, 1 / 4), (300, 7, 0), (2000, 11, 2)])
def test_search_documents(spark, corpus, monkeypatch, postings, docs_at_once, short):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "RANGE_DOCS", docs_at_once)
    monkeypatch.setattr(lexical_search, "SHORT", short)
    docs = [*corpus, *((2000 + k, "same Words-here, x1") for k in range(30)), (None, "same words-here"), (2000, "rho")]
    queries = [(1, "Same words"), (2, "ünder the ALPHA alpha, of"), (3, None), (4, "!"), (5, "nowhere"), (1, "rho x1 kappa29 mu3"), (None, "sigma tau")]
    held, lengths = defaultdict(dict), {}
    for k, (_, text) in enumerate(docs):
        found = Counter(terms_of(text))
        lengths[k] = sum(found.values())
        for term, times in found.items():
            held[term][k] = times
    count, total = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    expected = []
    for number, text in queries:
        scores = Counter()
        for term in terms_of(text):
            weight = math.floor(1000 * math.log((2 * count + 2) / (2 * len(held[term]) + 1)))
            for k, times in held[term].items():
                damping = 100 - 75 + 75 * lengths[k] * count // total
                scores[k] += weight * (1_000_000_000 * times // (1000 * times + 8 * damping))
        best = sorted((-s, docs[k][0] is None, docs[k][0] or 0) for k, s in scores.items() if s > 0)[:10]
        expected += [(number, rank + 1, None if missing else i, -s) for rank, (s, missing, i) in enumerate(best)]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, id string").repartition(2)
    got = lexical_search.search_documents(table, spark.createDataFrame(queries, "item_id long, text string"))
    assert Counter(map(tuple, got.collect())) == Counter(expected)


def test_search_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "alpha")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "alpha")], "item_id long, text string")
    assert lexical_search.search_documents(docs.limit(0), queries).count() == 0
    assert lexical_search.search_documents(docs, queries.limit(0)).count() == 0

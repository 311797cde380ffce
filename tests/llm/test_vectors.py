"""Vector codes and whitening against plain numpy, on vectors made up for the test."""

import hashlib
import math

import numpy as np
import pytest

from matchlens.llm import jobs, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, code int, whitened string"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors with ties, copies of a whole row, and four that can't be used."""
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=32), 1)], i % 3 or None, 0, "clash") for i in range(90)]
    rows += [rows[7], rows[7], (200, rows[3][1], 1, 0, "clash")]
    bad = [None, [None] + [0.0] * 31, [NAN] + [0.0] * 31, [-INF] + [0.0] * 31]
    return spark.createDataFrame(rows + [(300 + i, v, 1, 0, "clash") for i, v in enumerate(bad)], SCHEMA).repartition(3)


def _whole(rows, scale):
    return np.array([[math.floor(scale * x) for x in r.embedding] for r in rows])


def test_nearest_entries_equals_comparing_all():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5):
        parts, entries = rng.integers(-9, 9, (400, size)), rng.integers(-9, 9, (40, size))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        found, best = vector_codes.nearest_entries(parts, entries)
        assert (found == distances.argmin(axis=1)).all()
        assert (best == distances.min(axis=1)).all()


def test_codes_equal_plain_clustering(vectors):
    kept = sorted((r for r in vectors.collect() if r.vec_id < 300), key=lambda r: r.vec_id)
    cut = _whole(kept, 256).reshape(len(kept), 16, 2)
    books = cut[:20].swapaxes(0, 1).copy()
    for last in (False, False, True):
        distances = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes, errors = distances.argmin(axis=2), distances.min(axis=2).sum(axis=1)
        for p in range(16 if not last else 0):
            for e in set(codes[:, p]):
                books[p, e] = cut[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    trained = vector_codes.train_codebooks(vectors, entries=20)
    assert trained.sha256() == hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    coded = vector_codes.encode(vectors, trained)
    assert coded.columns == ["vec_id", "embedding", "label", "whitened", "code", "error"]
    want = sorted((r.vec_id, "".join(f"{c:02x}" for c in code), e) for r, code, e in zip(kept, codes, errors))
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == want


def test_whitening_equals_plain_numpy(vectors):
    kept = [r for r in vectors.collect() if r.vec_id < 300]
    x = _whole(kept, 1024)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    fitted = whitening.fit_whitening(vectors)
    assert fitted.n == len(kept) and fitted.identity_error < 1e-9
    assert np.allclose(fitted.variances, values)
    rows = {r.vec_id: r for r in whitening.whiten(vectors, fitted).collect()}
    got, want = np.array([rows[r.vec_id].whitened for r in kept]), centred @ axes / np.sqrt(values)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want)
    deviations = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(rows[r.vec_id].deviation) for r in kept] == deviations.tolist()


def test_cross_products_of_large_numbers_are_exact():
    x = np.random.default_rng(2).integers(0, 1 << 39, (130, 3))
    found = whitening.cross_products(iter([x[:100], x[100:]]), 39, 3)
    exact = x.astype("object")
    assert found == [[int((exact[:, i] * exact[:, j]).sum()) for j in range(i, 3)] for i in range(3)]


def test_equal_vectors_have_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    fitted = whitening.fit_whitening(same)
    assert [r.whitened for r in whitening.whiten(same, fitted).collect()] == [[], []]


def test_vectors_of_different_lengths_stop_the_job(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="differ in length"):
        whitening.fit_whitening(rows)
    with pytest.raises(Exception, match="differ in length"):
        vector_codes.train_codebooks(rows, parts=1)


@pytest.mark.parametrize("rows", [[], [(1, None, 2)]])
def test_jobs_without_usable_vectors_return_no_rows(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []
    assert jobs.embedding_codes(spark, str(tmp_path)).collect() == []


def test_jobs_return_every_usable_vector(spark, odd_dir):
    kept = {r.vec_id: r.label for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
            if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    whitened = jobs.whitened_embeddings(spark, odd_dir).collect()
    assert sorted((r.vec_id, r.component) for r in whitened) == sorted((v, c) for v in kept for c in range(1, 9))
    coded = jobs.embedding_codes(spark, odd_dir).collect()
    assert sorted(r.vec_id for r in coded) == sorted(kept)
    by_label = {}
    for r in coded:
        by_label[kept[r.vec_id]] = by_label.get(kept[r.vec_id], 0) + r.error
    assert all(r.label_error == by_label[kept[r.vec_id]] for r in coded)

"""Principal components and whitening against plain linear algebra. All vectors are made up for the test."""

import math

import numpy as np
import pytest

from glowmart.llm import jobs, whitening

NAN = float("nan")


@pytest.mark.parametrize("values", [[3.0, 2.0, 1.0], [5.0] * 4 + [1.0] * 3, [1e9, 1.0, 1e-6], [0.0, 0.0], [7.0], [2.0, 2.0 - 1e-13, 1.0, -4.0]])
def test_eigenvectors_of_known_spectra(values):
    basis, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = basis @ np.diag(values) @ basis.T
    found, vectors = whitening.eigen((matrix + matrix.T) / 2)
    size = max(map(abs, values)) or 1
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * size * 10)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(vectors @ np.diag(found) @ vectors.T, matrix, atol=1e-13 * size * 10)


def _table(spark, path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, deviation string, steps int").write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def test_embeddings_equal_plain_linear_algebra(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 40)) @ np.diag(np.linspace(1, 3, 40))).astype(np.float32)
    vectors[100:200] = vectors[0]  # many copies
    rows = [(i, v.tolist(), "clash", 1) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), None, None)]
    good = np.vstack([vectors, vectors[:1]]).astype(float)
    odd = [None, [], [1.0] * 39 + [None], [NAN] * 40, [math.inf] + [0.0] * 39, [1.0] * 3, [3e38] * 40]
    got = jobs.whitened_embeddings(spark, _table(spark, tmp_path, rows + [(900 + i, v, None, None) for i, v in enumerate(odd)])).collect()

    x = np.floor(64 * good).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    want = centred @ axes / np.sqrt(values)
    assert len(got) == 301 * 32 and {r.n for r in got} == {n}
    assert {r.component for r in got} == set(range(1, 33))
    signs = {}
    for row in got:
        value = want[row.vec_id, row.component - 1]
        assert abs(abs(row.whitened) - abs(value)) < 1e-8
        if abs(value) > 1e-6:
            assert signs.setdefault(row.component, np.sign(row.whitened * value)) == np.sign(row.whitened * value)
        assert row.deviation == sum(int(d) ** 2 for d in n * x[row.vec_id] - sums)
        assert math.isclose(row.explained, values[row.component - 1] / np.trace(covariance), rel_tol=1e-9)
        assert row.identity_error < 1e-9


def test_few_or_equal_embeddings(spark, tmp_path):
    equal = [(i, [0.5, 0.25], None, None) for i in range(3)]
    assert jobs.whitened_embeddings(spark, _table(spark, tmp_path / "equal", equal)).collect() == []
    assert jobs.whitened_embeddings(spark, _table(spark, tmp_path / "none", [])).collect() == []
    single = jobs.whitened_embeddings(spark, _table(spark, tmp_path / "single", [(i, [float(i)], None, None) for i in range(2)])).collect()
    assert sorted(abs(round(r.whitened, 9)) for r in single) == [1.0, 1.0]

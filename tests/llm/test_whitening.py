import numpy as np
import pytest

from loadwright.llm import jobs, whitening


def test_places_match_plain_numpy(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 12)) * np.linspace(1, 3, 12)).astype(np.float32).tolist()
    rows = list(enumerate(vectors)) + [(1000 + i, vectors[5]) for i in range(200)]
    rows += [(2000, None), (2001, [*vectors[0][:11], None]), (2002, [*vectors[0][:11], float("nan")]), (2003, [float("-inf")] * 12)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = jobs.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(got) == 600 * 4
    x = np.floor(np.array(vectors, np.float64) * 256).astype(np.int64)
    n, s = len(x), x.sum(0)
    v = np.cov(x.T, bias=True)
    values, basis = np.linalg.eigh(v)
    values, basis = values[::-1][:4], basis[:, ::-1][:, :4]
    want = (x - s / n) @ basis / np.sqrt(values)
    signs = {}
    for r in sorted(got, key=lambda r: (r.vec_id, r.component)):
        i, c = (5 if r.vec_id >= 1000 else r.vec_id), r.component - 1
        sign = signs.setdefault(c, np.sign(r.whitened * want[i, c]))
        assert r.whitened == pytest.approx(sign * want[i, c], abs=1e-9)
        assert (r.n, r.deviation) == (n, ((n * x[i] - s) ** 2).sum())
        assert r.explained == pytest.approx(values[c] / np.trace(v), rel=1e-9) and r.identity_error < 1e-9


def test_leading_components_of_odd_matrices():
    rng = np.random.default_rng(1)
    q = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    spectra = [[7.0] * 3 + [1] * 27, [7, 3] + [0] * 28, [7, 7 - 1e-9, 3] + [0] * 27, [1.0] * 30, [0.0] * 30, list(range(30, 0, -1))]
    for spectrum in spectra:
        v = q @ np.diag(spectrum) @ q.T
        v = (v + v.T) / 2
        values, vectors = whitening.leading_components(v, 4)
        assert len(values) == min(4, sum(x > 0 for x in spectrum))
        assert np.allclose(values, spectrum[: len(values)], atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12) and np.allclose(v @ vectors, vectors * values, atol=1e-12)
        for shift in (-1.0, 0.5, 2.5, 7.5):
            assert whitening.count_above(v, shift) == sum(x > shift for x in spectrum)


def test_odd_tables(spark):
    shape = "component long, embedding array<double>"
    got = lambda rows: whitening.whiten(spark.createDataFrame(rows, shape)).select("row.component", "component", "deviation", "whitened").collect()
    assert got([]) == got([(1, None)]) == got([(1, [])]) == got([(1, [2.0, 3.0])] * 3) == []
    line = got([(1, [0.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0]), (None, [1.0, 1.0])])
    assert sorted((r[0] or 0, r[1], r[2], abs(round(r[3], 9))) for r in line) == [(0, 1, 2 * 256**2, 1), (1, 1, 2 * 256**2, 1), (2, 1, 2 * 256**2, 1)]
    assert {r[2] for r in got([(1, [1e9]), (2, [-1e9])])} == {None}

"""Exact quantiles spread over many range partitions, against numpy."""

from __future__ import annotations

import numpy as np

from tripmart.operators.profiling import exact_quantiles


def test_exact_quantiles_match_numpy(spark, tmp_path):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 50, 1001).astype(float)          # many repeated values
    b = rng.normal(size=400)                              # distinct values
    rows = [(float(x), float(y) if i < len(b) else None) for i, (x, y) in
            enumerate(zip(a, np.concatenate([b, np.zeros(len(a) - len(b))])))]
    df = spark.createDataFrame(rows, "a double, b double")
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)
    got = {r.column_name: [r[f"q{j}"] for j in range(len(probs))]
           for r in exact_quantiles(spark, df, ["a", "b"], str(tmp_path / "q"), probs=probs,
                                    partitions=37).collect()}
    np.testing.assert_allclose(got["a"], np.quantile(a, probs), rtol=1e-12)
    np.testing.assert_allclose(got["b"], np.quantile(b, probs), rtol=1e-12)

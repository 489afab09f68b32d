"""Approximate quartiles keep the rank error bound."""

from __future__ import annotations

import numpy as np

from stratus.operators.summaries import approximate_quartiles


def test_rank_bound_against_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, size in enumerate([1, 2, 17, 400, 5000]):
        for _ in range(size):
            rows.append((f"c{g}", float(rng.normal(15, 8)), int(rng.integers(0, 101)), float(rng.integers(0, 60)) / 4))
    rows += [(None, float("nan"), None, None), ("c0", None, 50, float("nan"))]
    df = spark.createDataFrame(rows, "city string, temperature double, humidity int, wind_speed double")
    got = approximate_quartiles(df).collect()
    index = {"temperature": 1, "humidity": 2, "wind_speed": 3}
    for r in got:
        values = np.sort([x[index[r.measure]] for x in rows if x[0] == r.city
                          and x[index[r.measure]] is not None and not np.isnan(x[index[r.measure]])])
        assert r.n == len(values)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = np.nonzero(values == q)[0] + 1
            assert len(ranks) and min(abs(ranks - p * len(values))) <= 0.01 * len(values) + 1
    assert {(r.city, r.measure) for r in got if r.city is None} == set()

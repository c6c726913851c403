"""Boosted trees for tables of days: one split against all splits, the saved
model against the fit's own predictions, and the search over settings."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuadrante.operators import boosting as B, models as MD


@pytest.fixture(scope="module")
def days(spark):
    draw = np.random.default_rng(3)
    a, b, c = draw.integers(0, 20, 400), draw.integers(0, 9, 400), draw.normal(size=400)
    rows = [(i, int(a[i]), int(b[i]), float(c[i]), float(3 * a[i] + 10 * (b[i] > 4))) for i in range(400)]
    rows += [(400, None, 1, 0.0, 5.0), (401, 1, 1, 0.0, None)]
    return spark.createDataFrame(rows, "dia int, a int, b int, c double, y double")


def test_first_split_is_the_best_of_all_splits():
    draw = np.random.default_rng(5)
    cells, residual = draw.integers(0, 12, (4, 90)), draw.normal(size=90)
    sample = np.flatnonzero(draw.random(90) < 0.7)
    score = lambda r: r.sum() ** 2 / (len(r) + 1)
    gains = {(f, cut): score(r[x <= cut]) + score(r[x > cut]) - score(r)
             for f in (0, 2, 3) for x, r in [(cells[f, sample], residual[sample])] for cut in range(12) if 0 < (x <= cut).sum() < len(x)}
    (feature, cut, _, value, gain), given = B.grow_tree(cells, residual, sample, np.array([0, 2, 3]), 1, 0.5)
    best = (feature[0], cut[0])
    assert gains[best] == pytest.approx(max(gains.values())) and gain[0] == pytest.approx(gains[best])
    left = sample[cells[best[0], sample] <= best[1]]
    assert value[1] == pytest.approx(0.5 * residual[left].sum() / (len(left) + 1))
    assert np.allclose(given, np.where(cells[best[0]] <= best[1], value[1], value[2]))


def test_model_predicts_what_the_fit_did_and_survives_saving(spark, tmp_path, days):
    whole = days.na.drop()
    model = B.fit_boosted(days, ["a", "b", "c"], "y", "dia", rounds=60, depth=3, rate=0.2, row_share=0.8, column_share=0.7)
    table = whole.orderBy("dia").toPandas()
    setting = (1, 60, 3, 0.2, 0.8, 0.7)
    expected = B.boost(table[["a", "b", "c"]].to_numpy(float).T, table["y"].to_numpy(), np.arange(400), setting, 42)[2]
    model.save(str(tmp_path / "m"))
    for m in (model, B.BoostedTrees.load(spark, str(tmp_path / "m"))):
        got = MD.predict(m, whole).orderBy("dia").toPandas()["prediccion"].to_numpy()
        assert np.allclose(got, expected) and np.abs(got - table["y"]).mean() < 1
    shares = model.importance()
    assert sum(shares.values()) == pytest.approx(1) and max(shares, key=shares.get) == "a" and shares["b"] > shares.get("c", 0)


def test_nothing_to_learn_from_or_to_score(spark, days):
    search = lambda rows, learn: B.search_settings(rows, ["a"], "y", "dia", learn, trials=2)
    assert search(days.limit(0), F.lit(True)).count() == 0
    assert all(r.r2_validacion is None and not r.mejor for r in search(days, F.lit(True)).collect())
    empty = B.fit_boosted(days.limit(0), ["a"], "y", "dia", 5, 2, 0.1)
    assert {r.prediction for r in empty.transform(days).collect()} == {0.0}

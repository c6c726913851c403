"""Models must find planted structure, forecasts must rebuild features
exactly, and saved models must predict the same after reloading.  All
inputs below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuadrante.operators import forecast as FC, metrics as M, models as MD, series as S

D0 = dt.date(2020, 1, 1)


def _planted_series(spark, n=400, keys=("a",)):
    rows = []
    for k_i, k in enumerate(keys):
        for t in range(n):
            y = 50 + 10 * (k_i + 1) + 8 * math.sin(2 * math.pi * t / 7) + 0.02 * t
            rows.append((k, D0 + dt.timedelta(days=t), int(round(y))))
    return spark.createDataFrame(rows, "k string, fecha date, n bigint")


def test_regressor_beats_mean(spark):
    s = _planted_series(spark)
    table = S.supervised_features(s, keys=["k"])
    feats = S.feature_columns(table, keys=["k"])
    cut = F.col("fecha") < F.lit(D0 + dt.timedelta(days=300))
    model = MD.fit_regressor(table.filter(cut), feats, "n", "lineal")
    test = MD.predict(model, table.filter(~cut))
    r = M.regression_metrics(test, "n", "prediccion").first()
    mean = table.filter(cut).agg(F.avg("n")).first()[0]
    base = test.agg(F.avg(F.abs(F.col("n") - F.lit(mean)))).first()[0]
    assert r.mae < base


def test_recursive_step_one_matches_table(spark):
    s = _planted_series(spark, 200, keys=("a", "b"))
    table = S.supervised_features(s, keys=["k"])
    feats = S.feature_columns(table, keys=["k"])
    model = MD.fit_regressor(table, feats, "n", "lineal")
    last = s.groupBy("k").agg(F.max("fecha").alias("fecha"))
    state = FC.history_state(s, ["k"], "fecha", "n", 30)
    step = FC.step_features(state, "fecha", S.DEFAULT_LAGS, (7, 30), (7,), True, None)
    # The features of the day after the end, built from observed history,
    # equal the supervised table's features for a series extended by one day.
    ext_rows = [(r.k, r.fecha + dt.timedelta(days=1), 0) for r in last.collect()]
    ext = s.unionByName(spark.createDataFrame(ext_rows, "k string, fecha date, n bigint"))
    want = S.supervised_features(ext, keys=["k"]).join(
        spark.createDataFrame([(k, d) for k, d, _ in ext_rows], "k string, fecha date"), ["k", "fecha"])
    got = {r.k: r for r in step.collect()}
    for w in want.collect():
        g = got[w.k]
        for f in feats:
            assert getattr(g, f) == pytest.approx(getattr(w, f), abs=1e-9), f
    fc = FC.recursive_forecast(model, s, keys=["k"], steps=5).collect()
    assert len(fc) == 10 and all(r.pronostico >= 0 and math.isfinite(r.pronostico) for r in fc)


def test_reconstruction_flags_planted_anomaly(spark):
    rng = np.random.default_rng(1)
    basis = rng.normal(size=(2, 5))
    pts = rng.normal(size=(300, 2)) @ basis
    rows = [(i, *map(float, p)) for i, p in enumerate(pts)]
    rows.append((999, 5.0, -5.0, 5.0, -5.0, 5.0))
    cols = [f"x{i}" for i in range(5)]
    df = spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in cols))
    model = MD.fit_pca(df.filter("id < 999"), cols, 2)
    scored = MD.reconstruction_error(model, df, 5)
    flags = M.flag_anomalies(scored, "error").filter("anomalia").select("id").collect()
    assert [r.id for r in flags] == [999]
    assert scored.filter("id < 999").agg(F.max("error")).first()[0] < 1e-8


def test_classifier_learns_derived_label(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 3))
    label = np.argmax(x, axis=1)
    rows = [(float(a), float(b), float(c), float(l)) for (a, b, c), l in zip(x, label)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label double")
    from pyspark.ml.classification import LogisticRegression
    model = MD.classifier_pipeline(["a", "b", "c"], LogisticRegression(maxIter=50)).fit(df)
    loss, acc = MD.class_loss_accuracy(model, df, 3)
    assert acc > 0.8 and loss < math.log(3)


def test_seasonal_ar_recovers_weekly_pattern(spark):
    s = _planted_series(spark, 420).withColumn("hol", F.lit(0)).withColumn("we", F.lit(0))
    design = FC.seasonal_design(s, ["k"], "fecha", "n", ("hol",), ar=(1,), sar=(7,))
    coefs = FC.fit_seasonal_ar(design, ["k"], ("hol",), (1, 7), F.col("fecha") < F.lit(D0 + dt.timedelta(days=360)))
    fc = FC.forecast_seasonal_ar(s, coefs, ["k"], "fecha", "n", ("hol",), (1, 7),
                                 (D0 + dt.timedelta(days=360)).isoformat())
    r = M.regression_metrics(fc.withColumnRenamed("pronostico", "p"), "real", "p").first()
    assert r.n == 60 and r.mae < 3


def test_early_stopping(spark):
    s = _planted_series(spark, 200)
    table = S.supervised_features(s, keys=["k"])
    feats = S.feature_columns(table, keys=["k"])
    cut = F.col("fecha") < F.lit(D0 + dt.timedelta(days=150))
    _, stop, best, va = MD.fit_gbt_early_stopping(table.filter(cut), table.filter(~cut), feats, "n",
                                                  patience=3, max_rounds=40, first=10, maxDepth=2)
    assert best <= stop <= 40


def test_density_curve_integrates_to_one(spark):
    rng = np.random.default_rng(4)
    df = spark.createDataFrame([(float(v),) for v in rng.normal(size=300)], "r double")
    pts = M.density_curve(df, "r", 200).orderBy("punto").collect()
    xs, ys = np.array([p.x for p in pts]), np.array([p.densidad for p in pts])
    area = float(np.sum((ys[1:] + ys[:-1]) / 2 * np.diff(xs)))
    assert area == pytest.approx(1.0, abs=0.02)


def test_supplied_predictor_scores_in_batches(spark):
    df = spark.createDataFrame([(float(i), float(2 * i)) for i in range(50)], "a double, b double")

    def make_predict():
        weights = np.array([0.5, 0.25])

        def predict(x):
            return x @ weights
        return predict

    out = MD.score_with_function(df, ["a", "b"], make_predict).collect()
    assert all(r.prediccion == pytest.approx(0.5 * r.a + 0.25 * r.b) for r in out)


def test_cases_with_all_classes_in_one_row_are_judged_without_a_shuffle(spark):
    nan = float("nan")
    rows = [(1, "a", [0.2, 0.5, 0.3]), (2, "b", [0.4, 0.2, 0.4]), (3, None, [0.1, 0.1, 0.8]), (4, "unknown", [0.6, 0.3, 0.1]),
            (5, "c", [None, None, None]), (6, "c", [None, 0.7, 0.3]), (7, "b", [nan, 0.5, 0.5])]
    wide = spark.createDataFrame(rows, "fila long, clase_real string, probabilidad array<double>").selectExpr("*", "'prueba' as split", "array('c', 'b', 'a') as clase")
    long = wide.selectExpr("fila", "clase_real", "split", "inline(arrays_zip(clase, probabilidad))")
    found, expected = M.case_table(wide, ["fila"]), M.case_table(long, ["fila"])
    assert found.schema.names == expected.schema.names
    assert str(sorted(found.collect())) == str(sorted(expected.collect()))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()

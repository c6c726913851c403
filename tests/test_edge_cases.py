"""Small hand-built tables with known answers: weekday codes, ISO weeks,
bad times, day parts, bin edges, quartiles, gaps, Pareto cut-offs, null
keys, ties, AUC, MAPE, the split hash and holidays."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuadrante.functions import calendar_parts, day_part, is_weekend, parse_hour, split_hash
from cuadrante.operators import diagnostics, explore, features, metrics, profile, ranking, series
from cuadrante.operators.spatial import density_grid


def test_weekday_codes(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),)], "d date")
    row = df.select(F.dayofweek("d").alias("dow"), calendar_parts("d")["dia_semana"].alias("wd"),
                    is_weekend("d").alias("we")).first()
    assert (row.dow, row.wd, row.we) == (1, 6, 1)


def test_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),)], "d date")
    assert df.select(calendar_parts("d")["semana_anio"]).first()[0] == 53


def test_bad_time_and_day_part(spark):
    times = ["25:00:00", "07:10:00", "SIN DATO", "", None, "7:5", "99:99:99", "23:59:59"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r[0] for r in df.select(parse_hour("t")).collect()]
    assert got == [None, 7, None, None, None, None, None, 23]
    hours = spark.createDataFrame([(h,) for h in [0, 6, 7, 12, 13, 18, 19, 23, None]], "h int")
    parts = [r[0] for r in hours.select(day_part("h")).collect()]
    assert parts == ["Madrugada", "Madrugada", "Mañana", "Mañana", "Tarde", "Tarde", "Noche", "Noche", None]


def test_bin_edges(spark):
    df = spark.createDataFrame([(0.0, 0.0), (2.0, 0.0), (10.0, 0.0)], "x double, y double")
    right = features.equal_width_bins(df, {"x": "b"}, bins=5).orderBy("x").select("b").collect()
    assert [r.b for r in right] == [0, 0, 4]
    grid = density_grid(df, "x", "y", bins=5).orderBy("lat_bin").collect()
    assert [r.lat_bin for r in grid] == [0, 1, 4]
    assert {r.lon_bin for r in grid} == {0}
    assert sum(r.n for r in grid) == 3


def test_quartiles(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4]], "x double")
    exact = profile.quantiles(df, "x", [0.25]).first()
    assert exact.valor == pytest.approx(1.75)
    approx = profile.approx_quartiles(df, ["x"]).first()
    assert approx.q1 == 1.0


def test_gap_lags(spark):
    rows = [(dt.date(2024, 1, 1), 5), (dt.date(2024, 1, 2), 6), (dt.date(2024, 1, 4), 7)]
    s = spark.createDataFrame(rows, "fecha date, n bigint")
    by_rows = series.add_lags(s, lags=[1]).orderBy("fecha").collect()
    assert by_rows[-1].lag_1 == 6
    filled = series.add_lags(series.fill_gaps(s), lags=[1]).orderBy("fecha").collect()
    assert [r.n for r in filled] == [5, 6, 0, 7] and filled[-1].lag_1 == 0


def test_pareto_cutoff(spark):
    rows = [("a",)] * 50 + [("b",)] * 30 + [("c",)] * 15 + [("d",)] * 5
    df = spark.createDataFrame(rows, "v string")
    full = ranking.pareto(df, "v").orderBy("rango").collect()
    assert sum(r.dentro for r in full) == 2
    top3 = ranking.pareto(df, "v", top=3).collect()
    assert sum(r.dentro for r in top3) == 1


def test_null_key_counts(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "v string")
    assert profile.cardinality_profile(df, ["v"]).first().valores_unicos == 2
    assert profile.distinct_counts(df, {"d": "v"}).first().d == 1


def test_top_k_ties(spark):
    df = spark.createDataFrame([(v,) for v in "bbaac"], "v string")
    assert ranking.top_k(df, "v", 1).first().v == "a"


def test_auc_with_ties_and_threshold(spark):
    labels, scores = [1, 1, 0, 0, 1], [.9, .4, .3, .6, .8]
    df = spark.createDataFrame(list(zip(labels, scores)), "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first().auc == pytest.approx(5 / 6)
    hard = df.withColumn("s", (F.col("s") > 0.5).cast("double"))
    assert metrics.roc_auc(hard, "y", "s").first().auc == pytest.approx(0.5833333, rel=1e-5)


def test_auc_by_key_matches_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(str(k), int(y), float(round(s, 1))) for k, y, s in
            zip(rng.integers(0, 3, 300), rng.integers(0, 2, 300), rng.random(300))]
    df = spark.createDataFrame(rows, "k string, y int, s double")
    got = {r.k: r.auc for r in metrics.roc_auc(df, "y", "s", ["k"]).collect()}
    for k in got:
        pos = [s for kk, y, s in rows if kk == k and y == 1]
        neg = [s for kk, y, s in rows if kk == k and y == 0]
        won = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        assert got[k] == pytest.approx(won / (len(pos) * len(neg)))


def test_mape_skips_zero(spark):
    df = spark.createDataFrame([(0.0, 1.0), (10.0, 12.0)], "y double, p double")
    r = metrics.regression_metrics(df, "y", "p").first()
    assert r.mape == pytest.approx(20.0) and r.omitidos_mape == 1


def test_split_hash(spark):
    df = spark.createDataFrame([(7,)], "id bigint")
    assert df.select(split_hash("id")).first()[0] == 1409445407


def test_holiday_join(spark):
    cal = spark.createDataFrame([(dt.date(2024, 2, 5), "Día de la Constitución")], "fecha date, nombre string")
    days = spark.createDataFrame([(dt.date(2024, 2, 5),), (dt.date(2024, 2, 6),)], "fecha date")
    got = series.holiday_flags(days, cal, flag="f").orderBy("fecha").collect()
    assert [r.f for r in got] == [1, 0]


def test_planted_season(spark):
    s7 = [3.0, -1.0, 2.0, -4.0, 0.5, 1.5, -2.0]
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=t), 100.0 + t + s7[t % 7]) for t in range(70)]
    df = spark.createDataFrame(rows, "fecha date, y double")
    out = diagnostics.decompose(df, y="y", period=7).orderBy("fecha").collect()
    for t, r in enumerate(out):
        assert r.estacional == pytest.approx(s7[t % 7], abs=1e-9)
        if r.tendencia is not None:
            assert r.tendencia == pytest.approx(100.0 + t, abs=1e-9)
            assert r.residuo == pytest.approx(0.0, abs=1e-9)
    assert out[0].tendencia is None and out[3].tendencia is not None


def test_pacf_matches_yule_walker(spark):
    rng = np.random.default_rng(0)
    y = np.zeros(400)
    for t in range(2, 400):
        y[t] = 0.6 * y[t - 1] - 0.3 * y[t - 2] + rng.normal()
    rows = [(dt.date(2020, 1, 1) + dt.timedelta(days=t), float(v)) for t, v in enumerate(y)]
    df = spark.createDataFrame(rows, "fecha date, y double")
    got = {r.lag: r.pacf for r in diagnostics.pacf(df, y="y", nlags=10).collect()}
    d = y - y.mean()
    r = np.array([np.dot(d[k:], d[:-k]) / np.dot(d, d) for k in range(1, 11)])
    for k in range(1, 11):
        toeplitz = np.array([[1.0 if i == j else r[abs(i - j) - 1] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(toeplitz, r[:k])
        assert got[k] == pytest.approx(phi[-1], abs=1e-9)


def test_keyed_series_equal_single_runs(spark):
    rows = [(k, dt.date(2024, 1, 1) + dt.timedelta(days=d), int((d * 7 + len(k)) % 5))
            for k in ("a", "bb") for d in range(60) if (d + len(k)) % 6]
    s = spark.createDataFrame(rows, "k string, fecha date, n bigint")
    keyed = series.supervised_features(s, keys=["k"]).orderBy("k", "fecha").collect()
    single = []
    for k in ("a", "bb"):
        single += series.supervised_features(s.filter(F.col("k") == k).drop("k")).orderBy("fecha").collect()
    assert [tuple(r)[1:] for r in keyed] == [tuple(r) for r in single]


def test_future_values_leave_past_features(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=d), d % 9) for d in range(50)]
    s = spark.createDataFrame(rows, "fecha date, n bigint")
    before = series.supervised_features(s).orderBy("fecha").collect()
    changed = s.withColumn("n", F.when(F.col("fecha") == dt.date(2024, 2, 19), 1000).otherwise(F.col("n")))
    after = series.supervised_features(changed).orderBy("fecha").collect()
    cut = dt.date(2024, 2, 19)
    assert [r for r in before if r.fecha < cut] == [r for r in after if r.fecha < cut]


def test_splits_disjoint_and_stable(spark):
    df = spark.range(2000).withColumnRenamed("id", "id_carpeta")
    a = features.random_split(df, "id_carpeta").collect()
    b = features.random_split(df.repartition(7), "id_carpeta").collect()
    assert sorted(a) == sorted(b)
    shares = {s: sum(1 for r in a if r.split == s) / 2000 for s in ("entrenamiento", "validacion", "prueba")}
    assert abs(shares["entrenamiento"] - 0.6) < 0.05 and abs(shares["prueba"] - 0.2) < 0.05


def test_inverse_scaling_restores(spark):
    df = spark.createDataFrame([(i, float(i * i)) for i in range(10)], "i int, y double")
    scaled = features.minmax_scale(df, "y", "z", fit_filter=F.col("i") < 7, keep_bounds=True)
    back = features.minmax_inverse(scaled, "z", "y2").collect()
    assert all(math.isclose(r.y, r.y2) for r in back)


def test_rank_global_matches_window(spark):
    rng = np.random.default_rng(5)
    rows = [(None if k == 2 else str(k), int(v), int(w)) for k, v, w in
            zip(rng.integers(0, 3, 500), rng.integers(0, 10_000, 500), rng.integers(0, 9, 500))]
    df = spark.createDataFrame(rows, "k string, v int, w int").dropDuplicates(["k", "v"])
    got = ranking.rank_global(df, ["v"], [F.col("v").asc()], keys=["k"], value="w").collect()
    for k in {r.k for r in got}:
        part = sorted((r for r in got if r.k == k), key=lambda r: r.v)
        assert [r.rango for r in part] == list(range(1, len(part) + 1))
        assert [r.acumulado for r in part] == list(np.cumsum([r.w for r in part]))


def test_empty_input(spark):
    df = spark.createDataFrame([], "fecha_inicio date, alcaldia_hecho string, delito string")
    assert explore.yearly_trend(df, "fecha_inicio").count() == 0
    assert ranking.top_k(df, "delito", 5).count() == 0


def test_approx_quartiles_within_rank_bound(spark, mid_dir):
    df = spark.read.parquet(f"{mid_dir}/carpetas.parquet")
    cols = profile.numeric_columns(df)[:5]
    got = {r.columna: r for r in profile.approx_quartiles(df, cols).collect()}
    for c in cols:
        vals = np.sort(np.array([r[0] for r in df.select(c).collect() if r[0] is not None], dtype=float))
        vals = vals[~np.isnan(vals)]
        n = len(vals)
        for p, q in ((0.25, got[c].q1), (0.5, got[c].mediana), (0.75, got[c].q3)):
            lo = np.searchsorted(vals, q, "left") + 1
            hi = np.searchsorted(vals, q, "right")
            assert lo <= hi, (c, q)
            best = min(abs(r - p * n) for r in (lo, hi, min(max(round(p * n), lo), hi)))
            assert best <= 0.01 * n + 1, (c, p, q)


def test_codes_decode_back(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "v string")
    codes = features.label_dictionary(df, ["v"])
    assert {(r.valor, r.codigo) for r in codes.collect()} == {("UNKNOWN", 0), ("a", 1), ("b", 2)}
    enc = features.apply_codes(df, codes, ["v"])
    dec = features.decode_codes(enc, codes, "v", "v_encoded").collect()
    assert all((r.v or "UNKNOWN") == r.v_texto for r in dec)


def test_array_and_label_functions(spark):
    from cuadrante.functions import argmax, hash_bucket, label_text, row_mse
    df = spark.createDataFrame([([0.1, 0.7, 0.2], [1.0, 2.0, 3.0], [1.0, 0.0, 5.0], "robo a transeúnte en vía pública", -7)],
                               "p array<double>, a array<double>, b array<double>, t string, k int")
    r = df.select(argmax("p").alias("am"), row_mse("a", "b").alias("mse"), label_text("t", 10).alias("lt"),
                  hash_bucket("k").alias("hb")).first()
    assert r.am == 1 and r.mse == pytest.approx((0 + 4 + 4) / 3) and r.lt == "ROBO A TRA"
    assert 2020 <= r.hb <= 2023


def test_top_k_per_group_matches_single_window(spark):
    from pyspark.sql import Window
    rng = np.random.default_rng(7)
    # One group holds most rows, as a hot key would.
    rows = [("hot" if g < 6 else f"g{g}", f"v{int(v)}", int(n)) for g, v, n in
            zip(rng.integers(0, 10, 2000), rng.integers(0, 500, 2000), rng.integers(0, 50, 2000))]
    df = spark.createDataFrame(rows, "g string, v string, n int").dropDuplicates(["g", "v"])
    order = [F.col("n").desc(), F.col("v").asc()]
    got = ranking.top_k_per_group(df, ["g"], order, 5, buckets=8).select("g", "v", "rango").collect()
    want = (df.withColumn("rango", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
              .filter("rango <= 5").select("g", "v", "rango").collect())
    assert sorted(got) == sorted(want)


def test_target_encoding_rates_sum_to_one(spark):
    rows = [("a", "x"), ("a", "x"), ("a", "y"), ("b", "y"), ("b", "z"), ("c", "x")]
    df = spark.createDataFrame([(i, p, c, "entrenamiento") for i, (p, c) in enumerate(rows)],
                               "id long, lugar string, clase string, split string")
    enc = features.target_encode(df, ["lugar"], "clase", F.col("split") == "entrenamiento", smoothing=1.0)
    sums = {r.valor: r.s for r in enc.groupBy("valor").agg(F.sum("tasa").alias("s")).collect()}
    assert all(abs(v - 1.0) < 1e-12 for v in sums.values()) and set(sums) == {"a", "b", "c"}
    a_x = enc.filter("valor = 'a' AND clase = 'x'").first().tasa
    assert a_x == pytest.approx((2 + 1.0 * 3 / 6) / (3 + 1.0))


def test_rebalance_moves_classes_towards_target(spark):
    rows = [(i, "grande") for i in range(900)] + [(1000 + i, "chica") for i in range(30)]
    df = spark.createDataFrame(rows, "id long, clase string")
    out = features.rebalance(df, "clase", "id", target=300)
    counts = {r.clase: r.n for r in out.groupBy("clase").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert 240 <= counts["grande"] <= 360 and counts["chica"] == 300
    assert out.filter("copia < 1").count() == 0


def test_pacf_on_real_series_matches_local_recursion(spark, mid_dir):
    from cuadrante.plans.timeseries import city_series
    s = city_series(spark, mid_dir, fill=True)
    r = diagnostics.acf(s, y="total_delitos", nlags=50).orderBy("lag").collect()
    want = diagnostics.durbin_levinson(np.array([x.acf for x in r]))
    got = diagnostics.pacf(s, y="total_delitos", nlags=50).orderBy("lag").collect()
    assert [g.lag for g in got] == list(range(1, 51))
    assert np.allclose([g.pacf for g in got], want, atol=1e-12)


def test_keyed_pacf_equals_single_runs(spark):
    rng = np.random.default_rng(11)
    rows = []
    for k, a in (("a", 0.5), ("b", -0.3)):
        v = 0.0
        for t in range(300):
            v = a * v + rng.normal()
            rows.append((k, dt.date(2020, 1, 1) + dt.timedelta(days=t), float(v)))
    df = spark.createDataFrame(rows, "k string, fecha date, y double")
    keyed = {(r.k, r.lag): r.pacf for r in diagnostics.pacf(df, keys=["k"], y="y", nlags=8).collect()}
    for k in ("a", "b"):
        single = diagnostics.pacf(df.filter(F.col("k") == k).drop("k"), y="y", nlags=8).collect()
        for r in single:
            assert keyed[(k, r.lag)] == pytest.approx(r.pacf, abs=1e-12)

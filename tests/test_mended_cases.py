"""Missing categories, resampling after a seeded split, exact CSV text, short
series and quantiles of keys with few or no values."""

from __future__ import annotations

from pyspark.sql import functions as F

from cuadrante.operators import features, forecast, models, profile
from cuadrante.plans import forecasting, timeseries
from cuadrante.sources.tables import load_table


def test_rates_of_a_missing_value_sum_to_one(spark):
    rows = [(None, "a")] * 3 + [(None, "b")] * 2 + [("x", "a")] * 4
    df = spark.createDataFrame(rows, "lugar string, clase string")
    sums = features.target_encode(df, ["lugar"], "clase", F.lit(True)).groupBy("valor").agg(F.sum("tasa")).collect()
    assert len(sums) == 2 and all(abs(r[1] - 1) < 1e-9 for r in sums)


def test_resampling_is_independent_of_the_split(spark):
    rows = spark.range(20_000).withColumn("clase", F.when(F.col("id") % 10 == 0, "few").otherwise("many"))
    train = rows.filter(features.split_hash("id", 42) / F.lit(float(2 ** 32)) < 0.6)
    out = dict(features.rebalance(train, "clase", "id", target=1000).groupBy("clase").count().collect())
    assert abs(out["many"] - 1000) < 150 and abs(out["few"] - 1000) < 150


def test_short_series_are_forecast_beside_long_ones(spark):
    rows = spark.sql("""select k, date_add(date'2024-01-01', i) as fecha, 5 + i % 7 as n
                        from values ('long', 90), ('short', 10), ('one', 1) as t(k, days), lateral explode(sequence(0, days - 1)) as e(i)""")
    lags = [1, 2, 3, 4, 5, 6, 7, 14, 30]
    names = [f"lag_{k}" for k in lags] + ["rolling_mean_7", "rolling_std_7", "month"]
    train = spark.range(50).select("id", *[(F.col("id") % (i + 2)).cast("double").alias(c) for i, c in enumerate(names)])
    model = models.fit_regressor(train, names, "lag_1", "lineal")
    out = forecast.recursive_forecast(model, rows, ["k"], steps=3).groupBy("k").agg(
        F.count(F.when(~F.isnan("pronostico"), F.col("pronostico"))).alias("n")).collect()
    assert {tuple(r) for r in out} == {("long", 3), ("short", 3), ("one", 3)}


def test_quantiles_per_key(spark):
    rows = [("a", float(x)) for x in (1, 1, 2, 10)] + [(None, 3.0), ("b", None), ("b", float("nan"))]
    got = profile.quantiles(spark.createDataFrame(rows, "k string, x double"), "x", (0.25, 0.5, 1.0), ["k"])
    assert {tuple(r) for r in got.select("k", "p", "valor").collect()} == {
        ("a", 0.25, 1.0), ("a", 0.5, 1.5), ("a", 1.0, 10.0), (None, 0.25, 3.0), (None, 0.5, 3.0), (None, 1.0, 3.0),
        ("b", 0.25, None), ("b", 0.5, None), ("b", 1.0, None)}


def test_boroughs_with_short_series_keep_a_row_without_orders(spark, small_dir, tmp_path):
    rows = load_table(spark, small_dir, "carpetas")
    longest, short = [r[0] for r in rows.groupBy(timeseries.BOROUGH).count().na.drop().orderBy(F.desc("count")).limit(2).collect()]
    kept = (F.col(timeseries.BOROUGH) == longest) | ((F.col(timeseries.BOROUGH) == short) & F.col("fecha_hecho").between("2020-01-01", "2020-01-31"))
    rows.filter(kept).write.parquet(str(tmp_path / "carpetas.parquet"))
    load_table(spark, small_dir, "festivos").write.parquet(str(tmp_path / "festivos.parquet"))
    out = forecasting.arima_order_selection(spark, str(tmp_path)).collect()
    assert sum(r.elegido for r in out if r.alcaldia == longest) == 1
    assert [(r.p, r.q, r.elegido) for r in out if r.alcaldia == short] == [(None, None, None)]


def test_duplicates_are_grouped_without_their_wide_columns(spark):
    rows = [(1, None, "a", 0.0), (1, "a", None, 0.0), (1, "a", None, -0.0), (1, "a", None, float("nan")), (1, "a", None, float("nan")), (1, None, None, None)]
    df = spark.createDataFrame(rows, "id int, x string, y string, z double")
    groups = profile.duplicate_groups(df, ["id"])
    assert groups.columns == ["id", "veces"]
    assert sorted(r["veces"] for r in groups.collect()) == [1, 1, 2, 2]
    whole = profile.completeness(df).first()
    assert (whole["filas"], whole["filas_distintas"], whole["celdas_nulas"], whole["columnas_con_nulos"]) == (6, 4, 8, 3)

"""Daily forecasting jobs: regressors on lagged counts, the tuned boosted
forecaster and its report, recursive and seasonal per-borough forecasts,
tuning, early stopping, learning curves, cross-validation, saved models and
the next-day sequence forecaster.

Training is always on days before the test start; choices (model kind,
settings, stopping) use validation days only."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadrante.operators import boosting, diagnostics, forecast as FC, metrics as M, models as MD, series as S
from cuadrante.operators.features import minmax_bounds, minmax_inverse, minmax_scale
from cuadrante.plans.timeseries import borough_series, city_series, supervised_table, usable_series
from cuadrante.session import cut_lineage, scratch_path
from cuadrante.sources.models import load_model, save_model
from cuadrante.sources.results import log_run, log_trials
from cuadrante.sources.tables import load_table

TEST_START = "2024-01-01"
VALID_START = "2023-01-01"
LAGS = ["lag_1", "lag_2", "lag_3", "lag_4", "lag_5", "lag_6", "lag_7", "lag_14", "lag_30"]
# Base daily features (16), with the holiday flag (17), and the report's
# set without the 30-day mean and the day of month (15).
FEATURES_16 = LAGS + ["rolling_mean_7", "rolling_std_7", "rolling_mean_30", "day_of_week",
                      "day_of_month", "month", "is_weekend"]
FEATURES_17 = FEATURES_16 + ["is_holiday"]
FEATURES_15 = [f for f in FEATURES_17 if f not in ("rolling_mean_30", "day_of_month")]
Y = "total_delitos"


def _before(day: str):
    return F.col("fecha") < F.lit(day).cast("date")


def _on_or_after(day: str):
    return F.col("fecha") >= F.lit(day).cast("date")


def _metrics(pred: DataFrame, y: str = Y, by=()) -> DataFrame:
    return M.regression_metrics(pred, y, "prediccion", list(by)).select(*by, "mae", "rmse", "r2", "mape")


# ---------------------------------------------------------------- regressors

def daily_forecast_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares, forest and boosted regressors on the 16 daily features:
    test errors per model.  Also writes the feature table, logs metrics per
    model and split, and forecasts 12 days with the model of best
    validation R² (fitted before 2023, validated on 2023)."""
    folder = scratch_path(spark, "regresores_diarios")
    table = supervised_table(spark, data_dir, holidays=False)
    table.write.mode("overwrite").parquet(f"{folder}/tabla")
    table = spark.read.parquet(f"{folder}/tabla")
    train, test = table.filter(_before(TEST_START)), table.filter(_on_or_after(TEST_START))
    fit_part, valid = train.filter(_before(VALID_START)), train.filter(_on_or_after(VALID_START))
    results, best, models = [], None, {}
    for kind in ("lineal", "bosque", "gbt"):
        model = MD.fit_regressor(train, FEATURES_16, Y, kind)
        models[kind] = model
        val_r2 = _metrics(MD.predict(MD.fit_regressor(fit_part, FEATURES_16, Y, kind), valid)).first().r2
        if val_r2 is not None and (best is None or val_r2 > best[1]):
            best = (kind, val_r2)
        scored = MD.predict(model, table).withColumn(
            "split", F.when(_on_or_after(TEST_START), "prueba").otherwise("entrenamiento"))
        per_split = _metrics(scored, by=["split"])
        log_run(per_split, kind, "pronostico", split_col="split")
        results.append(_metrics(MD.predict(model, test)).select(F.lit(kind).alias("modelo"), "*"))
    if best is not None:
        fc = FC.recursive_forecast(models[best[0]], city_series(spark, data_dir), ds="fecha", y=Y, steps=12,
                                   calendar=None)
        fc.write.mode("overwrite").parquet(f"{folder}/pronostico")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def _report_model(spark: SparkSession, data_dir: str):
    table = cut_lineage(supervised_table(spark, data_dir, holidays=True, day_of_month=False, mean_30=False))
    return table, boosting.fit_boosted(table.filter(_before(TEST_START)), FEATURES_15, Y, "fecha", rounds=800, depth=6,
                                       rate=0.02, row_share=0.6, column_share=0.9)


def daily_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned boosted forecaster (800 rounds) on 15 daily features with
    holidays: the 12 days after the series ends.  Also writes the report's
    tables: test metrics, residual summary, autocorrelation, decomposition,
    importances and the forecast appended to the history."""
    folder = scratch_path(spark, "reporte_pronostico")
    table, model = _report_model(spark, data_dir)
    cal = load_table(spark, data_dir, "festivos")
    series = cut_lineage(city_series(spark, data_dir))
    fc = FC.recursive_forecast(model, series, ds="fecha", y=Y, steps=12, means=(7,), day_of_month=False,
                               calendar=cal)
    test = MD.predict(model, table.filter(_on_or_after(TEST_START)))
    _metrics(test).write.mode("overwrite").parquet(f"{folder}/metricas")
    M.residual_summary(test, Y, "prediccion").write.mode("overwrite").parquet(f"{folder}/residuos")
    filled = city_series(spark, data_dir, fill=True)
    diagnostics.acf(filled, y=Y, nlags=50).drop("_n").write.mode("overwrite").parquet(f"{folder}/acf")
    diagnostics.decompose(filled, y=Y).write.mode("overwrite").parquet(f"{folder}/descomposicion")
    MD.rank_importance(spark, model.importance()).write.mode("overwrite").parquet(f"{folder}/importancia")
    history = series.select("fecha", F.col(Y).cast("double").alias("real"))
    history.unionByName(fc.select("fecha", "pronostico"), allowMissingColumns=True) \
           .write.mode("overwrite").parquet(f"{folder}/historia_pronostico")
    return fc.select("fecha", "pronostico")


# ----------------------------------------------------------- many series

def borough_supervised(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = load_table(spark, data_dir, "festivos")
    return S.supervised_features(borough_series(spark, data_dir), keys=["alcaldia"], ds="fecha", y="n",
                                 calendar=cal)


def per_borough_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted regressor pooled over all boroughs, then 12 recursive
    days for every borough at once."""
    table = borough_supervised(spark, data_dir)
    model = MD.fit_regressor(table.filter(_before(TEST_START)), FEATURES_17, "n", "gbt")
    fc = FC.recursive_forecast(model, borough_series(spark, data_dir), keys=["alcaldia"], ds="fecha", y="n",
                               steps=12, calendar=load_table(spark, data_dir, "festivos"))
    return fc.select("alcaldia", "fecha", F.col("paso").cast("int"), "pronostico")


SAR_LAGS = (1, 2, 7, 14)
SAR_EXOG = ("is_holiday", "is_weekend")


def _borough_with_exog(spark: SparkSession, data_dir: str) -> DataFrame:
    s = borough_series(spark, data_dir)
    s = S.holiday_flags(s, load_table(spark, data_dir, "festivos"))
    return s.withColumn("is_weekend", F.dayofweek("fecha").isin(1, 7).cast("int"))


def per_borough_seasonal_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly seasonal autoregression on (1 − B)(1 − B⁷) counts with holiday
    and weekend inputs, fitted per borough before 2024 and forecast over
    its whole 2024 span at once."""
    s = _borough_with_exog(spark, data_dir)
    design = FC.seasonal_design(s, ["alcaldia"], "fecha", "n", SAR_EXOG, ar=(1, 2), sar=(7, 14))
    coefs = FC.fit_seasonal_ar(design, ["alcaldia"], SAR_EXOG, SAR_LAGS, _before(TEST_START))
    return FC.forecast_seasonal_ar(s, coefs, ["alcaldia"], "fecha", "n", SAR_EXOG, SAR_LAGS, TEST_START)


def seasonal_autoregression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-borough test errors of the seasonal autoregression."""
    f = per_borough_seasonal_autoregression(spark, data_dir).filter(F.col("pronostico").isNotNull())
    return M.regression_metrics(f.withColumnRenamed("pronostico", "prediccion"), "real", "prediccion",
                                ["alcaldia"]).select("alcaldia", "n", "mae", "rmse", "r2", "mape")


def arima_order_selection(spark: SparkSession, data_dir: str, max_p: int = 3, max_q: int = 3,
                          long_ar: int = 14) -> DataFrame:
    """Per borough, the (p, q) of an ARMA on the doubly differenced series
    with the lowest AIC.  Moving-average terms follow Hannan-Rissanen: a long
    autoregression gives residual estimates, then every (p, q) is a least
    squares fit on lagged values and lagged residuals.  All candidate fits
    share one grouped aggregate of normal-equation sums per (key, p, q).

    A borough whose series is too short for the long autoregression has one
    row without orders."""
    from pyspark.sql import Window
    every = _borough_with_exog(spark, data_dir)
    s = every.filter(_before(TEST_START))
    lags = tuple(range(1, long_ar + 1))
    design = FC.seasonal_design(s, ["alcaldia"], "fecha", "n", (), ar=lags, sar=())
    coefs = FC.fit_seasonal_ar(design, ["alcaldia"], (), lags, F.lit(True))
    fitted = design.join(coefs, "alcaldia")
    pred = sum((F.col(f"b_{i}") * F.col(f"_z{k}") for i, k in enumerate(lags)), F.lit(0.0))
    w = Window.partitionBy("alcaldia").orderBy("fecha")
    res = fitted.select("alcaldia", "fecha", "_z", (F.col("_z") - pred).alias("_e"))
    res = res.select("alcaldia", "fecha", "_z", *[F.lag("_z", k).over(w).alias(f"_z{k}") for k in range(1, max_p + 1)],
                     *[F.lag("_e", k).over(w).alias(f"_e{k}") for k in range(1, max_q + 1)])
    res = res.na.drop()
    regs = [f"_z{k}" for k in range(1, max_p + 1)] + [f"_e{k}" for k in range(1, max_q + 1)]
    sums = [F.count(F.lit(1)).alias("_n"), F.sum(F.col("_z") * F.col("_z")).alias("zz")]
    for i, a in enumerate(regs):
        sums.append(F.sum(F.col(a) * F.col("_z")).alias(f"xy_{i}"))
        for j, b in enumerate(regs):
            if j >= i:
                sums.append(F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}"))
    moments = res.groupBy("alcaldia").agg(*sums)
    orders = [(p, q) for p in range(max_p + 1) for q in range(max_q + 1)]
    import numpy as np
    import pandas as pd

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf.iloc[0]
        n = float(r["_n"])
        out = []
        for p, q in orders:
            idx = list(range(p)) + [max_p + j for j in range(q)]
            if idx:
                xx = np.array([[r[f"xx_{min(a, b)}_{max(a, b)}"] for b in idx] for a in idx])
                xy = np.array([r[f"xy_{a}"] for a in idx])
                beta = np.linalg.lstsq(xx, xy, rcond=None)[0]
                rss = r["zz"] - 2 * beta @ xy + beta @ xx @ beta
            else:
                rss = r["zz"]
            aic = n * np.log(max(rss, 1e-12) / n) + 2 * (p + q + 1) if n > 0 else np.nan
            out.append((p, q, float(aic)))
        best = min(out, key=lambda t: (t[2], t[0] + t[1], t[0]))
        return pd.DataFrame([{"alcaldia": r["alcaldia"], "p": p, "q": q, "aic": a, "elegido": (p, q) == best[:2],
                              "n": int(n)} for p, q, a in out])

    chosen = moments.groupBy("alcaldia").applyInPandas(
        choose, "alcaldia string, p int, q int, aic double, elegido boolean, n bigint")
    return every.select("alcaldia").distinct().join(chosen, "alcaldia", "left").select(chosen.columns)


# ------------------------------------------------------- model selection

def _daily_17(spark: SparkSession, data_dir: str) -> DataFrame:
    return supervised_table(spark, data_dir, holidays=True)


def _tuned_model(table: DataFrame, trials: int) -> tuple[DataFrame, boosting.BoostedTrees]:
    """The trials of a search that learns before 2023 and scores on 2023, and
    the best setting fitted on both. Every trial is logged as a run."""
    spark, past = table.sparkSession, table.filter(_before(TEST_START))
    tried = boosting.search_settings(past, FEATURES_17, Y, "fecha", _before(VALID_START), trials)
    log_trials(tried, "trial", "gbt_busqueda", "pronostico")
    best = tried.orderBy(F.desc("mejor"), "trial").first()
    model = boosting.fit_boosted(past, FEATURES_17, Y, "fecha", best.rondas, best.profundidad, best.tasa,
                                 best.fraccion_filas, best.fraccion_columnas)
    model.save(scratch_path(spark, "gbt_ajustado"))
    return tried, model


def gbt_hyperparameter_search(spark: SparkSession, data_dir: str, trials: int = 100) -> DataFrame:
    """Seeded random search of boosted-tree settings scored on 2023 validation
    days (training before 2023); test days are not touched. Also logs the trials
    and saves the best setting's model, refitted on all days before 2024."""
    return _tuned_model(cut_lineage(_daily_17(spark, data_dir)), trials)[0]


def daily_forecast_comparison(spark: SparkSession, data_dir: str, trials: int = 100) -> DataFrame:
    """Tuned boosted trees, the seasonal autoregression and a scaled-target
    regressor compared on 2024 daily counts. Each model's errors are logged."""
    t = cut_lineage(_daily_17(spark, data_dir))
    train, test = t.filter(_before(TEST_START)), t.filter(_on_or_after(TEST_START))
    s = city_series(spark, data_dir, fill=True).withColumnRenamed(Y, "n")
    s = S.holiday_flags(s, load_table(spark, data_dir, "festivos")).withColumn(
        "is_weekend", F.dayofweek("fecha").isin(1, 7).cast("int"))
    s = cut_lineage(s)
    design = FC.seasonal_design(s, [], "fecha", "n", SAR_EXOG, ar=(1, 2), sar=(7, 14))
    coefs = FC.fit_seasonal_ar(design, [], SAR_EXOG, SAR_LAGS, _before(TEST_START))
    sar = FC.forecast_seasonal_ar(s, coefs, [], "fecha", "n", SAR_EXOG, SAR_LAGS, TEST_START)
    forecasts = {"gbt_ajustado": MD.predict(_tuned_model(t, trials)[1], test).withColumnRenamed(Y, "real"),
                 "estacional": sar.withColumnRenamed("pronostico", "prediccion"),
                 "escalado": _scaled_target_predictions(train, test).withColumnRenamed(Y, "real")}
    every = reduce(DataFrame.unionByName, [f.select(F.lit(name).alias("modelo"), "real", "prediccion")
                                           for name, f in forecasts.items()])
    errors = cut_lineage(_metrics(every, "real", ["modelo"]))
    for name in forecasts:
        log_run(errors.filter(F.col("modelo") == name).drop("modelo"), name, "pronostico")
    return errors


def _scaled_target_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    """Min-max scale features and target on training days, fit a boosted
    regressor on the scaled values and map predictions back."""
    cols = FEATURES_17 + [Y]
    stats = train.agg(*[F.min(c).alias(f"_lo_{c}") for c in cols], *[F.max(c).alias(f"_hi_{c}") for c in cols])
    def scale(df):
        j = df.crossJoin(F.broadcast(stats))
        return j.select("fecha", Y, "_lo_" + Y, "_hi_" + Y, *[
            F.when(F.col(f"_hi_{c}") == F.col(f"_lo_{c}"), 0.0)
             .otherwise((F.col(c) - F.col(f"_lo_{c}")) / (F.col(f"_hi_{c}") - F.col(f"_lo_{c}"))).alias(f"s_{c}")
            for c in cols])
    str_, ste = scale(train), scale(test)
    model = MD.fit_regressor(str_, [f"s_{c}" for c in FEATURES_17], f"s_{Y}", "gbt")
    p = MD.predict(model, ste, "_ps")
    return p.withColumn("prediccion", F.col("_lo_" + Y) + F.col("_ps") * (F.col("_hi_" + Y) - F.col("_lo_" + Y)))


def early_stopping_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosting stopped once 2023 validation loss has not improved for 10
    rounds (at most 800); errors of the kept model."""
    t = _daily_17(spark, data_dir)
    train = t.filter(_before(VALID_START))
    valid = t.filter(_on_or_after(VALID_START) & _before(TEST_START))
    test = t.filter(_on_or_after(TEST_START))
    params = dict(maxDepth=3, stepSize=0.1)
    _, stop, best, _ = MD.fit_gbt_early_stopping(train, valid, FEATURES_17, Y, patience=10, max_rounds=800,
                                                 **params)
    kept = MD.fit_regressor(train, FEATURES_17, Y, estimator=GBTRegressor(maxIter=stop, seed=42, **params))
    v = M.regression_metrics(MD.predict(kept, valid), Y, "prediccion").first()
    te = M.regression_metrics(MD.predict(kept, test), Y, "prediccion").first()
    return spark.createDataFrame([(stop, best, v.mae, te.mae, te.r2)],
                                 "rondas int, mejor_ronda int, mae_validacion double, mae_prueba double, "
                                 "r2_prueba double")


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 features of the 30-round boosted forecaster by impurity gain."""
    t = _daily_17(spark, data_dir)
    model = MD.fit_regressor(t.filter(_before(TEST_START)), FEATURES_17, Y, "gbt")
    return MD.tree_importance(model, FEATURES_17, 15, spark)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation MSE after each of 100 boosting rounds."""
    t = _daily_17(spark, data_dir)
    train = t.filter(_before(VALID_START))
    valid = t.filter(_on_or_after(VALID_START) & _before(TEST_START))
    model = MD.fit_regressor(train, FEATURES_17, Y, estimator=GBTRegressor(maxIter=100, maxDepth=3, seed=42))
    return MD.learning_curve(model, train, valid, Y)


def regressor_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold cross-validation over training days only (folds are
    whole years) for a linear and a boosted regressor grid; mean RMSE per
    setting and the chosen one per model."""
    t = _daily_17(spark, data_dir).filter(_before(TEST_START))
    data = t.withColumn("label", F.col(Y).cast("double")).withColumn(
        "fold", F.pmod(F.year("fecha"), F.lit(3)).cast("int"))
    evaluator = RegressionEvaluator(metricName="rmse")
    rows = []
    data = data.cache()
    try:
        for name, est, grid in (
            ("lineal", LinearRegression(), ParamGridBuilder().addGrid(LinearRegression.regParam, [0.0, 0.1, 1.0]).build()),
            ("gbt", GBTRegressor(seed=42, maxIter=30),
             ParamGridBuilder().addGrid(GBTRegressor.maxDepth, [2, 3]).build()),
        ):
            pipe = MD.regression_pipeline(FEATURES_17, est, scale=(name == "lineal"))
            grid_p = [{pipe.getStages()[-1].getParam(p.name): v for p, v in g.items()} for g in grid]
            cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid_p, evaluator=evaluator, foldCol="fold",
                                parallelism=4, seed=42)
            m = cv.fit(data)
            best = int(min(range(len(m.avgMetrics)), key=lambda i: m.avgMetrics[i]))
            for i, (g, v) in enumerate(zip(grid_p, m.avgMetrics)):
                desc = ", ".join(f"{p.name}={val}" for p, val in g.items())
                rows.append((name, desc, float(v), i == best))
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "modelo string, parametros string, rmse_medio double, elegido boolean")


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload in a fresh session and score every day in bulk."""
    t = _daily_17(spark, data_dir)
    model = MD.fit_regressor(t.filter(_before(TEST_START)), FEATURES_17, Y, "gbt")
    path = scratch_path(spark, "modelo_diario")
    save_model(model, path)
    other = spark.newSession()
    reloaded = load_model(path)
    t2 = supervised_table(other, data_dir, holidays=True)
    new = MD.predict(reloaded, t2).select("fecha", F.col(Y).alias("real"), "prediccion")
    old = MD.predict(model, t).select("fecha", F.col("prediccion").alias("prediccion_original"))
    return new.join(old, "fecha").select("fecha", "real", "prediccion", "prediccion_original")


def monthly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors, month by month from January 2024, of a boosted forecaster
    refitted each month on all earlier days, and of one fitted once on the days
    before 2024.  Saves every month's model and logs every refit as a run."""
    folder = scratch_path(spark, "reentrenamiento")
    t = cut_lineage(_daily_17(spark, data_dir))
    month = F.trunc("fecha", "month")
    months = [r[0] for r in t.filter(_on_or_after(TEST_START)).select(month).distinct().orderBy(month).collect()]
    past = t.filter(_before(TEST_START))

    def refit(first):
        train, days = t.filter(_before(str(first))), t.filter(month == F.lit(first))
        model = MD.fit_regressor(train, FEATURES_17, Y, "gbt")
        save_model(model, f"{folder}/{first:%Y-%m}")
        error = MD.predict(model, days).agg(F.count(F.lit(1)), F.avg(F.abs(F.col(Y) - F.col("prediccion")))).first()
        return first, train.count(), *error

    # The fits are small and independent, so they run side by side.
    with ThreadPoolExecutor(8) as pool:
        fixed = pool.submit(MD.fit_regressor, past, FEATURES_17, Y, "gbt")
        refits = list(pool.map(refit, months))
        scored = MD.predict(fixed.result(), t.filter(_on_or_after(TEST_START)))
    kept = {r[0]: r[1] for r in scored.groupBy(month).agg(F.avg(F.abs(F.col(Y) - F.col("prediccion")))).collect()}
    rows = [(*r, kept[r[0]]) for r in refits]
    for r in rows:
        log_run(spark.createDataFrame([r[1:4]], "dias_entrenamiento long, dias long, mae double"), "gbt_mensual", "pronostico")
    out = spark.createDataFrame(rows, "mes date, dias_entrenamiento long, dias long, mae_reentrenado double, mae_fijo double")
    return out.withColumn("mejora", 100 * F.try_divide(F.col("mae_fijo") - F.col("mae_reentrenado"), F.col("mae_fijo")))


# ---------------------------------------------------------- sequences

def log_sequence_forecaster(spark: SparkSession, data_dir: str, kind: str = "bosque", log: str | None = None) -> tuple[DataFrame, int]:
    """A regressor (``bosque``, a forest, or ``lineal``, ridge regression) on
    the previous 30 min-max scaled daily counts.  Bounds come from the first
    70% of days and samples are split 70/15/15 in time order.  Returns the
    test-day predictions in original units and the run's number, and writes
    the model, its bounds, and the residuals' summary and histogram."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import RandomForestRegressor

    folder = scratch_path(spark, "secuencial")
    s = S.chrono_split(usable_series(spark, data_dir), fractions=(0.7, 0.0), split="_part")
    train_days = F.col("_part") == "entrenamiento"
    scaled = minmax_scale(s, Y, "_ys", fit_filter=train_days, keep_bounds=True)
    bounds = minmax_bounds(s, Y, fit_filter=train_days)
    seq = S.make_sequences(scaled, ds="fecha", y="_ys", length=30, window="_win", label="_next")
    seq = S.chrono_split(seq).join(s.select("fecha", Y), "fecha")
    data = seq.withColumn("v", array_to_vector("_win"))
    columns = dict(featuresCol="v", labelCol="_next")
    est = (RandomForestRegressor(numTrees=100, maxDepth=6, seed=42, **columns) if kind == "bosque"
           else LinearRegression(regParam=0.01, **columns))
    train = data.filter(F.col("split") == "entrenamiento").cache()
    model = est.fit(train)
    train.unpersist()
    model.write().overwrite().save(f"{folder}/modelo")
    bounds.write.mode("overwrite").parquet(f"{folder}/escalador")
    test = model.transform(data.filter(F.col("split") == "prueba")).crossJoin(F.broadcast(bounds))
    test = minmax_inverse(test.withColumnRenamed("prediction", "_ps"), "_ps", "pronostico")
    out = test.select("fecha", F.col(Y).alias("real"), "pronostico",
                      (F.col(Y) - F.col("pronostico")).alias("error"))
    scored = out.withColumnRenamed("pronostico", "prediccion")
    M.residual_summary(scored, "real", "prediccion").write.mode("overwrite").parquet(f"{folder}/residuos")
    M.histogram(scored.select(F.col("error")), "error", 50).write.mode("overwrite").parquet(f"{folder}/histograma")
    m = M.regression_metrics(scored, "real", "prediccion")
    return out, log_run(m.select("mae", "rmse", "r2", "mape"), f"secuencial_{kind}", "pronostico", log)


def next_day_sequence_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test day's count forecast from the 30 days before it."""
    return log_sequence_forecaster(spark, data_dir)[0]

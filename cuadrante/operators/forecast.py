"""Forecasting many series at once: recursive multi-step forecasts and a
weekly seasonal autoregression fitted by least squares per key.

Recursive forecasting keeps one state row per key holding its latest values
as an array; each step derives that day's features from the array, scores
all keys with one ``transform`` and appends the predictions.  The state is
checkpointed after every step, so the plan does not grow with the horizon.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadrante.functions.calendar import is_weekend
from cuadrante.operators.joins import bounded_broadcast
from cuadrante.session import cut_lineage


def _last(h: Column, n: int) -> Column:
    """The last ``n`` values, or all of a shorter history."""
    return F.slice(h, F.greatest(F.lit(1), F.size(h) - n + 1), F.lit(n))


def _arr_mean(h: Column, n: int) -> Column:
    part = _last(h, n)
    return F.aggregate(part, F.lit(0.0), lambda a, x: a + x) / F.size(part)


def _arr_std(h: Column, n: int) -> Column:
    part = _last(h, n)
    m = F.aggregate(part, F.lit(0.0), lambda a, x: a + x) / F.size(part)
    ss = F.aggregate(part, F.lit(0.0), lambda a, x: a + (x - m) * (x - m))
    return F.coalesce(F.sqrt(F.try_divide(ss, F.size(part) - 1)), F.lit(0.0))


def history_state(series: DataFrame, keys: Sequence[str], ds: str, y: str, length: int = 30) -> DataFrame:
    """Per key: its last day and an array of its last ``length`` values
    (oldest first).  Only each key's last ``length`` rows are kept before
    they are gathered, so the arrays are built once per key, not per row."""
    wd = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(F.col(ds).desc())
    last = series.select(*keys, ds, F.col(y).cast("double").alias("_y"), F.row_number().over(wd).alias("_rd")) \
                 .filter(F.col("_rd") <= length)
    pairs = F.sort_array(F.collect_list(F.struct(F.col(ds).alias("d"), F.col("_y").alias("v"))))
    return last.groupBy(*keys).agg(F.max(ds).alias(ds), pairs.alias("_p")) \
               .select(*keys, ds, F.transform("_p", lambda x: x["v"]).alias("_h"))


def step_features(state: DataFrame, ds: str, lags: Sequence[int], means: Sequence[int], stds: Sequence[int],
                  day_of_month: bool, calendar: DataFrame | None) -> DataFrame:
    """Features of the day after each key's last day, from its history,
    defined exactly as in the supervised table.  Histories shorter than a lag
    use their mean for it."""
    day = F.date_add(F.col(ds), 1)
    cols = [F.coalesce(F.try_element_at("_h", F.lit(-k)), _arr_mean(F.col("_h"), k)).alias(f"lag_{k}") for k in lags]
    cols += [_arr_mean(F.col("_h"), n).alias(f"rolling_mean_{n}") for n in means]
    cols += [_arr_std(F.col("_h"), n).alias(f"rolling_std_{n}") for n in stds]
    out = state.select("*", day.alias("_next"), *cols)
    out = out.withColumn("day_of_week", F.dayofweek("_next"))
    if day_of_month:
        out = out.withColumn("day_of_month", F.dayofmonth("_next"))
    out = out.withColumn("month", F.month("_next")).withColumn("is_weekend", is_weekend("_next"))
    if calendar is not None:
        cal = bounded_broadcast(calendar.select(F.col("fecha").alias("_hday")).distinct())
        out = out.join(cal, out["_next"] == cal["_hday"], "left") \
                 .withColumn("is_holiday", F.col("_hday").isNotNull().cast("int")).drop("_hday")
    return out


def recursive_forecast(model: PipelineModel, series: DataFrame, keys: Sequence[str] = (), ds: str = "fecha",
                       y: str = "n", steps: int = 12, lags: Sequence[int] = (1, 2, 3, 4, 5, 6, 7, 14, 30),
                       means: Sequence[int] = (7, 30), stds: Sequence[int] = (7,), day_of_month: bool = True,
                       calendar: DataFrame | None = None, name: str = "pronostico") -> DataFrame:
    """Forecast ``steps`` days past each key's last day, feeding every
    prediction (floored at 0, counts cannot be negative) back as history."""
    length = max([*lags, *means, *stds])
    state = cut_lineage(history_state(series, keys, ds, y, length))
    outputs = []
    for step in range(1, steps + 1):
        feats = step_features(state, ds, lags, means, stds, day_of_month, calendar)
        scored = model.transform(feats)
        pred = F.greatest(F.col("prediction"), F.lit(0.0))
        nxt = scored.select(*keys, F.col("_next").alias(ds),
                            _last(F.concat("_h", F.array(pred)), length).alias("_h"),
                            pred.alias(name))
        state = cut_lineage(nxt)
        outputs.append(state.select(*keys, ds, F.lit(step).alias("paso"), name))
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out


# ------------------------------------------------------ seasonal autoregression

def seasonal_design(series: DataFrame, keys: Sequence[str], ds: str, y: str, exog: Sequence[str],
                    season: int = 7, ar: Sequence[int] = (1, 2), sar: Sequence[int] = (7,)) -> DataFrame:
    """z_t = (1 − B)(1 − B^s) y_t with its AR and seasonal-AR lags and the
    same differences of the exogenous inputs, per key."""
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(ds)
    def diff2(c):
        c = F.col(c).cast("double")
        return c - F.lag(c, 1).over(w) - F.lag(c, season).over(w) + F.lag(c, season + 1).over(w)
    d = series.select(*keys, ds, y, *exog, diff2(y).alias("_z"), *[diff2(e).alias(f"_d_{e}") for e in exog])
    lags = sorted(set(ar) | set(sar))
    return d.select("*", *[F.lag("_z", k).over(w).alias(f"_z{k}") for k in lags])


def fit_seasonal_ar(design: DataFrame, keys: Sequence[str], exog: Sequence[str], lags: Sequence[int],
                    fit_filter: Column, ridge: float = 1e-6, min_rows: int = 60) -> DataFrame:
    """Least-squares coefficients per key from the normal equations.

    XᵀX and Xᵀz are summed per key by a grouped aggregate (combined before
    the shuffle), then each key's small system is solved in a grouped pandas
    function; keys with fewer than ``min_rows`` usable rows get no fit."""
    regs = [f"_z{k}" for k in lags] + [f"_d_{e}" for e in exog]
    rows = design.filter(fit_filter).na.drop(subset=["_z", *regs])
    sums = [F.count(F.lit(1)).alias("_n")]
    for i, a in enumerate(regs):
        sums.append(F.sum(F.col(a) * F.col("_z")).alias(f"xy_{i}"))
        for j, b in enumerate(regs):
            if j >= i:
                sums.append(F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}"))
    moments = rows.groupBy(*keys).agg(*sums)
    p = len(regs)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in moments.schema.fields if f.name in keys)
    schema = (key_schema + ", " if key_schema else "") + ", ".join(f"b_{i} double" for i in range(p)) + ", _n bigint"

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf.iloc[0]
        out = {k: [r[k]] for k in keys}
        n = int(r["_n"])
        coef = [np.nan] * p
        if n >= min_rows:
            xx = np.zeros((p, p))
            for i in range(p):
                for j in range(i, p):
                    xx[i, j] = xx[j, i] = r[f"xx_{i}_{j}"]
            xy = np.array([r[f"xy_{i}"] for i in range(p)])
            coef = np.linalg.solve(xx + ridge * max(1.0, np.trace(xx) / p) * np.eye(p), xy).tolist()
        for i in range(p):
            out[f"b_{i}"] = [float(coef[i])]
        out["_n"] = [n]
        return pd.DataFrame(out)

    grouped = moments.groupBy(*keys) if keys else moments.withColumn("_g", F.lit(0)).groupBy("_g")
    if not keys:
        return grouped.applyInPandas(lambda pdf: solve(pdf.drop(columns=["_g"])), schema)
    return grouped.applyInPandas(solve, schema)


def forecast_seasonal_ar(series: DataFrame, coefs: DataFrame, keys: Sequence[str], ds: str, y: str,
                         exog: Sequence[str], lags: Sequence[int], start: str, season: int = 7,
                         name: str = "pronostico") -> DataFrame:
    """Forecast every day from ``start`` to each key's last day in one go:
    the differenced series is extended with its own predictions (observed
    values after ``start`` are never used) and both differences are undone.

    Each key's horizon (its test days plus the last season + 1 training
    values) is one small group handed to a pandas function; the recursion is
    sequential by nature and bounded by the horizon, not by the data."""
    start_c = F.lit(start).cast("date")
    p = len(lags) + len(exog)
    ctx_w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(F.col(ds).desc())
    ctx = (series.filter(F.col(ds) < start_c).withColumn("_rd", F.row_number().over(ctx_w))
                 .filter(F.col("_rd") <= season + 1 + max(lags)).drop("_rd"))
    horizon = series.filter(F.col(ds) >= start_c)
    rows = ctx.withColumn("_fut", F.lit(False)).unionByName(horizon.withColumn("_fut", F.lit(True)))
    rows = rows.join(coefs, list(keys), "left") if keys else rows.crossJoin(coefs)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in series.schema.fields if f.name in keys)
    schema = (key_schema + ", " if key_schema else "") + f"{ds} date, real bigint, {name} double"
    max_lag = max(lags)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ds).reset_index(drop=True)
        fut = pdf["_fut"].to_numpy()
        b = np.array([pdf[f"b_{i}"].iloc[0] if f"b_{i}" in pdf else np.nan for i in range(p)], dtype=float)
        yv = pdf[y].to_numpy(dtype=float).copy()
        ex = [pdf[e].to_numpy(dtype=float) for e in exog]
        n_ctx = int((~fut).sum())
        preds = np.full(len(pdf), np.nan)
        ok = n_ctx >= season + 1 + max_lag and np.all(np.isfinite(b))
        if ok:
            z = np.full(len(pdf), np.nan)
            for t in range(season + 1, len(pdf)):
                z[t] = yv[t] - yv[t - 1] - yv[t - season] + yv[t - season - 1]
            for t in range(n_ctx, len(pdf)):
                x = [z[t - k] for k in lags]
                x += [e[t] - e[t - 1] - e[t - season] + e[t - season - 1] for e in ex]
                z[t] = float(np.dot(b, x))
                yv[t] = z[t] + yv[t - 1] + yv[t - season] - yv[t - season - 1]
                preds[t] = yv[t]
        out = pd.DataFrame({ds: pdf[ds], "real": pdf[y].astype("int64"), name: preds})
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[fut][[*keys, ds, "real", name]]

    if keys:
        out = rows.groupBy(*keys).applyInPandas(run, schema)
    else:
        out = rows.withColumn("_g", F.lit(0)).groupBy("_g").applyInPandas(lambda d: run(d.drop(columns=["_g"])), schema)
    # Keys that could not be fitted carry NaN out of pandas; report them as null.
    return out.withColumn(name, F.when(~F.isnan(name), F.col(name)))

"""Series diagnostics: additive decomposition, autocorrelation and partial
autocorrelation, for any number of keyed series at once.

Inputs are gap-filled series ``(keys…, ds, y)``; every window is
partitioned by the keys and every statistic is a grouped aggregate, so a
million series run as a million independent groups, all JVM-side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _w(keys: Sequence[str], ds: str):
    return Window.partitionBy(*keys).orderBy(ds) if keys else Window.orderBy(ds)


def _attach(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.join(stats, list(keys)) if keys else df.crossJoin(stats)


def decompose(series: DataFrame, keys: Sequence[str] = (), ds: str = "fecha", y: str = "y",
              period: int = 7) -> DataFrame:
    """Additive decomposition with a centred moving-average trend.

    Odd periods average the ``period`` values centred on t; even periods use
    ``period + 1`` values with half weights at both ends.  The trend is null
    where the window does not fit.  The seasonal term is the mean detrended
    value of each phase (t mod period), centred so it sums to 0 over a
    period; the residual is what remains."""
    w = _w(keys, ds)
    half = period // 2
    frame = w.rowsBetween(-half, half)
    if period % 2:
        trend = F.when(F.count(y).over(frame) == period, F.avg(y).over(frame))
    else:
        ends = F.lag(y, half).over(w) + F.lead(y, half).over(w)
        trend = F.when(F.count(y).over(frame) == period + 1,
                       (F.sum(y).over(frame) - 0.5 * ends) / period)
    base = series.select(*keys, ds, F.col(y).alias("y"),
                         (F.row_number().over(w) - 1).alias("_t"), trend.alias("tendencia"))
    base = base.withColumn("_phase", F.pmod(F.col("_t"), F.lit(period)))
    phase = (base.filter(F.col("tendencia").isNotNull())
                 .groupBy(*keys, "_phase").agg(F.avg(F.col("y") - F.col("tendencia")).alias("_pm")))
    centre = phase.groupBy(*keys).agg(F.avg("_pm").alias("_c"))
    seasonal = _attach(phase, centre, keys).select(*keys, "_phase", (F.col("_pm") - F.col("_c")).alias("estacional"))
    out = base.join(seasonal, [*keys, "_phase"], "left")
    return out.select(*keys, ds, "y", "tendencia", "estacional",
                      (F.col("y") - F.col("tendencia") - F.col("estacional")).alias("residuo"))


def acf(series: DataFrame, keys: Sequence[str] = (), ds: str = "fecha", y: str = "y",
        nlags: int = 50) -> DataFrame:
    """Sample autocorrelation r_1…r_nlags (denominator Σ(y − ȳ)²) with the
    Bartlett band 1.96·sqrt((1 + 2Σ_{j<k} r_j²)/n), per key."""
    stats = series.groupBy(*keys).agg(F.avg(y).alias("_mu"), F.count(F.lit(1)).alias("_n"))
    d = _attach(series, stats, keys).withColumn("_d", F.col(y) - F.col("_mu"))
    w = _w(keys, ds)
    lagged = d.select(*keys, "_n", "_d", *[(F.lag("_d", k).over(w) * F.col("_d")).alias(f"_p{k}")
                                          for k in range(1, nlags + 1)])
    sums = lagged.groupBy(*keys).agg(F.first("_n").alias("_n"), F.sum(F.col("_d") * F.col("_d")).alias("_den"),
                                     *[F.sum(f"_p{k}").alias(f"_s{k}") for k in range(1, nlags + 1)])
    long = sums.select(*keys, "_n", "_den", F.inline(F.array(*[
        F.struct(F.lit(k).alias("lag"), F.col(f"_s{k}").alias("_num")) for k in range(1, nlags + 1)])))
    long = long.withColumn("acf", F.try_divide(F.coalesce(F.col("_num"), F.lit(0.0)), F.col("_den")))
    wl = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("lag") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prior = F.coalesce(F.sum(F.col("acf") * F.col("acf")).over(wl), F.lit(0.0))
    return long.select(*keys, F.col("lag").cast("int").alias("lag"), "acf",
                       (1.96 * F.sqrt((1 + 2 * prior) / F.col("_n"))).alias("banda"), "_n")


def durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations φ_kk from autocorrelations r_1…r_K, for a
    single small array on one machine (the distributed version is
    :func:`pacf`)."""
    K = len(r)
    out = np.full(K, np.nan)
    phi = np.zeros(0)
    for k in range(1, K + 1):
        if k == 1:
            pk = r[0]
            phi = np.array([pk])
        else:
            num = r[k - 1] - np.dot(phi, r[k - 2::-1])
            den = 1.0 - np.dot(phi, r[:k - 1])
            pk = num / den if den != 0 else np.nan
            phi = np.append(phi - pk * phi[::-1], pk)
        out[k - 1] = pk
    return out


def pacf(series: DataFrame, keys: Sequence[str] = (), ds: str = "fecha", y: str = "y",
         nlags: int = 50) -> DataFrame:
    """Yule-Walker partial autocorrelation with band 1.96/√n per key.

    The autocorrelations come from :func:`acf` (grouped aggregates); each
    key's ``nlags`` values are gathered into one array and the
    Durbin-Levinson recursion runs JVM-side as an ``aggregate`` over the lag
    sequence, carrying the previous order's coefficients."""
    r = acf(series, keys, ds, y, nlags)
    arr = r.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("lag", "acf"))).alias("_s"),
                               F.first("_n").alias("_n"))
    arr = arr.withColumn("_r", F.transform("_s", lambda x: x["acf"]))
    rr = F.col("_r")
    add = lambda a, b: a + b

    def step(acc, k):
        phi = acc["phi"]
        js = F.sequence(F.lit(1), F.greatest(k - 1, F.lit(1)))
        num = F.element_at(rr, k) - F.aggregate(
            F.transform(js, lambda j: F.try_element_at(phi, j) * F.try_element_at(rr, k - j)), F.lit(0.0), add)
        den = 1 - F.aggregate(F.transform(js, lambda j: F.try_element_at(phi, j) * F.try_element_at(rr, j)),
                              F.lit(0.0), add)
        pk = F.when(k == 1, F.element_at(rr, 1)).otherwise(F.try_divide(num, den))
        grown = F.concat(F.transform(js, lambda j: F.try_element_at(phi, j) - pk * F.try_element_at(phi, k - j)),
                         F.array(pk))
        return F.struct(F.when(k == 1, F.array(pk)).otherwise(grown).alias("phi"),
                        F.concat(acc["out"], F.array(pk)).alias("out"))

    init = F.struct(F.array().cast("array<double>").alias("phi"), F.array().cast("array<double>").alias("out"))
    res = arr.select(*keys, "_n", F.aggregate(F.sequence(F.lit(1), F.size("_r")), init, step)["out"].alias("_p"))
    return res.select(*keys, F.posexplode("_p").alias("_i", "pacf"), "_n").select(
        *keys, (F.col("_i") + 1).cast("int").alias("lag"), "pacf",
        (F.lit(1.96) / F.sqrt(F.col("_n"))).alias("banda"))

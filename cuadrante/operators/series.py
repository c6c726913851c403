"""Daily series: counting, gap filling, lags, rolling statistics, windows.

A series is a long table ``(keys…, ds, y)``.  Every window is partitioned by
the keys, so many series are processed in parallel; only a keyless series
(one aggregated row per day) lands in a single partition, which stays small
because it holds one row per day, not per incident.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadrante.functions.calendar import is_weekend
from cuadrante.operators.joins import bounded_broadcast

DEFAULT_LAGS = (1, 2, 3, 4, 5, 6, 7, 14, 30)


def _w(keys: Sequence[str], ds: str):
    return Window.partitionBy(*keys).orderBy(ds) if keys else Window.orderBy(ds)


def to_series(df: DataFrame, ts: str, keys: Sequence[str] = (), ds: str = "fecha",
              y: str = "n") -> DataFrame:
    """Rows per (keys, day of ``ts``); days without rows are absent and rows
    with no date are not a day."""
    return (df.filter(F.col(ts).isNotNull()).groupBy(*keys, F.to_date(F.col(ts)).alias(ds))
              .agg(F.count(F.lit(1)).alias(y)))


def fill_gaps(series: DataFrame, keys: Sequence[str] = (), ds: str = "fecha",
              y: str = "n") -> DataFrame:
    """One row for every day from each key's first to last day; absent days
    get 0.  Each present day emits itself and the empty days up to the next
    present day (``lead`` over the key's aggregated days), so the counts are
    computed once and no calendar table is joined back."""
    w = Window.partitionBy(*keys).orderBy(ds) if keys else Window.orderBy(ds)
    nxt = F.lead(ds).over(w)
    upto = F.coalesce(F.date_sub(nxt, 1), F.col(ds))
    spans = series.select(*keys, ds, y, upto.alias("_upto"))
    days = spans.select(*keys, F.col(ds).alias("_d0"), y,
                        F.explode(F.sequence(F.col(ds), F.col("_upto"), F.expr("INTERVAL 1 DAY"))).alias(ds))
    return days.select(*keys, ds, F.when(F.col(ds) == F.col("_d0"), F.col(y)).otherwise(F.lit(0))
                       .cast("bigint").alias(y))


def add_lags(series: DataFrame, keys: Sequence[str] = (), ds: str = "fecha", y: str = "n",
             lags: Sequence[int] = DEFAULT_LAGS, prefix: str = "lag_") -> DataFrame:
    """Value k rows back for each k (rows, not calendar days, unless the
    series was gap filled)."""
    w = _w(keys, ds)
    return series.select("*", *[F.lag(y, k).over(w).alias(f"{prefix}{k}") for k in lags])


def rolling_exprs(keys: Sequence[str], ds: str, y: str,
                  means: Sequence[int] = (7, 30), stds: Sequence[int] = (7,)) -> dict[str, Column]:
    """Mean and sample deviation of the previous n values, current excluded."""
    w = _w(keys, ds)
    out = {}
    for n in means:
        out[f"rolling_mean_{n}"] = F.avg(y).over(w.rowsBetween(-n, -1))
    for n in stds:
        out[f"rolling_std_{n}"] = F.stddev_samp(y).over(w.rowsBetween(-n, -1))
    return out


def add_rolling(series: DataFrame, keys: Sequence[str] = (), ds: str = "fecha", y: str = "n",
                means: Sequence[int] = (7, 30), stds: Sequence[int] = (7,)) -> DataFrame:
    """Attach previous-n means and deviations (partial frames allowed)."""
    return series.withColumns(rolling_exprs(keys, ds, y, means, stds))


def moving_average(series: DataFrame, keys: Sequence[str] = (), ds: str = "fecha",
                   y: str = "n", n: int = 30, name: str | None = None) -> DataFrame:
    """Mean of this and the previous n−1 values; null until n values exist."""
    w = _w(keys, ds).rowsBetween(-(n - 1), 0)
    return series.withColumn(
        name or f"ma_{n}", F.when(F.count(y).over(w) == n, F.avg(y).over(w)))


def holiday_flags(days: DataFrame, calendar: DataFrame, ds: str = "fecha",
                  cal_date: str = "fecha", cal_name: str | None = "nombre",
                  flag: str = "is_holiday", name: str | None = None) -> DataFrame:
    """Left-join a holiday calendar on the day; flag 1 on a holiday."""
    cols = [F.col(cal_date).alias("_hday")]
    if cal_name and name:
        cols.append(F.col(cal_name).alias(name))
    cal = bounded_broadcast(calendar.select(*cols).dropDuplicates(["_hday"]))
    joined = days.join(cal, days[ds] == cal["_hday"], "left")
    return joined.withColumn(flag, F.col("_hday").isNotNull().cast("int")).drop("_hday")


def supervised_features(series: DataFrame, keys: Sequence[str] = (), ds: str = "fecha",
                        y: str = "n", lags: Sequence[int] = DEFAULT_LAGS,
                        means: Sequence[int] = (7, 30), stds: Sequence[int] = (7,),
                        calendar: DataFrame | None = None, day_of_month: bool = True,
                        drop_incomplete: bool = True) -> DataFrame:
    """Lags, previous-day rolling statistics, Sunday-first calendar columns,
    weekend and (with a calendar table) holiday flags, in one window pass;
    rows lacking any feature (the warm-up) are dropped."""
    w = _w(keys, ds)
    cols = [F.lag(y, k).over(w).alias(f"lag_{k}") for k in lags]
    cols += [c.alias(n) for n, c in rolling_exprs(keys, ds, y, means, stds).items()]
    cols.append(F.dayofweek(ds).alias("day_of_week"))
    if day_of_month:
        cols.append(F.dayofmonth(ds).alias("day_of_month"))
    cols += [F.month(ds).alias("month"), is_weekend(ds).alias("is_weekend")]
    out = series.select(*keys, ds, y, *cols)
    if calendar is not None:
        out = holiday_flags(out, calendar, ds=ds)
    feature_names = [c for c in out.columns if c not in (*keys, ds, y)]
    if drop_incomplete:
        out = out.na.drop(subset=feature_names)
    return out


def feature_columns(table: DataFrame, keys: Sequence[str] = (), ds: str = "fecha",
                    y: str = "n") -> list[str]:
    """Feature names of a supervised table, in column order."""
    return [c for c in table.columns if c not in (*keys, ds, y)]


def make_sequences(series: DataFrame, keys: Sequence[str] = (), ds: str = "fecha",
                   y: str = "n", length: int = 30, window: str = "ventana",
                   label: str = "siguiente") -> DataFrame:
    """Each run of ``length`` values with the following value as label,
    dated by the label's day; ``n − length`` samples per key."""
    w = _w(keys, ds)
    frame = w.rowsBetween(-length, -1)
    return (series.select(*keys, ds, F.collect_list(y).over(frame).alias(window),
                          F.col(y).alias(label))
                  .filter(F.size(window) == length))


def chrono_split(df: DataFrame, keys: Sequence[str] = (), ds: str = "fecha",
                 fractions: tuple[float, float] = (0.7, 0.15),
                 labels: tuple[str, str, str] = ("entrenamiento", "validacion", "prueba"),
                 split: str = "split") -> DataFrame:
    """First int(f1·m) rows of each key train, next int(f2·m) validate, the
    rest test."""
    rn = F.row_number().over(_w(keys, ds))
    m = F.count(F.lit(1)).over(Window.partitionBy(*keys)) if keys else F.count(F.lit(1)).over(Window.partitionBy())
    n_train = F.floor(m * F.lit(fractions[0]))
    n_val = F.floor(m * F.lit(fractions[1]))
    return (df.withColumn("_rn", rn).withColumn("_m", m)
              .withColumn(split, F.when(F.col("_rn") <= n_train.cast("bigint"), labels[0])
                          .when(F.col("_rn") <= (n_train + n_val).cast("bigint"), labels[1])
                          .otherwise(labels[2]))
              .drop("_rn", "_m"))


def last_n(series: DataFrame, keys: Sequence[str] = (), ds: str = "fecha", n: int = 30,
           order: str = "orden") -> DataFrame:
    """The latest n rows of each key, numbered 1 (oldest kept) … n."""
    wd = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(F.col(ds).desc())
    kept = series.withColumn("_rd", F.row_number().over(wd)).filter(F.col("_rd") <= n)
    wa = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(ds)
    return kept.withColumn(order, F.row_number().over(wa)).drop("_rd")


def series_by_category(df: DataFrame, ts: str, cat: str, ds: str = "fecha",
                       cat_name: str = "categoria", y: str = "n",
                       total: str = "total_delitos") -> DataFrame:
    """Day × category counts, zero-filled over every category and day seen,
    with each day's total (long form; ``pivot`` it for a wide table)."""
    counts = (df.filter(F.col(cat).isNotNull())
                .groupBy(F.to_date(F.col(ts)).alias(ds), F.col(cat).alias(cat_name))
                .agg(F.count(F.lit(1)).alias(y)))
    days = counts.groupBy(ds).agg(F.sum(y).alias(total))
    cats = counts.select(cat_name).distinct()
    grid = days.crossJoin(bounded_broadcast(cats))
    return (grid.join(counts, [ds, cat_name], "left")
                .select(ds, cat_name, F.coalesce(F.col(y), F.lit(0)).cast("bigint").alias(y),
                        F.col(total).cast("bigint").alias(total)))

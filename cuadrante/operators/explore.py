"""Trend, seasonality and ranking summaries over incident dates.

Counting happens first (one row per year, month or value), so every later
window or percentile works on small aggregated tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadrante.functions.calendar import day_name, month_name
from cuadrante.functions.numeric import pct, pct_diff
from cuadrante.operators.joins import keep_top
from cuadrante.operators.ranking import frequency_order


def count_table(df: DataFrame, cols: dict[str, "Column | str"]) -> DataFrame:
    """Rows per combination of a few low-cardinality columns, aggregated in
    one scan and checkpointed, so several summaries can be derived from the
    small result without reading the source again."""
    from cuadrante.session import cut_lineage
    exprs = [(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in cols.items()]
    return cut_lineage(df.groupBy(*exprs).agg(F.count(F.lit(1)).alias("n")))


def yearly_counts(df: DataFrame, ts: str, year: str = "anio") -> DataFrame:
    return df.groupBy(F.year(ts).alias(year)).agg(F.count(F.lit(1)).alias("n"))


def monthly_counts(df: DataFrame, ts: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per (keys, year, month) for months with rows."""
    return (df.groupBy(*keys, F.year(ts).alias("anio"), F.month(ts).alias("mes"))
              .agg(F.count(F.lit(1)).alias("n")))


def growth(series: DataFrame, order: str, value: str = "n", keys: Sequence[str] = (),
           name: str = "crecimiento") -> DataFrame:
    """Percent change on the previous row present; the first is null."""
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(order)
    return series.withColumn(name, pct_diff(F.col(value), F.lag(value).over(w)))


def yearly_trend(df: DataFrame, ts: str) -> DataFrame:
    """Rows per year with the change from the previous year present."""
    return growth(yearly_counts(df, ts), "anio")


def monthly_profile(df: DataFrame, ts: str) -> DataFrame:
    """Total rows per calendar month over all years, with Spanish names."""
    return (df.groupBy(F.month(ts).alias("mes")).agg(F.count(F.lit(1)).alias("n"))
              .select("mes", month_name("mes").alias("nombre"), "n"))


def weekday_profile(df: DataFrame, ts: str) -> DataFrame:
    """Total rows per weekday, Sunday = 1, with Spanish names."""
    return (df.groupBy(F.dayofweek(ts).alias("dia_semana")).agg(F.count(F.lit(1)).alias("n"))
              .select("dia_semana", day_name("dia_semana").alias("nombre"), "n"))


def month_year_matrix(df: DataFrame, ts: str) -> DataFrame:
    """Every month 1-12 of every year present; empty months are null.
    Long form (pivot on year for a heat map)."""
    counts = monthly_counts(df, ts)
    years = counts.select("anio").distinct()
    grid = years.select("anio", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("mes"))
    return grid.join(counts, ["anio", "mes"], "left").select("anio", "mes", "n")


def top_over_time(df: DataFrame, col: str, ts: str, k: int, name: str | None = None) -> DataFrame:
    """Yearly counts of the k most frequent non-null values of ``col``."""
    kept = keep_top(df.filter(F.col(col).isNotNull()), col, k)
    return (kept.groupBy(F.col(col).alias(name or col), F.year(ts).alias("anio"))
                .agg(F.count(F.lit(1)).alias("n")))


def top_crosstab(df: DataFrame, a: str, b: str, k: int = 10, a_name: str | None = None,
                 b_name: str | None = None, value: str = "casos") -> DataFrame:
    """Counts for every pair of the top-k values of ``a`` and of ``b``;
    missing pairs are 0.  One scan: the (a, b) pair counts are aggregated
    once, and both rankings and the grid (at most k×k rows) come from them."""
    a_name, b_name = a_name or a, b_name or b
    pairs = count_table(df, {a_name: a, b_name: b})
    def top(col):
        per = pairs.filter(F.col(col).isNotNull()).groupBy(col).agg(F.sum("n").alias("_t"))
        return per.orderBy(F.col("_t").desc(), F.col(col).asc()).limit(k).select(col)
    top_a, top_b = top(a_name), top(b_name)
    grid = top_a.crossJoin(top_b)
    kept = pairs.join(F.broadcast(top_a), a_name, "left_semi").join(F.broadcast(top_b), b_name, "left_semi")
    return (grid.join(kept, [a_name, b_name], "left")
                .select(a_name, b_name, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias(value)))


def yearly_variability(df: DataFrame, ts: str) -> DataFrame:
    """Per year: total, mean and sample deviation of monthly counts, their
    coefficient of variation and the deviation of the month number."""
    months = monthly_counts(df, ts).groupBy("anio").agg(
        F.sum("n").cast("bigint").alias("total"), F.avg("n").alias("media"),
        F.stddev_samp("n").alias("desviacion"))
    # The month-number deviation over rows follows from per-month counts:
    # sum n, sum n·m and sum n·m² give the weighted sample variance.
    mom = monthly_counts(df, ts).groupBy("anio").agg(
        F.sum("n").alias("_w"), F.sum(F.col("n") * F.col("mes")).alias("_s1"),
        F.sum(F.col("n") * F.col("mes") * F.col("mes")).alias("_s2"))
    var = F.try_divide(F.col("_s2") - F.col("_s1") * F.col("_s1") / F.col("_w"), F.col("_w") - 1)
    mom = mom.select("anio", F.sqrt(F.greatest(var, F.lit(0.0))).alias("std_mes"))
    return (months.join(mom, "anio")
                  .select("anio", "total", "media", "desviacion",
                          pct("desviacion", "media").alias("cv"), "std_mes"))


def seasonal_index(df: DataFrame, ts: str) -> DataFrame:
    """100·month total / mean month total, with the years observed."""
    per = (df.groupBy(F.month(ts).alias("mes"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_distinct(F.year(ts)).alias("anios_observados")))
    w = Window.partitionBy()
    return per.select("mes", "n", pct("n", F.avg("n").over(w)).alias("indice"), "anios_observados")


def iqr_outliers(counts: DataFrame, value: str = "n", k: float = 1.5,
                 keys: Sequence[str] = ()) -> DataFrame:
    """Label counts above ``q75 + k·IQR`` 'Pico alto', below ``q25 − k·IQR``
    'Pico bajo', else 'Normal' (exact interpolated quartiles per key)."""
    q = counts.groupBy(*keys).agg(F.percentile(F.col(value).cast("double"), [0.25, 0.75]).alias("_q"))
    q = q.select(*keys, (F.col("_q")[0] - k * (F.col("_q")[1] - F.col("_q")[0])).alias("limite_inferior"),
                 (F.col("_q")[1] + k * (F.col("_q")[1] - F.col("_q")[0])).alias("limite_superior"))
    joined = counts.crossJoin(q) if not keys else counts.join(q, list(keys))
    return joined.withColumn(
        "etiqueta", F.when(F.col(value) > F.col("limite_superior"), "Pico alto")
                     .when(F.col(value) < F.col("limite_inferior"), "Pico bajo").otherwise("Normal"))


def sigma_bands(counts: DataFrame, value: str = "n", k: float = 2.0,
                keys: Sequence[str] = ()) -> DataFrame:
    """Mean ± k sample deviations, marking values outside the closed band."""
    s = counts.groupBy(*keys).agg(F.avg(value).alias("media"), F.stddev_samp(value).alias("_sd"))
    s = s.select(*keys, "media", (F.col("media") - k * F.col("_sd")).alias("banda_inferior"),
                 (F.col("media") + k * F.col("_sd")).alias("banda_superior"))
    joined = counts.crossJoin(s) if not keys else counts.join(s, list(keys))
    return joined.withColumn("fuera", (F.col(value) < F.col("banda_inferior")) |
                             (F.col(value) > F.col("banda_superior")))


def extremes(counts: DataFrame, value: str, order_cols: Sequence[str]) -> DataFrame:
    """The rows with the largest and smallest value; ties to the earliest."""
    tie = F.struct(*[F.col(c) for c in order_cols])
    agg = counts.agg(
        F.min_by(F.struct(*order_cols, value), F.struct((-F.col(value)).alias("_v"), tie.alias("_t"))).alias("max"),
        F.min_by(F.struct(*order_cols, value), F.struct(F.col(value).alias("_v"), tie.alias("_t"))).alias("min"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("max").alias("extremo"), F.col("max").alias("r")),
        F.struct(F.lit("min").alias("extremo"), F.col("min").alias("r"))))) \
        .select("extremo", *[F.col(f"r.{c}").alias(c) for c in (*order_cols, value)])


def argmax_value(key: str, value: str = "n", largest: bool = True):
    """Column expression for the key with the largest (or smallest) value,
    ties to the smaller key, as an aggregate."""
    v = -F.col(value) if largest else F.col(value)
    return F.min_by(F.col(key), F.struct(v.alias("_v"), F.col(key).alias("_k")))


def pareto_count(df: DataFrame, col: str, cutoff: float = 80.0) -> DataFrame:
    """How many ranked non-null values have cumulative share ≤ cutoff."""
    from cuadrante.operators.ranking import pareto
    return pareto(df, col, cutoff).agg(F.count_if(F.col("dentro")).cast("int").alias("pareto"))


def kpi_summary(df: DataFrame, ts: str, place: str, kind: str) -> DataFrame:
    """Volume, year span, distinct places and kinds (null counts as one),
    yearly, monthly and daily averages, mean and total growth.  One scan
    feeds a (year, place, kind) count table."""
    cube = count_table(df, {"anio": F.year(ts), "_p": place, "_k": kind})
    years = growth(cube.groupBy("anio").agg(F.sum("n").alias("n")), "anio")
    ys = years.agg(
        F.sum("n").cast("bigint").alias("total_registros"),
        F.min("anio").cast("int").alias("anio_min"), F.max("anio").cast("int").alias("anio_max"),
        F.avg("n").alias("promedio_anual"), F.avg("crecimiento").alias("crecimiento_promedio"),
        F.min_by("n", "anio").alias("_first"), F.max_by("n", "anio").alias("_last"))
    distinct = cube.agg(
        (F.count_distinct("_p") + F.max(F.col("_p").isNull().cast("int"))).cast("bigint").alias("alcaldias_unicas"),
        (F.count_distinct("_k") + F.max(F.col("_k").isNull().cast("int"))).cast("bigint").alias("delitos_unicos"))
    anios = (F.col("anio_max") - F.col("anio_min") + 1).cast("int")
    return ys.crossJoin(distinct).select(
        "total_registros", "anio_min", "anio_max", anios.alias("anios"),
        "alcaldias_unicas", "delitos_unicos", "promedio_anual",
        F.try_divide(F.col("total_registros").cast("double"), anios * 12).alias("promedio_mensual"),
        F.try_divide(F.col("total_registros").cast("double"), anios * 365).alias("promedio_diario"),
        "crecimiento_promedio", pct_diff("_last", "_first").alias("crecimiento_total"))


def headline_insights(df: DataFrame, ts: str, place: str, kind: str,
                      cutoff: float = 80.0) -> DataFrame:
    """One row of headline findings.  One scan feeds a (kind, place, year,
    month) count table; every ranking below reads that small table."""
    from cuadrante.operators.ranking import pareto
    cube = count_table(df, {"_k": kind, "_p": place, "anio": F.year(ts), "mes": F.month(ts)})
    rows = cube.agg(F.sum("n").alias("_rows"))
    kinds = cube.groupBy(F.col("_k").alias(kind)).agg(F.sum("n").alias("n"))
    places = cube.filter(F.col("_p").isNotNull()).groupBy(F.col("_p").alias(place)).agg(F.sum("n").alias("n"))
    top_kind = kinds.orderBy(*frequency_order(kind)).limit(1).select(
        F.col(kind).alias("delito_top"), F.col("n").cast("bigint").alias("delito_top_n"))
    top_place = places.orderBy(*frequency_order(place)).limit(1).select(
        F.col(place).alias("alcaldia_top"), F.col("n").cast("bigint").alias("alcaldia_top_n"))
    years = cube.groupBy("anio").agg(F.sum("n").alias("n")).agg(
        pct_diff(F.max_by("n", "anio"), F.min_by("n", "anio")).alias("variacion_total"),
        argmax_value("anio", largest=True).cast("int").alias("anio_pico"),
        argmax_value("anio", largest=False).cast("int").alias("anio_valle"))
    months = (cube.groupBy("mes").agg(F.sum("n").alias("n"))
                .agg(argmax_value("mes", largest=True).alias("_mp"),
                     argmax_value("mes", largest=False).alias("_mv"))
                .select(month_name("_mp").alias("mes_pico"), month_name("_mv").alias("mes_valle")))
    def pareto_n(counts, col, name):
        p = pareto_from_counts(counts, col, cutoff)
        return p.agg(F.count_if(F.col("dentro")).cast("int").alias(name))
    p_place = pareto_n(places, place, "alcaldias_80")
    p_kind = pareto_n(kinds.filter(F.col(kind).isNotNull()), kind, "delitos_80")
    out = (top_kind.crossJoin(top_place).crossJoin(rows).crossJoin(years).crossJoin(months)
                   .crossJoin(p_place).crossJoin(p_kind))
    return out.select(
        "delito_top", "delito_top_n", pct("delito_top_n", "_rows").alias("delito_top_pct"),
        "alcaldia_top", "alcaldia_top_n", pct("alcaldia_top_n", "_rows").alias("alcaldia_top_pct"),
        "variacion_total", "anio_pico", "anio_valle", "mes_pico", "mes_valle",
        "alcaldias_80", "delitos_80")


def pareto_from_counts(counts: DataFrame, col: str, cutoff: float = 80.0) -> DataFrame:
    """Pareto ranking of already counted values (column ``n``)."""
    from cuadrante.operators.ranking import rank_global
    total = counts.agg(F.sum("n").alias("_total"))
    ranked = rank_global(counts, [col], frequency_order(col), value="n")
    return ranked.crossJoin(total).withColumn(
        "dentro", pct("acumulado", "_total") <= cutoff)

"""Exploration jobs over the incident table: quality profiles, trends,
seasonality, rankings and headline indicators.  Time is the case-opening
date ``fecha_inicio`` unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadrante.operators import explore, profile, ranking
from cuadrante.operators.joins import bounded_broadcast, enrich, keep_top as keep_top_rows
from cuadrante.sources.tables import load_table

TS = "fecha_inicio"
PLACE = "alcaldia_hecho"
KIND = "delito"


def _carpetas(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "carpetas")


# ---------------------------------------------------------------- profiles

def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and keyword roles of every incident column (schema only)."""
    return profile.column_roles(_carpetas(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and NaN cells per column, worst first."""
    return profile.null_profile(_carpetas(spark, data_dir))


def completeness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells, filled cells, completeness and uniqueness of the table."""
    return profile.completeness(_carpetas(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeated exactly, with how often each appears."""
    return profile.duplicate_rows(_carpetas(spark, data_dir), ["id_carpeta", "fecha_inicio", "delito"])


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, distinct and duplicate row counts with their shares."""
    return profile.duplicate_report(_carpetas(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct non-null places, kinds, categories and offices."""
    return profile.distinct_counts(_carpetas(spark, data_dir), {
        "alcaldias": PLACE, "delitos": KIND, "categorias": "categoria_delito", "fiscalias": "fiscalia"})


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of numeric columns."""
    return profile.describe(_carpetas(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the first five numeric columns, one pass."""
    return profile.approx_quartiles(_carpetas(spark, data_dir))


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quartiles of monthly counts and of coordinates."""
    df = _carpetas(spark, data_dir)
    monthly = explore.monthly_counts(df, TS).select(F.lit("mensual").alias("serie"), F.col("n").cast("double").alias("x"))
    coords = df.select(F.inline(F.array(
        F.struct(F.lit("latitud").alias("serie"), F.col("latitud").alias("x")),
        F.struct(F.lit("longitud").alias("serie"), F.col("longitud").alias("x")))))
    values = monthly.unionByName(coords)
    return profile.quantiles(values, "x", keys=["serie"]).select("serie", "p", "valor")


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, nulls and distinct share of each text column."""
    return profile.cardinality_profile(_carpetas(spark, data_dir))


def top_values_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent values of each of the first five text columns."""
    df = _carpetas(spark, data_dir)
    return ranking.top_values(df, profile.string_columns(df)[:5], k=5)


def size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total JSON-rendered characters of the incident table."""
    return profile.estimate_size(_carpetas(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime-type counts among usable incidents, largest vs smallest."""
    from cuadrante.operators.features import usable
    return profile.class_balance(usable(_carpetas(spark, data_dir)), KIND)


# ------------------------------------------------------------------ trends

def yearly_trend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per opening year and change from the previous year present."""
    return explore.yearly_trend(_carpetas(spark, data_dir), TS).select(
        F.col("anio").cast("int").alias("anio"), "n", "crecimiento")


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per calendar month over all years, with Spanish names."""
    return explore.monthly_profile(_carpetas(spark, data_dir), TS)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per weekday, Sunday first, with Spanish names."""
    return explore.weekday_profile(_carpetas(spark, data_dir), TS)


def month_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month × year counts with empty months null."""
    return explore.month_year_matrix(_carpetas(spark, data_dir), TS)


def top_places_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly counts of the ten busiest boroughs."""
    return explore.top_over_time(_carpetas(spark, data_dir), PLACE, TS, 10, name="alcaldia")


def top_kinds_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly counts of the five most frequent crime types."""
    return explore.top_over_time(_carpetas(spark, data_dir), KIND, TS, 5)


def top_kind_place_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 crime types × top-10 boroughs, zero-filled."""
    return explore.top_crosstab(_carpetas(spark, data_dir), KIND, PLACE, 10, b_name="alcaldia")


def top_k_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 16 boroughs, 20 crime types and 15 categories with shares, all
    ranked from one (borough, kind, category) count table."""
    from pyspark.sql import Window
    cube = explore.count_table(_carpetas(spark, data_dir),
                               {PLACE: PLACE, KIND: KIND, "categoria_delito": "categoria_delito"})
    total = cube.agg(F.sum("n").alias("_total"))
    parts = []
    for col, k in ((PLACE, 16), (KIND, 20), ("categoria_delito", 15)):
        counts = cube.groupBy(col).agg(F.sum("n").cast("bigint").alias("n"))
        top = counts.orderBy(*ranking.frequency_order(col)).limit(k)
        parts.append(top.select(F.lit(col).alias("columna"), F.col(col).alias("valor"), "n"))
    allk = parts[0].unionByName(parts[1]).unionByName(parts[2])
    w = Window.partitionBy("columna").orderBy(F.col("n").desc(), F.col("valor").asc_nulls_last())
    return (allk.crossJoin(total)
                .select("columna", F.row_number().over(w).cast("int").alias("rango"), "valor", "n",
                        (F.col("n") * 100.0 / F.col("_total")).alias("pct")))


def top_k_with_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent crime types plus an 'Otros' row."""
    return ranking.top_k_with_other(_carpetas(spark, data_dir), KIND, 10)


def pareto_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative shares by borough and by crime type, 80% marks, both from
    one (borough, kind) count table."""
    cube = explore.count_table(_carpetas(spark, data_dir), {PLACE: PLACE, KIND: KIND})
    out = None
    for col in (PLACE, KIND):
        counts = cube.filter(F.col(col).isNotNull()).groupBy(col).agg(F.sum("n").cast("bigint").alias("n"))
        p = explore.pareto_from_counts(counts, col).select(
            F.lit(col).alias("columna"), "rango", F.col(col).alias("valor"), "n",
            F.col("acumulado").cast("bigint").alias("acumulado"),
            (F.col("acumulado") * 100.0 / F.col("_total")).alias("pct_acumulado"), F.col("dentro").alias("dentro_80"))
        out = p if out is None else out.unionByName(p)
    return out


def yearly_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of monthly counts within each year."""
    return explore.yearly_variability(_carpetas(spark, data_dir), TS).withColumn(
        "anio", F.col("anio").cast("int"))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month totals relative to the average month, with years observed."""
    return explore.seasonal_index(_carpetas(spark, data_dir), TS)


def monthly_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts labelled by the 1.5·IQR rule."""
    counts = explore.monthly_counts(_carpetas(spark, data_dir), TS)
    return explore.iqr_outliers(counts).select("anio", "mes", "n", "limite_inferior",
                                               "limite_superior", "etiqueta")


def monthly_sigma_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts against the mean ± 2 sample deviations band."""
    counts = explore.monthly_counts(_carpetas(spark, data_dir), TS)
    return explore.sigma_bands(counts).select("anio", "mes", "n", "media", "banda_inferior",
                                              "banda_superior", "fuera")


def extreme_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest and quietest (year, month)."""
    counts = explore.monthly_counts(_carpetas(spark, data_dir), TS)
    return explore.extremes(counts, "n", ["anio", "mes"])


def headline_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline findings."""
    return explore.headline_insights(_carpetas(spark, data_dir), TS, PLACE, KIND)


def incident_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline indicators of the whole table: volume, span, distinct
    places and kinds, averages and growth.  The report's supporting tables
    (:func:`eda_tables`) are written below the shared scratch folder."""
    from concurrent.futures import ThreadPoolExecutor

    from cuadrante.session import scratch_path
    folder = scratch_path(spark, "reporte_exploratorio")
    tables = {n: t for n, t in eda_tables(spark, data_dir).items() if n != "indicadores"}
    # The tables are independent small jobs; Spark runs them side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda item: item[1].write.mode("overwrite").parquet(f"{folder}/{item[0]}"),
                      tables.items()))
    return explore.kpi_summary(_carpetas(spark, data_dir), TS, PLACE, KIND)


def eda_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every table the exploration report shows, as lazy DataFrames."""
    return {
        "indicadores": explore.kpi_summary(_carpetas(spark, data_dir), TS, PLACE, KIND),
        "nulos": null_profile(spark, data_dir),
        "duplicados": duplicate_summary(spark, data_dir),
        "cardinalidad": cardinality_profile(spark, data_dir),
        "valores_frecuentes": top_values_per_column(spark, data_dir),
        "anual": yearly_trend_growth(spark, data_dir),
        "mensual": monthly_profile(spark, data_dir),
        "semanal": weekday_profile(spark, data_dir),
        "rankings": top_k_values(spark, data_dir),
        "pareto": pareto_concentration(spark, data_dir),
        "atipicos": monthly_iqr_outliers(spark, data_dir),
    }


# ------------------------------------------------------------------- joins

def borough_zone_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents with their borough's zone from the catalogue."""
    df = _carpetas(spark, data_dir).select("id_carpeta", "fecha_inicio", "delito", PLACE)
    dim = load_table(spark, data_dir, "alcaldias").select("alcaldia", "cve_alcaldia", "zona")
    return enrich(df, dim, PLACE, "alcaldia").select(
        "id_carpeta", "fecha_inicio", "delito", "alcaldia", "cve_alcaldia", "zona")


def zone_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly incident counts and rates per 100,000 residents by zone."""
    df = _carpetas(spark, data_dir).filter(F.col("fecha_hecho").isNotNull()).select(PLACE, "fecha_hecho")
    dim = load_table(spark, data_dir, "alcaldias")
    joined = enrich(df, dim.select("alcaldia", "zona"), PLACE, "alcaldia")
    counts = explore.monthly_counts(joined, "fecha_hecho", keys=["zona"])
    pop = dim.groupBy("zona").agg(F.sum("poblacion").cast("bigint").alias("poblacion"))
    return (counts.join(bounded_broadcast(pop), "zona")
                  .select("zona", F.col("anio").cast("int").alias("anio"), F.col("mes").cast("int").alias("mes"),
                          "n", "poblacion", (F.col("n") * 100000.0 / F.col("poblacion")).alias("tasa")))


def keep_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents whose crime type is one of the ten most frequent."""
    df = _carpetas(spark, data_dir).select("id_carpeta", "fecha_inicio", "delito", PLACE)
    return keep_top_rows(df, KIND, 10).select("id_carpeta", "fecha_inicio", "delito", PLACE)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per hour of occurrence (valid HH:MM:SS times only), with
    the part of day and the share of timed incidents."""
    from cuadrante.functions.calendar import day_part, parse_hour
    from pyspark.sql import Window
    df = _carpetas(spark, data_dir).select(parse_hour("hora_hecho").alias("hora")).filter(F.col("hora").isNotNull())
    counts = df.groupBy("hora").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("hora", day_part("hora").alias("periodo"), "n",
                         (F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy())).alias("pct"))


def borough_yearly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per catalogued borough and year of occurrence, per 100,000
    residents and per square kilometre, from the borough catalogue."""
    df = (_carpetas(spark, data_dir).filter(F.col("fecha_hecho").isNotNull())
          .select(F.col("alcaldia_catalogo").alias("alcaldia"), F.year("fecha_hecho").cast("int").alias("anio")))
    counts = df.groupBy("alcaldia", "anio").agg(F.count(F.lit(1)).alias("n"))
    dim = load_table(spark, data_dir, "alcaldias").select("alcaldia", "zona", "poblacion", "superficie_km2")
    return enrich(counts, dim, "alcaldia").select(
        "alcaldia", "zona", "anio", "n", (F.col("n") * 100000.0 / F.col("poblacion")).alias("tasa_100k"),
        (F.col("n") / F.col("superficie_km2")).alias("por_km2"))


def partitioned_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the incident table to Snappy Parquet partitioned by the year
    of case opening (via a CSV export, as the raw data arrives), re-read it
    and report per partition: files, bytes, rows, share of bytes, and the
    CSV-to-Parquet compression ratio of the whole table."""
    from cuadrante.session import scratch_path
    from cuadrante.sources.files import read_csv, storage_report, write_csv, write_partitioned
    df = _carpetas(spark, data_dir)
    folder = scratch_path(spark, "almacenamiento")
    write_csv(df, f"{folder}/csv")
    raw = read_csv(spark, f"{folder}/csv", schema=df.schema)
    back = write_partitioned(raw, f"{folder}/parquet", date_col=TS)
    rows = back.groupBy("anio_parte").agg(F.count(F.lit(1)).alias("filas"))
    parts = storage_report(spark, f"{folder}/parquet").withColumn(
        "anio_parte", F.regexp_extract("particion", r"=(\d+)$", 1).cast("int"))
    total = storage_report(spark, f"{folder}/parquet", f"{folder}/csv")
    return (parts.join(rows, "anio_parte").crossJoin(total)
                 .select("anio_parte", "archivos", "bytes", "filas",
                         (F.col("bytes") * 100.0 / F.col("parquet_bytes")).alias("pct_bytes"),
                         F.col("ratio").alias("ratio_csv_parquet")))


# ------------------------------------------- result statements (DuckDB SQL)

_YM = "CAST(year(fecha_inicio) AS INTEGER) AS anio, CAST(month(fecha_inicio) AS INTEGER) AS mes"

# Incident columns in file order, with the floating ones that may hold NaN.
CARPETAS_COLUMNS = (
    "id_carpeta", "anio_inicio", "mes_inicio", "fecha_inicio", "hora_inicio", "anio_hecho", "mes_hecho",
    "fecha_hecho", "hora_hecho", "delito", "categoria_delito", "competencia", "latitud", "longitud",
    "alcaldia_hecho", "alcaldia_catalogo", "colonia_hecho", "colonia_catalogo", "fiscalia", "agencia",
    "unidad_investigacion")
CARPETAS_FLOATING = ("latitud", "longitud")

NULL_PROFILE_SQL = (
    "WITH p AS (" + " UNION ALL ".join(
        f"SELECT {i} AS posicion, '{c}' AS columna, count(*) FILTER (WHERE {c} IS NULL) AS nulos, "
        + (f"count(*) FILTER (WHERE isnan({c}))" if c in CARPETAS_FLOATING else "CAST(0 AS BIGINT)")
        + " AS nan, 100.0 * count(*) FILTER (WHERE " + c + " IS NULL) / count(*) AS porcentaje FROM carpetas"
        for i, c in enumerate(CARPETAS_COLUMNS, start=1))
    + ") SELECT columna, nulos, nan, porcentaje, "
      "CAST(row_number() OVER (ORDER BY nulos DESC, posicion) AS INTEGER) AS rango FROM p")

COMPLETENESS_SUMMARY_SQL = (
    "WITH s AS (SELECT count(*) AS filas, "
    + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in CARPETAS_COLUMNS) + " AS nulas, "
    + " + ".join(f"CAST(count(*) FILTER (WHERE {c} IS NULL) > 0 AS INTEGER)" for c in CARPETAS_COLUMNS)
    + " AS con_nulos FROM carpetas), d AS (SELECT count(*) AS filas_distintas FROM (SELECT DISTINCT * FROM carpetas)) "
    f"SELECT filas, CAST({len(CARPETAS_COLUMNS)} AS INTEGER) AS columnas, filas * {len(CARPETAS_COLUMNS)} AS celdas, "
    f"CAST(nulas AS BIGINT) AS celdas_nulas, CAST(filas * {len(CARPETAS_COLUMNS)} - nulas AS BIGINT) AS celdas_con_datos, "
    f"100.0 * (1 - nulas / (filas * {len(CARPETAS_COLUMNS)}.0)) AS completitud, CAST(con_nulos AS INTEGER) AS columnas_con_nulos, "
    "filas_distintas, 100.0 * filas_distintas / filas AS unicidad FROM s, d")


DUPLICATE_REPORT_SQL = """
WITH g AS (SELECT *, count(*) AS veces FROM carpetas GROUP BY ALL)
SELECT id_carpeta, fecha_inicio, delito, veces FROM g WHERE veces > 1
"""

DISTINCT_COUNTS_SQL = """
SELECT count(*) AS filas, count(DISTINCT alcaldia_hecho) AS alcaldias, count(DISTINCT delito) AS delitos,
       count(DISTINCT categoria_delito) AS categorias, count(DISTINCT fiscalia) AS fiscalias
FROM carpetas
"""

CLASS_BALANCE_SQL = """
WITH u AS (SELECT delito FROM carpetas WHERE latitud IS NOT NULL AND NOT isnan(latitud)
             AND longitud IS NOT NULL AND NOT isnan(longitud) AND fecha_hecho IS NOT NULL),
c AS (SELECT delito, count(*) AS n FROM u GROUP BY delito),
s AS (SELECT sum(n) AS t, count(*) AS k, max(n) AS mx, min(n) AS mn,
             arg_min(delito, (-n, delito)) AS mayor, arg_min(delito, (n, delito)) AS menor FROM c)
SELECT delito, n, 100.0 * n / t AS pct, k AS num_clases, mayor AS clase_mayor, menor AS clase_menor,
       mx * 1.0 / mn AS razon FROM c, s
"""

YEARLY_TREND_GROWTH_SQL = """
WITH y AS (SELECT CAST(year(fecha_inicio) AS INTEGER) AS anio, count(*) AS n FROM carpetas GROUP BY 1)
SELECT anio, n, 100.0 * (n - lag(n) OVER (ORDER BY anio)) / lag(n) OVER (ORDER BY anio) AS crecimiento FROM y
"""

MONTHLY_PROFILE_SQL = """
SELECT CAST(month(fecha_inicio) AS INTEGER) AS mes,
       (['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre',
         'Noviembre','Diciembre'])[month(fecha_inicio)] AS nombre,
       count(*) AS n
FROM carpetas GROUP BY 1, 2
"""

WEEKDAY_PROFILE_SQL = """
SELECT CAST(dayofweek(fecha_inicio) + 1 AS INTEGER) AS dia_semana,
       (['Domingo','Lunes','Martes','Miércoles','Jueves','Viernes','Sábado'])[dayofweek(fecha_inicio) + 1] AS nombre,
       count(*) AS n
FROM carpetas GROUP BY 1, 2
"""

MONTH_YEAR_MATRIX_SQL = f"""
WITH c AS (SELECT {_YM}, count(*) AS n FROM carpetas GROUP BY 1, 2),
g AS (SELECT DISTINCT anio, CAST(m AS INTEGER) AS mes FROM c, range(1, 13) t(m))
SELECT g.anio, g.mes, c.n FROM g LEFT JOIN c USING (anio, mes)
"""

TOP_PLACES_BY_YEAR_SQL = """
WITH t AS (SELECT alcaldia_hecho FROM carpetas WHERE alcaldia_hecho IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, alcaldia_hecho LIMIT 10)
SELECT alcaldia_hecho AS alcaldia, CAST(year(fecha_inicio) AS INTEGER) AS anio, count(*) AS n
FROM carpetas WHERE alcaldia_hecho IN (SELECT alcaldia_hecho FROM t) GROUP BY 1, 2
"""

TOP_KINDS_BY_YEAR_SQL = """
WITH t AS (SELECT delito FROM carpetas WHERE delito IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, delito LIMIT 5)
SELECT delito, CAST(year(fecha_inicio) AS INTEGER) AS anio, count(*) AS n
FROM carpetas WHERE delito IN (SELECT delito FROM t) GROUP BY 1, 2
"""

TOP_KIND_PLACE_CROSSTAB_SQL = """
WITH a AS (SELECT delito FROM carpetas WHERE delito IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, delito LIMIT 10),
b AS (SELECT alcaldia_hecho AS alcaldia FROM carpetas WHERE alcaldia_hecho IS NOT NULL
      GROUP BY 1 ORDER BY count(*) DESC, alcaldia_hecho LIMIT 10),
c AS (SELECT delito, alcaldia_hecho AS alcaldia, count(*) AS n FROM carpetas GROUP BY 1, 2)
SELECT a.delito, b.alcaldia, coalesce(c.n, 0) AS casos
FROM a CROSS JOIN b LEFT JOIN c ON c.delito = a.delito AND c.alcaldia = b.alcaldia
"""

TOP_K_VALUES_SQL = """
WITH c AS (
  SELECT 'alcaldia_hecho' AS columna, alcaldia_hecho AS valor, count(*) AS n, 16 AS k FROM carpetas GROUP BY 2
  UNION ALL SELECT 'delito', delito, count(*), 20 FROM carpetas GROUP BY 2
  UNION ALL SELECT 'categoria_delito', categoria_delito, count(*), 15 FROM carpetas GROUP BY 2),
r AS (SELECT *, row_number() OVER (PARTITION BY columna ORDER BY n DESC, valor ASC NULLS LAST) AS rango FROM c)
SELECT columna, CAST(rango AS INTEGER) AS rango, valor, n, 100.0 * n / (SELECT count(*) FROM carpetas) AS pct
FROM r WHERE rango <= k
"""

TOP_K_WITH_OTHER_SQL = """
WITH c AS (SELECT delito, count(*) AS n FROM carpetas GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, delito ASC NULLS LAST) AS rk FROM c),
g AS (SELECT CASE WHEN rk <= 10 THEN delito ELSE 'Otros' END AS delito, sum(n) AS n FROM r GROUP BY 1)
SELECT delito, CAST(n AS BIGINT) AS n, 100.0 * n / (SELECT count(*) FROM carpetas) AS pct FROM g
"""

PARETO_CONCENTRATION_SQL = """
WITH c AS (
  SELECT 'alcaldia_hecho' AS columna, alcaldia_hecho AS valor, count(*) AS n FROM carpetas
  WHERE alcaldia_hecho IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'delito', delito, count(*) FROM carpetas WHERE delito IS NOT NULL GROUP BY 2),
r AS (SELECT *, row_number() OVER (PARTITION BY columna ORDER BY n DESC, valor) AS rango,
             sum(n) OVER (PARTITION BY columna ORDER BY n DESC, valor ROWS UNBOUNDED PRECEDING) AS acumulado,
             sum(n) OVER (PARTITION BY columna) AS t FROM c)
SELECT columna, CAST(rango AS INTEGER) AS rango, valor, n, CAST(acumulado AS BIGINT) AS acumulado,
       100.0 * acumulado / t AS pct_acumulado, 100.0 * acumulado / t <= 80 AS dentro_80 FROM r
"""

YEARLY_VARIABILITY_SQL = f"""
WITH m AS (SELECT {_YM}, count(*) AS n FROM carpetas GROUP BY 1, 2),
s AS (SELECT anio, CAST(sum(n) AS BIGINT) AS total, avg(n) AS media, stddev_samp(n) AS desviacion FROM m GROUP BY 1),
r AS (SELECT CAST(year(fecha_inicio) AS INTEGER) AS anio, stddev_samp(month(fecha_inicio)) AS std_mes FROM carpetas GROUP BY 1)
SELECT s.anio, total, media, desviacion, 100.0 * desviacion / media AS cv, std_mes FROM s JOIN r USING (anio)
"""

SEASONAL_INDEX_SQL = """
WITH m AS (SELECT CAST(month(fecha_inicio) AS INTEGER) AS mes, count(*) AS n,
                  count(DISTINCT year(fecha_inicio)) AS anios_observados FROM carpetas GROUP BY 1)
SELECT mes, n, 100.0 * n / avg(n) OVER () AS indice, anios_observados FROM m
"""

MONTHLY_IQR_OUTLIERS_SQL = f"""
WITH m AS (SELECT {_YM}, count(*) AS n FROM carpetas GROUP BY 1, 2),
q AS (SELECT quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.75) AS q3 FROM m)
SELECT anio, mes, n, q1 - 1.5 * (q3 - q1) AS limite_inferior, q3 + 1.5 * (q3 - q1) AS limite_superior,
       CASE WHEN n > q3 + 1.5 * (q3 - q1) THEN 'Pico alto' WHEN n < q1 - 1.5 * (q3 - q1) THEN 'Pico bajo'
            ELSE 'Normal' END AS etiqueta
FROM m, q
"""

MONTHLY_SIGMA_BANDS_SQL = f"""
WITH m AS (SELECT {_YM}, count(*) AS n FROM carpetas GROUP BY 1, 2),
s AS (SELECT avg(n) AS media, stddev_samp(n) AS sd FROM m)
SELECT anio, mes, n, media, media - 2 * sd AS banda_inferior, media + 2 * sd AS banda_superior,
       n < media - 2 * sd OR n > media + 2 * sd AS fuera
FROM m, s
"""

EXTREME_MONTHS_SQL = f"""
WITH m AS (SELECT {_YM}, count(*) AS n FROM carpetas GROUP BY 1, 2)
SELECT * FROM (SELECT 'max' AS extremo, anio, mes, n FROM m ORDER BY n DESC, anio, mes LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'min' AS extremo, anio, mes, n FROM m ORDER BY n ASC, anio, mes LIMIT 1)
"""

INCIDENT_EDA_REPORT_SQL = """
WITH y AS (SELECT CAST(year(fecha_inicio) AS INTEGER) AS anio, count(*) AS n FROM carpetas GROUP BY 1),
g AS (SELECT anio, n, 100.0 * (n - lag(n) OVER (ORDER BY anio)) / lag(n) OVER (ORDER BY anio) AS c FROM y),
s AS (SELECT CAST(sum(n) AS BIGINT) AS total_registros, min(anio) AS anio_min, max(anio) AS anio_max,
             avg(n) AS promedio_anual, avg(c) AS crecimiento_promedio,
             arg_min(n, anio) AS f, arg_max(n, anio) AS l FROM g),
d AS (SELECT count(DISTINCT alcaldia_hecho) + max(CASE WHEN alcaldia_hecho IS NULL THEN 1 ELSE 0 END) AS a,
             count(DISTINCT delito) + max(CASE WHEN delito IS NULL THEN 1 ELSE 0 END) AS k FROM carpetas)
SELECT total_registros, anio_min, anio_max, CAST(anio_max - anio_min + 1 AS INTEGER) AS anios,
       CAST(a AS BIGINT) AS alcaldias_unicas, CAST(k AS BIGINT) AS delitos_unicos, promedio_anual,
       total_registros / ((anio_max - anio_min + 1) * 12.0) AS promedio_mensual,
       total_registros / ((anio_max - anio_min + 1) * 365.0) AS promedio_diario,
       crecimiento_promedio, 100.0 * (l - f) / f AS crecimiento_total
FROM s, d
"""

HEADLINE_INSIGHTS_SQL = """
WITH k AS (SELECT delito, count(*) AS n FROM carpetas GROUP BY 1),
p AS (SELECT alcaldia_hecho AS v, count(*) AS n FROM carpetas WHERE alcaldia_hecho IS NOT NULL GROUP BY 1),
kt AS (SELECT delito, n FROM k ORDER BY n DESC, delito ASC NULLS LAST LIMIT 1),
pt AS (SELECT v, n FROM p ORDER BY n DESC, v LIMIT 1),
y AS (SELECT year(fecha_inicio) AS anio, count(*) AS n FROM carpetas GROUP BY 1),
ys AS (SELECT 100.0 * (arg_max(n, anio) - arg_min(n, anio)) / arg_min(n, anio) AS variacion_total,
              CAST(arg_min(anio, (-n, anio)) AS INTEGER) AS anio_pico,
              CAST(arg_min(anio, (n, anio)) AS INTEGER) AS anio_valle FROM y),
m AS (SELECT month(fecha_inicio) AS mes, count(*) AS n FROM carpetas GROUP BY 1),
ms AS (SELECT arg_min(mes, (-n, mes)) AS mp, arg_min(mes, (n, mes)) AS mv FROM m),
kr AS (SELECT sum(n) OVER (ORDER BY n DESC, delito ROWS UNBOUNDED PRECEDING) * 100.0 / sum(n) OVER () AS c
       FROM k WHERE delito IS NOT NULL),
pr AS (SELECT sum(n) OVER (ORDER BY n DESC, v ROWS UNBOUNDED PRECEDING) * 100.0 / sum(n) OVER () AS c FROM p),
names AS (SELECT ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre',
                  'Noviembre','Diciembre'] AS nm)
SELECT kt.delito AS delito_top, kt.n AS delito_top_n, 100.0 * kt.n / (SELECT count(*) FROM carpetas) AS delito_top_pct,
       pt.v AS alcaldia_top, pt.n AS alcaldia_top_n, 100.0 * pt.n / (SELECT count(*) FROM carpetas) AS alcaldia_top_pct,
       variacion_total, anio_pico, anio_valle, nm[mp] AS mes_pico, nm[mv] AS mes_valle,
       CAST((SELECT count(*) FROM pr WHERE c <= 80) AS INTEGER) AS alcaldias_80,
       CAST((SELECT count(*) FROM kr WHERE c <= 80) AS INTEGER) AS delitos_80
FROM kt, pt, ys, ms, names
"""

BOROUGH_ZONE_ENRICH_SQL = """
SELECT c.id_carpeta, c.fecha_inicio, c.delito, a.alcaldia, a.cve_alcaldia, a.zona
FROM carpetas c JOIN alcaldias a ON c.alcaldia_hecho = a.alcaldia
"""

ZONE_MONTHLY_COUNTS_SQL = """
WITH j AS (SELECT a.zona, c.fecha_hecho FROM carpetas c JOIN alcaldias a ON c.alcaldia_hecho = a.alcaldia
           WHERE c.fecha_hecho IS NOT NULL),
n AS (SELECT zona, CAST(year(fecha_hecho) AS INTEGER) AS anio, CAST(month(fecha_hecho) AS INTEGER) AS mes,
             count(*) AS n FROM j GROUP BY 1, 2, 3),
p AS (SELECT zona, CAST(sum(poblacion) AS BIGINT) AS poblacion FROM alcaldias GROUP BY 1)
SELECT zona, anio, mes, n, poblacion, 100000.0 * n / poblacion AS tasa FROM n JOIN p USING (zona)
"""

KEEP_TOP_VALUES_SQL = """
WITH t AS (SELECT delito FROM carpetas GROUP BY 1 ORDER BY count(*) DESC, delito ASC NULLS LAST LIMIT 10)
SELECT id_carpeta, fecha_inicio, delito, alcaldia_hecho FROM carpetas WHERE delito IN (SELECT delito FROM t)
"""

EXACT_QUANTILES_SQL = f"""
WITH m AS (SELECT {_YM}, count(*) AS n FROM carpetas GROUP BY 1, 2),
v AS (SELECT 'mensual' AS serie, CAST(n AS DOUBLE) AS x FROM m
      UNION ALL SELECT 'latitud', latitud FROM carpetas WHERE latitud IS NOT NULL AND NOT isnan(latitud)
      UNION ALL SELECT 'longitud', longitud FROM carpetas WHERE longitud IS NOT NULL AND NOT isnan(longitud)),
q AS (SELECT serie, quantile_cont(x, [0.25, 0.5, 0.75]) AS qs FROM v GROUP BY serie)
SELECT serie, [0.25, 0.5, 0.75][i] AS p, qs[i] AS valor FROM q, range(1, 4) t(i)
"""

CARPETAS_TEXT = tuple(c for c in CARPETAS_COLUMNS if c not in (
    "id_carpeta", "anio_inicio", "anio_hecho", "fecha_inicio", "fecha_hecho", "latitud", "longitud"))
CARPETAS_NUMERIC = ("id_carpeta", "anio_inicio", "anio_hecho", "latitud", "longitud")

CARDINALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS columna, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS valores_unicos, "
    f"count(*) AS total, count(*) FILTER (WHERE {c} IS NULL) AS nulos, "
    f"100.0 * (count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)) / count(*) AS cardinalidad_pct "
    "FROM carpetas" for c in CARPETAS_TEXT)

NUMERIC_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS columna, count(x) AS n, avg(x) AS media, stddev_samp(x) AS desviacion, "
    f"min(x) AS minimo, max(x) AS maximo FROM (SELECT CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) "
    f"THEN CAST({c} AS DOUBLE) END AS x FROM carpetas)" for c in CARPETAS_NUMERIC)

DUPLICATE_SUMMARY_SQL = (
    "WITH g AS (SELECT count(*) AS veces FROM carpetas GROUP BY " + ", ".join(CARPETAS_COLUMNS) + "), "
    "s AS (SELECT CAST(sum(veces) AS BIGINT) AS total, count(*) AS distintas, "
    "CAST(sum(veces - 1) AS BIGINT) AS duplicadas FROM g) "
    "SELECT total, distintas, duplicadas, 100.0 * duplicadas / total AS pct_duplicadas, "
    "100.0 * distintas / total AS pct_unicas FROM s")

HOURLY_PROFILE_SQL = """
WITH h AS (SELECT CAST(substr(hora_hecho, 1, 2) AS INTEGER) AS hora FROM carpetas
           WHERE regexp_full_match(hora_hecho, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
c AS (SELECT hora, count(*) AS n FROM h GROUP BY 1)
SELECT hora, CASE WHEN hora <= 6 THEN 'Madrugada' WHEN hora <= 12 THEN 'Mañana' WHEN hora <= 18 THEN 'Tarde'
  ELSE 'Noche' END AS periodo, n, 100.0 * n / sum(n) OVER () AS pct FROM c
"""

BOROUGH_YEARLY_RATES_SQL = """
WITH c AS (SELECT alcaldia_catalogo AS alcaldia, CAST(year(fecha_hecho) AS INTEGER) AS anio, count(*) AS n
           FROM carpetas WHERE fecha_hecho IS NOT NULL GROUP BY 1, 2)
SELECT c.alcaldia, a.zona, c.anio, c.n, 100000.0 * c.n / a.poblacion AS tasa_100k, c.n / a.superficie_km2 AS por_km2
FROM c JOIN alcaldias a ON c.alcaldia = a.alcaldia
"""

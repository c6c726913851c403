"""Daily incident series jobs: citywide, per borough and per category
series, supervised features, holidays, windows, decomposition and
autocorrelation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from cuadrante.operators import diagnostics, series as S
from cuadrante.operators.features import minmax_inverse, minmax_scale, usable
from cuadrante.session import scratch_path
from cuadrante.sources.files import read_csv, write_csv
from cuadrante.sources.tables import load_table

SERIES_START = "2016-01-01"
BOROUGH = "alcaldia_catalogo"

# Order of the daily supervised table's columns.
SUPERVISED_COLUMNS = [
    "fecha", "total_delitos", "lag_1", "lag_2", "lag_3", "lag_4", "lag_5", "lag_6", "lag_7", "lag_14",
    "lag_30", "rolling_mean_7", "rolling_std_7", "rolling_mean_30", "day_of_week", "day_of_month",
    "month", "is_weekend", "is_holiday"]


# ------------------------------------------------------------ series makers

def city_series(spark: SparkSession, data_dir: str, fill: bool = False) -> DataFrame:
    """Rows per fecha_hecho day from 2016 on (anio_hecho ≥ 2016)."""
    df = load_table(spark, data_dir, "carpetas").filter(F.col("anio_hecho") >= 2016)
    s = S.to_series(df, "fecha_hecho", ds="fecha", y="total_delitos")
    return S.fill_gaps(s, ds="fecha", y="total_delitos") if fill else s


def usable_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fecha_hecho day over usable incidents with a category."""
    df = usable(load_table(spark, data_dir, "carpetas")).filter(F.col("categoria_delito").isNotNull())
    return S.to_series(df, "fecha_hecho", ds="fecha", y="total_delitos")


def borough_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled daily counts per catalogued borough from 2016-01-01."""
    df = (load_table(spark, data_dir, "carpetas")
          .filter((F.col("fecha_hecho") >= F.lit(SERIES_START).cast("date")) & F.col(BOROUGH).isNotNull())
          .select(F.col(BOROUGH).alias("alcaldia"), "fecha_hecho"))
    s = S.to_series(df, "fecha_hecho", keys=["alcaldia"], ds="fecha", y="n")
    return S.fill_gaps(s, keys=["alcaldia"], ds="fecha", y="n")


def supervised_table(spark: SparkSession, data_dir: str, holidays: bool = True,
                     day_of_month: bool = True, mean_30: bool = True) -> DataFrame:
    """The daily supervised table: lags 1-7, 14, 30, previous-day rolling
    statistics, Sunday-first calendar, weekend and holiday flags."""
    cal = load_table(spark, data_dir, "festivos") if holidays else None
    t = S.supervised_features(city_series(spark, data_dir), ds="fecha", y="total_delitos",
                              means=(7, 30) if mean_30 else (7,), calendar=cal, day_of_month=day_of_month)
    return t.select(*[c for c in SUPERVISED_COLUMNS if c in t.columns])


# --------------------------------------------------------------------- jobs

def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citywide incidents per day from 2016 on; empty days absent."""
    return city_series(spark, data_dir)


def daily_counts_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled daily counts for every borough at once."""
    return borough_series(spark, data_dir)


def daily_series_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day × category counts of usable incidents with each day's total."""
    df = usable(load_table(spark, data_dir, "carpetas"))
    return S.series_by_category(df, "fecha_hecho", "categoria_delito")


def supervised_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supervised table every daily forecaster trains on."""
    return supervised_table(spark, data_dir)


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of the incident series with its holiday flag and name."""
    s = city_series(spark, data_dir)
    days = s.agg(F.min("fecha").alias("_lo"), F.max("fecha").alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("fecha"))
    out = S.holiday_flags(days, load_table(spark, data_dir, "festivos"), flag="es_festivo", name="nombre")
    return out.select("fecha", "es_festivo", "nombre")


def moving_average_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-day moving average including the current day."""
    return S.moving_average(usable_series(spark, data_dir), y="total_delitos", n=30)


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day input windows labelled with the next day, split in time order."""
    seq = S.make_sequences(usable_series(spark, data_dir), y="total_delitos", length=30)
    return S.chrono_split(seq).select("fecha", "ventana", "siguiente", "split")


def minmax_scale_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-range scaling of the daily series with training-day bounds, and
    the values mapped back."""
    s = S.chrono_split(usable_series(spark, data_dir).withColumnRenamed("total_delitos", "y"),
                       fractions=(0.7, 0.0))
    scaled = minmax_scale(s, "y", "y_escalado", fit_filter=F.col("split") == "entrenamiento",
                          keep_bounds=True)
    return minmax_inverse(scaled, "y_escalado", "y_restaurado").select("fecha", "y", "y_escalado", "y_restaurado")


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred trend, weekly seasonal pattern and residual."""
    s = city_series(spark, data_dir, fill=True).withColumnRenamed("total_delitos", "y")
    return diagnostics.decompose(s, ds="fecha", y="y", period=7)


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation at lags 1-50 with the Bartlett band."""
    s = city_series(spark, data_dir, fill=True)
    return diagnostics.acf(s, ds="fecha", y="total_delitos", nlags=50).select("lag", "acf", "banda")


def partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial autocorrelation at lags 1-50 with band 1.96/√n."""
    s = city_series(spark, data_dir, fill=True)
    return diagnostics.pacf(s, ds="fecha", y="total_delitos", nlags=50)


def last_days_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borough's latest 30 gap-filled days in time order."""
    return S.last_n(borough_series(spark, data_dir), keys=["alcaldia"], n=30).select(
        "alcaldia", "fecha", "n", F.col("orden").cast("int"))


CATEGORY_SERIES_SCHEMA = StructType([
    StructField("fecha", DateType()), StructField("categoria", StringType()),
    StructField("n", LongType()), StructField("total_delitos", LongType())])


def series_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the category series as headed CSV and read it back typed."""
    series = daily_series_by_category(spark, data_dir)
    path = scratch_path(spark, "serie_categorias_csv")
    write_csv(series, path)
    return read_csv(spark, path, schema=CATEGORY_SERIES_SCHEMA, multi_line=False)


# ------------------------------------------- result statements (DuckDB SQL)

_CITY = """SELECT fecha_hecho AS fecha, count(*) AS total_delitos FROM carpetas
           WHERE anio_hecho >= 2016 AND fecha_hecho IS NOT NULL GROUP BY 1"""
_CITY_FILLED = f"""
WITH s AS ({_CITY}),
b AS (SELECT min(fecha) AS lo, max(fecha) AS hi FROM s),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS fecha FROM b)
SELECT d.fecha, CAST(coalesce(s.total_delitos, 0) AS BIGINT) AS y,
       row_number() OVER (ORDER BY d.fecha) - 1 AS t FROM d LEFT JOIN s USING (fecha)"""
_USABLE = """SELECT fecha_hecho AS fecha, count(*) AS total_delitos FROM carpetas
             WHERE latitud IS NOT NULL AND NOT isnan(latitud) AND longitud IS NOT NULL AND NOT isnan(longitud)
               AND fecha_hecho IS NOT NULL AND categoria_delito IS NOT NULL GROUP BY 1"""
_BOROUGH = """
WITH s AS (SELECT alcaldia_catalogo AS alcaldia, fecha_hecho AS fecha, count(*) AS n FROM carpetas
           WHERE fecha_hecho >= DATE '2016-01-01' AND alcaldia_catalogo IS NOT NULL GROUP BY 1, 2),
b AS (SELECT alcaldia, min(fecha) AS lo, max(fecha) AS hi FROM s GROUP BY 1),
d AS (SELECT alcaldia, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS fecha FROM b)
SELECT d.alcaldia, d.fecha, CAST(coalesce(s.n, 0) AS BIGINT) AS n FROM d LEFT JOIN s USING (alcaldia, fecha)"""

DAILY_SERIES_SQL = _CITY

DAILY_COUNTS_BY_BOROUGH_SQL = _BOROUGH

DAILY_SERIES_BY_CATEGORY_SQL = """
WITH u AS (SELECT fecha_hecho AS fecha, categoria_delito AS categoria FROM carpetas
           WHERE latitud IS NOT NULL AND NOT isnan(latitud) AND longitud IS NOT NULL AND NOT isnan(longitud)
             AND fecha_hecho IS NOT NULL AND categoria_delito IS NOT NULL),
c AS (SELECT fecha, categoria, count(*) AS n FROM u GROUP BY 1, 2),
d AS (SELECT fecha, CAST(sum(n) AS BIGINT) AS total_delitos FROM c GROUP BY 1),
k AS (SELECT DISTINCT categoria FROM c)
SELECT d.fecha, k.categoria, coalesce(c.n, 0) AS n, d.total_delitos
FROM d CROSS JOIN k LEFT JOIN c ON c.fecha = d.fecha AND c.categoria = k.categoria
"""

SERIES_CSV_ROUND_TRIP_SQL = DAILY_SERIES_BY_CATEGORY_SQL

SUPERVISED_DAILY_FEATURES_SQL = f"""
WITH s AS ({_CITY}),
f AS (SELECT fecha, total_delitos,
  lag(total_delitos, 1) OVER w AS lag_1, lag(total_delitos, 2) OVER w AS lag_2,
  lag(total_delitos, 3) OVER w AS lag_3, lag(total_delitos, 4) OVER w AS lag_4,
  lag(total_delitos, 5) OVER w AS lag_5, lag(total_delitos, 6) OVER w AS lag_6,
  lag(total_delitos, 7) OVER w AS lag_7, lag(total_delitos, 14) OVER w AS lag_14,
  lag(total_delitos, 30) OVER w AS lag_30,
  avg(total_delitos) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
  stddev_samp(total_delitos) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_std_7,
  avg(total_delitos) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_mean_30,
  CAST(dayofweek(fecha) + 1 AS INTEGER) AS day_of_week, CAST(day(fecha) AS INTEGER) AS day_of_month,
  CAST(month(fecha) AS INTEGER) AS month,
  CASE WHEN dayofweek(fecha) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN fecha IN (SELECT fecha FROM festivos) THEN 1 ELSE 0 END AS is_holiday
  FROM s WINDOW w AS (ORDER BY fecha))
SELECT * FROM f WHERE lag_30 IS NOT NULL AND rolling_std_7 IS NOT NULL AND rolling_mean_30 IS NOT NULL
"""

HOLIDAY_FLAG_SQL = f"""
WITH s AS ({_CITY}),
d AS (SELECT CAST(unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY)) AS DATE) AS fecha FROM s)
SELECT d.fecha, CASE WHEN f.fecha IS NULL THEN 0 ELSE 1 END AS es_festivo, f.nombre
FROM d LEFT JOIN festivos f ON f.fecha = d.fecha
"""

MOVING_AVERAGE_30_SQL = f"""
WITH s AS ({_USABLE})
SELECT fecha, total_delitos,
  CASE WHEN count(*) OVER w = 30 THEN avg(total_delitos) OVER w END AS ma_30
FROM s WINDOW w AS (ORDER BY fecha ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

MINMAX_SCALE_INVERSE_SQL = f"""
WITH s AS (SELECT fecha, total_delitos AS y, row_number() OVER (ORDER BY fecha) AS rn, count(*) OVER () AS m
           FROM ({_USABLE})),
b AS (SELECT min(y) AS lo, max(y) AS hi FROM s WHERE rn <= floor(0.7 * m)),
z AS (SELECT fecha, y, CASE WHEN hi = lo THEN 0.0 ELSE (y - lo) / (hi - lo) END AS e, lo, hi FROM s, b)
SELECT fecha, y, e AS y_escalado, lo + e * (hi - lo) AS y_restaurado FROM z
"""

SEASONAL_DECOMPOSITION_SQL = f"""
WITH s AS ({_CITY_FILLED}),
t AS (SELECT fecha, y, t, t % 7 AS ph,
        CASE WHEN count(*) OVER w = 7 THEN avg(y) OVER w END AS tendencia
      FROM s WINDOW w AS (ORDER BY t ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
p AS (SELECT ph, avg(y - tendencia) AS pm FROM t WHERE tendencia IS NOT NULL GROUP BY ph),
e AS (SELECT ph, pm - avg(pm) OVER () AS estacional FROM p)
SELECT fecha, y, tendencia, estacional, y - tendencia - estacional AS residuo FROM t LEFT JOIN e USING (ph)
"""

AUTOCORRELATION_SQL = f"""
WITH s AS ({_CITY_FILLED}),
m AS (SELECT avg(y) AS mu, count(*) AS n FROM s),
d AS (SELECT t, y - mu AS d FROM s, m),
den AS (SELECT sum(d * d) AS den FROM d),
k AS (SELECT CAST(range AS INTEGER) AS lag FROM range(1, 51)),
num AS (SELECT k.lag, coalesce(sum(a.d * b.d), 0) AS num FROM k LEFT JOIN d a ON true
        LEFT JOIN d b ON b.t = a.t - k.lag WHERE b.t IS NOT NULL GROUP BY k.lag),
r AS (SELECT k.lag, coalesce(num.num, 0) / den AS acf FROM k LEFT JOIN num USING (lag), den)
SELECT lag, acf, 1.96 * sqrt((1 + 2 * coalesce(sum(acf * acf) OVER (ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING
       AND 1 PRECEDING), 0)) / (SELECT n FROM m)) AS banda FROM r
"""

LAST_DAYS_BY_BOROUGH_SQL = f"""
WITH s AS ({_BOROUGH}),
r AS (SELECT *, row_number() OVER (PARTITION BY alcaldia ORDER BY fecha DESC) AS rd FROM s)
SELECT alcaldia, fecha, n, CAST(row_number() OVER (PARTITION BY alcaldia ORDER BY fecha) AS INTEGER) AS orden
FROM r WHERE rd <= 30
"""

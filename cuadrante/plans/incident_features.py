"""Row-level feature jobs over usable incidents (coordinates and date
present): calendar and hour features, coordinate scaling, density, bins,
grids, encodings, seeded splits and the model feature table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadrante.functions.calendar import calendar_parts, cyclical, day_part, parse_hour
from cuadrante.functions.numeric import ratio_label
from cuadrante.operators import features as FE
from cuadrante.operators.preparation import ENCODED, FEATURES, LABEL, fit_preparation
from cuadrante.operators.spatial import density_grid as grid_counts, hotspots
from cuadrante.session import cut_lineage, scratch_path
from cuadrante.sources.files import load_dataset, save_dataset
from cuadrante.sources.tables import load_table


def _train():
    """Rows of the training split."""
    return F.col("split") == "entrenamiento"

def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.usable(load_table(spark, data_dir, "carpetas"))


def incident_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts and cyclic encodings of each incident's date."""
    df = load_table(spark, data_dir, "carpetas").filter(F.col("fecha_hecho").isNotNull())
    return df.select("id_carpeta", *[c.alias(n) for n, c in calendar_parts("fecha_hecho").items()])


def hour_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, its cyclic encoding and part of day of every incident time."""
    df = load_table(spark, data_dir, "carpetas").select("id_carpeta", "hora_hecho")
    hora = parse_hour("hora_hecho")
    hs, hc = cyclical(F.col("hora"), 24)
    return df.withColumn("hora", hora).select(
        "id_carpeta", "hora_hecho", "hora", hs.alias("hora_sin"), hc.alias("hora_cos"),
        day_part("hora").alias("periodo"))


def coordinate_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates standardised by all usable incidents (sample deviation)."""
    df = _usable(spark, data_dir).select("id_carpeta", "latitud", "longitud")
    return FE.standardize(df, ["latitud", "longitud"], suffix="_norm", ddof=1).select(
        "id_carpeta", "latitud_norm", "longitud_norm")


def borough_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable incident's borough size and its min-max scaled value."""
    df = _usable(spark, data_dir).select("id_carpeta", "alcaldia_hecho")
    return FE.frequency_encode(df, "alcaldia_hecho").select(
        "id_carpeta", "alcaldia_hecho", "densidad", "densidad_norm")


def equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed 50-bin indices of latitude and longitude."""
    df = _usable(spark, data_dir).select("id_carpeta", "latitud", "longitud")
    return FE.equal_width_bins(df, {"latitud": "lat_bin", "longitud": "lon_bin"}, 50).select(
        "id_carpeta", "lat_bin", "lon_bin")


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of usable incidents per non-empty 50 × 50 cell, with bounds."""
    return grid_counts(_usable(spark, data_dir), "latitud", "longitud", 50)


def grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cells whose 3 × 3 neighbourhood holds the most incidents."""
    return hotspots(cut_lineage(density_grid(spark, data_dir)), 10)


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code dictionaries of crime type, category, borough and office."""
    return FE.label_dictionary(_usable(spark, data_dir), list(ENCODED))


def frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime types indexed by descending frequency."""
    return FE.frequency_index(load_table(spark, data_dir, "carpetas").select(LABEL), LABEL)


def hash_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 60/20/20 split of every distinct case number."""
    ids = load_table(spark, data_dir, "carpetas").select("id_carpeta").distinct()
    return FE.random_split(ids, "id_carpeta", keep_hash="h").select("id_carpeta", "h", "split")


def standard_scale_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates standardised with training-split statistics only."""
    df = FE.random_split(_usable(spark, data_dir).select("id_carpeta", "latitud", "longitud"), "id_carpeta")
    return FE.standardize(df, ["latitud", "longitud"], suffix="_z", ddof=0, fit_filter=_train()).select(
        "id_carpeta", "split", "latitud_z", "longitud_z")


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable incidents with split, crime type, its code ``label`` and the 20
    features standardised on the training split (population deviation)."""
    df = FE.random_split(FE.usable(load_table(spark, data_dir, "carpetas")), "id_carpeta")
    return fit_preparation(df, _train()).apply(df, ["id_carpeta", "split", "delito", "categoria_delito"])


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime types as 0/1 labels over all types, and offices as 0/1 features
    over all but the rarest."""
    df = _usable(spark, data_dir).select("id_carpeta", LABEL, "fiscalia")
    df = FE.one_hot(df, LABEL, "etiqueta", by="value", keep_last=True)
    return FE.one_hot(df, "fiscalia", "oficina", by="frequency", keep_last=False).select("id_carpeta", "etiqueta", "oficina")


ONE_HOT_ENCODING_SQL = """
WITH u AS (
  SELECT id_carpeta, delito, coalesce(fiscalia, 'UNKNOWN') AS f FROM carpetas
  WHERE latitud IS NOT NULL AND NOT isnan(latitud) AND longitud IS NOT NULL AND NOT isnan(longitud) AND fecha_hecho IS NOT NULL),
d AS (SELECT list(delito ORDER BY encode(delito)) AS l FROM (SELECT DISTINCT delito FROM u)),
o AS (SELECT list(f ORDER BY n DESC, encode(f)) AS l FROM (SELECT f, count(*) AS n FROM u GROUP BY f))
SELECT id_carpeta, list_transform(d.l, lambda x: CAST(x = delito AS INT)) AS etiqueta,
       list_transform(o.l[:len(o.l) - 1], lambda x: CAST(x = f AS INT)) AS oficina
FROM u, d, o
"""


def incident_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split feature table the classifiers and the anomaly model use."""
    return training_table(spark, data_dir)


def training_set_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write usable incidents partitioned by split with a metadata file,
    read them back and report each split's size."""
    df = FE.random_split(_usable(spark, data_dir), "id_carpeta")
    path = scratch_path(spark, "conjunto_entrenamiento")
    save_dataset(df, f"{path}/datos")
    back = load_dataset(spark, f"{path}/datos")
    sizes = back.groupBy("split").agg(F.count(F.lit(1)).alias("filas"),
                                      F.count_distinct("id_carpeta").alias("casos"))
    classes = back.select(LABEL).distinct()
    meta = (sizes.agg(F.map_from_entries(F.collect_list(F.struct("split", "filas"))).alias("tamanos"))
                 .crossJoin(classes.agg(F.sort_array(F.collect_list(LABEL)).alias("clases")))
                 .select(F.lit(json.dumps(FEATURES)).alias("features"), "clases", "tamanos"))
    meta.coalesce(1).write.mode("overwrite").json(f"{path}/metadatos")
    return sizes


def target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed crime-type rates per borough and office value, fitted on
    training cases only: (columna, valor, clase, tasa, casos)."""
    df = FE.random_split(_usable(spark, data_dir), "id_carpeta")
    return FE.target_encode(df, ["alcaldia_hecho", "fiscalia"], LABEL, _train())


def class_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training incidents resampled towards the median class size, one row
    per kept copy: (id_carpeta, delito, copia)."""
    df = FE.random_split(_usable(spark, data_dir), "id_carpeta").filter(_train())
    return FE.rebalance(df.select("id_carpeta", LABEL), LABEL, "id_carpeta")


def trip_labels_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-tip label and pickup hour and weekday of every distinct trip."""
    trips = load_table(spark, data_dir, "viajes").dropDuplicates(["trip_id"])
    return trips.select(
        "trip_id", F.hour("tpep_pickup_datetime").alias("hour_of_day"),
        F.dayofweek("tpep_pickup_datetime").alias("day_of_week"),
        F.when(F.col("fare_amount") > 0, F.try_divide("tip_amount", "fare_amount")).alias("tip_ratio"),
        ratio_label("tip_amount", "fare_amount", 0.2).alias("high_tip"))


# ------------------------------------------- result statements (DuckDB SQL)

_USABLE_ROWS = """SELECT * FROM carpetas WHERE latitud IS NOT NULL AND NOT isnan(latitud)
  AND longitud IS NOT NULL AND NOT isnan(longitud) AND fecha_hecho IS NOT NULL"""
_HASH = "CAST(('0x' || substr(md5('42:' || CAST(id_carpeta AS VARCHAR)), 1, 8)) AS UBIGINT)"
_SPLIT = (f"CASE WHEN {_HASH} / 4294967296.0 < 0.6 THEN 'entrenamiento' "
          f"WHEN {_HASH} / 4294967296.0 < 0.8 THEN 'validacion' ELSE 'prueba' END")

INCIDENT_CALENDAR_FEATURES_SQL = """
SELECT id_carpeta, CAST(year(fecha_hecho) AS INTEGER) AS anio, CAST(month(fecha_hecho) AS INTEGER) AS mes,
  CAST(day(fecha_hecho) AS INTEGER) AS dia, CAST(isodow(fecha_hecho) - 1 AS INTEGER) AS dia_semana,
  CAST(quarter(fecha_hecho) AS INTEGER) AS trimestre, CAST(weekofyear(fecha_hecho) AS INTEGER) AS semana_anio,
  sin(2 * pi() * month(fecha_hecho) / 12) AS mes_sin, cos(2 * pi() * month(fecha_hecho) / 12) AS mes_cos,
  sin(2 * pi() * (isodow(fecha_hecho) - 1) / 7) AS dia_semana_sin,
  cos(2 * pi() * (isodow(fecha_hecho) - 1) / 7) AS dia_semana_cos,
  CASE WHEN isodow(fecha_hecho) >= 6 THEN 1 ELSE 0 END AS es_fin_semana
FROM carpetas WHERE fecha_hecho IS NOT NULL
"""

HOUR_DAY_PART_SQL = """
WITH h AS (SELECT id_carpeta, hora_hecho,
  CASE WHEN regexp_full_match(hora_hecho, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
       THEN CAST(substr(hora_hecho, 1, 2) AS INTEGER) END AS hora FROM carpetas)
SELECT id_carpeta, hora_hecho, hora, sin(2 * pi() * hora / 24) AS hora_sin, cos(2 * pi() * hora / 24) AS hora_cos,
  CASE WHEN hora <= 6 THEN 'Madrugada' WHEN hora <= 12 THEN 'Mañana' WHEN hora <= 18 THEN 'Tarde'
       WHEN hora <= 23 THEN 'Noche' END AS periodo
FROM h
"""

COORDINATE_ZSCORE_SQL = f"""
WITH u AS ({_USABLE_ROWS}),
s AS (SELECT avg(latitud) AS ml, stddev_samp(latitud) AS sl, avg(longitud) AS mo, stddev_samp(longitud) AS so FROM u)
SELECT id_carpeta, CASE WHEN sl = 0 THEN 0.0 ELSE (latitud - ml) / sl END AS latitud_norm,
       CASE WHEN so = 0 THEN 0.0 ELSE (longitud - mo) / so END AS longitud_norm FROM u, s
"""

BOROUGH_DENSITY_SQL = f"""
WITH u AS ({_USABLE_ROWS}),
c AS (SELECT alcaldia_hecho, count(*) AS densidad FROM u WHERE alcaldia_hecho IS NOT NULL GROUP BY 1),
b AS (SELECT min(densidad) AS lo, max(densidad) AS hi FROM c)
SELECT u.id_carpeta, u.alcaldia_hecho, c.densidad,
  CASE WHEN c.densidad IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (c.densidad - lo) * 1.0 / (hi - lo) END
    AS densidad_norm
FROM u LEFT JOIN c USING (alcaldia_hecho), b
"""

EQUAL_WIDTH_BINS_SQL = f"""
WITH u AS ({_USABLE_ROWS}),
s AS (SELECT min(latitud) AS la, max(latitud) AS lb, min(longitud) AS oa, max(longitud) AS ob FROM u)
SELECT id_carpeta,
  CAST(CASE WHEN lb = la THEN 0 ELSE least(greatest(ceil((latitud - la) / ((lb - la) / 50)) - 1, 0), 49) END AS INTEGER)
    AS lat_bin,
  CAST(CASE WHEN ob = oa THEN 0 ELSE least(greatest(ceil((longitud - oa) / ((ob - oa) / 50)) - 1, 0), 49) END AS INTEGER)
    AS lon_bin
FROM u, s
"""

_GRID = f"""
WITH u AS ({_USABLE_ROWS}),
s AS (SELECT min(latitud) AS la, max(latitud) AS lb, min(longitud) AS oa, max(longitud) AS ob FROM u),
b AS (SELECT
  CAST(CASE WHEN lb = la THEN 0 ELSE least(greatest(floor((latitud - la) / ((lb - la) / 50)), 0), 49) END AS INTEGER) AS lat_bin,
  CAST(CASE WHEN ob = oa THEN 0 ELSE least(greatest(floor((longitud - oa) / ((ob - oa) / 50)), 0), 49) END AS INTEGER) AS lon_bin
  FROM u, s),
g AS (SELECT lat_bin, lon_bin, count(*) AS n FROM b GROUP BY 1, 2)"""

DENSITY_GRID_SQL = _GRID + """
SELECT lat_bin, lon_bin, n, la + lat_bin * ((lb - la) / 50) AS lat_desde, la + (lat_bin + 1) * ((lb - la) / 50) AS lat_hasta,
  oa + lon_bin * ((ob - oa) / 50) AS lon_desde, oa + (lon_bin + 1) * ((ob - oa) / 50) AS lon_hasta FROM g, s
"""

GRID_HOTSPOTS_SQL = _GRID + """,
v AS (SELECT a.lat_bin, a.lon_bin, a.n, CAST(sum(b.n) AS BIGINT) AS vecindad FROM g a JOIN g b
      ON abs(a.lat_bin - b.lat_bin) <= 1 AND abs(a.lon_bin - b.lon_bin) <= 1 GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY vecindad DESC, lat_bin, lon_bin) AS INTEGER) AS rango, lat_bin, lon_bin, n, vecindad
FROM v ORDER BY vecindad DESC, lat_bin, lon_bin LIMIT 10
"""

LABEL_ENCODING_SQL = f"""
WITH u AS ({_USABLE_ROWS}),
l AS (SELECT 'delito' AS columna, coalesce(delito, 'UNKNOWN') AS valor, delito IS NOT NULL AS r FROM u
      UNION ALL SELECT 'categoria_delito', coalesce(categoria_delito, 'UNKNOWN'), categoria_delito IS NOT NULL FROM u
      UNION ALL SELECT 'alcaldia_hecho', coalesce(alcaldia_hecho, 'UNKNOWN'), alcaldia_hecho IS NOT NULL FROM u
      UNION ALL SELECT 'fiscalia', coalesce(fiscalia, 'UNKNOWN'), fiscalia IS NOT NULL FROM u),
k AS (SELECT columna FROM l GROUP BY 1 HAVING bool_or(r)),
d AS (SELECT DISTINCT columna, valor FROM l WHERE columna IN (SELECT columna FROM k))
SELECT columna, valor, CAST(row_number() OVER (PARTITION BY columna ORDER BY valor) - 1 AS INTEGER) AS codigo FROM d
"""

FREQUENCY_INDEX_SQL = """
WITH c AS (SELECT delito, count(*) AS n FROM carpetas GROUP BY 1)
SELECT delito, n, CAST(row_number() OVER (ORDER BY n DESC, delito ASC NULLS LAST) - 1 AS INTEGER) AS indice FROM c
"""

HASH_RANDOM_SPLIT_SQL = f"""
SELECT id_carpeta, CAST({_HASH} AS BIGINT) AS h, {_SPLIT} AS split FROM (SELECT DISTINCT id_carpeta FROM carpetas)
"""

STANDARD_SCALE_TRAIN_SQL = f"""
WITH u AS (SELECT id_carpeta, latitud, longitud, {_SPLIT} AS split FROM ({_USABLE_ROWS})),
s AS (SELECT avg(latitud) AS ml, stddev_pop(latitud) AS sl, avg(longitud) AS mo, stddev_pop(longitud) AS so
      FROM u WHERE split = 'entrenamiento')
SELECT id_carpeta, split, CASE WHEN sl = 0 THEN 0.0 ELSE (latitud - ml) / sl END AS latitud_z,
       CASE WHEN so = 0 THEN 0.0 ELSE (longitud - mo) / so END AS longitud_z FROM u, s
"""

TRAINING_SET_PERSIST_SQL = f"""
SELECT {_SPLIT} AS split, count(*) AS filas, count(DISTINCT id_carpeta) AS casos FROM ({_USABLE_ROWS}) GROUP BY 1
"""

TRIP_LABELS_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM viajes)
SELECT trip_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day,
  CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week,
  CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount END AS tip_ratio,
  CASE WHEN tip_amount IS NULL THEN NULL WHEN fare_amount > 0 AND tip_amount / fare_amount > 0.2 THEN 1 ELSE 0 END
    AS high_tip
FROM t
"""

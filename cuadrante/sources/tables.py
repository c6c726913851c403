"""The project's named tables, read as Parquet from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the jobs read: incident records, borough catalogue, holiday
# calendar, taxi trips and the exported model outputs.
TABLES = (
    "carpetas", "alcaldias", "festivos", "viajes", "pronosticos",
    "puntajes", "reconstrucciones", "resultados",
)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; filters and projections applied
    later are pushed into this scan by the optimizer."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

"""How long after a report file lands its rows show in the daily borough counts.

Each micro-batch adds its rows to the newest complete count table and writes the
sum as a table of its own. The counts can be read from the moment that table is
complete. A file lands at its modification time, so files must be moved into the
folder whole. Both times are kept by the file system. A batch that runs again
after a failure finds its own table complete, leaves it as it is and reports the
same latencies.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadrante.streaming.alerts import finished_versions, write_version
from cuadrante.streaming.daily_counts import daily_counts

LATENCY_COLUMNS = ["archivos", "filas", "filas_contadas", "latencia_min_s", "latencia_media_s", "latencia_max_s"]


def publish_batch(batch: DataFrame, batch_id: int, counts_dir: str, latency_dir: str) -> None:
    """Add a batch's rows to the counts, then write how long its files took.
    ``batch`` has the columns ``_archivo`` and ``_llegada`` beside the rows'."""
    spark = batch.sparkSession
    tables = finished_versions(spark, counts_dir)
    if batch_id not in tables:
        counts = daily_counts(batch)
        earlier = [b for b in tables if b < batch_id]
        if earlier:
            counts = counts.unionByName(spark.read.parquet(tables[max(earlier)][0]))
        write_version(counts.groupBy("alcaldia", "fecha").agg(F.sum("n").alias("n")), counts_dir, batch_id)
    shown = finished_versions(spark, counts_dir)[batch_id][1]
    files = batch.groupBy("_archivo").agg(F.count(F.lit(1)).alias("filas"), F.count("fecha_hecho").alias("contadas"),
                                          ((F.lit(shown) - F.unix_millis(F.max("_llegada"))) / 1000).alias("s"))
    latencies = files.agg(F.count(F.lit(1)), F.sum("filas"), F.sum("contadas"), F.min("s"), F.avg("s"), F.max("s")).toDF(*LATENCY_COLUMNS)
    write_version(latencies.filter("archivos > 0"), latency_dir, batch_id)


def run_measured_counts(spark: SparkSession, source_dir: str, schema: StructType, checkpoint_dir: str, counts_dir: str,
                        latency_dir: str, files_per_batch: int = 1, processing_time: str | None = None):
    """Start the measured count stream, or resume it from ``checkpoint_dir``.

    Without ``processing_time`` the query takes in every file present and stops;
    with it, it waits for more. Files without rows show nothing and are left out."""
    rows = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
                 .select("alcaldia_catalogo", "fecha_hecho", F.col("_metadata.file_path").alias("_archivo"),
                         F.col("_metadata.file_modification_time").alias("_llegada")))
    writer = (rows.writeStream.option("checkpointLocation", checkpoint_dir)
                  .foreachBatch(partial(publish_batch, counts_dir=counts_dir, latency_dir=latency_dir)))
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def read_latencies(spark: SparkSession, latency_dir: str) -> DataFrame:
    """One row per micro-batch that took in a file."""
    paths = [path for path, _ in finished_versions(spark, latency_dir).values()]
    return spark.read.option("basePath", latency_dir).parquet(*paths).select(F.col("lote").cast("long"), *LATENCY_COLUMNS)

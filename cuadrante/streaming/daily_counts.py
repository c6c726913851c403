"""Daily incident counts per borough, maintained as report files arrive.

A Structured Streaming query reads new Parquet files from a folder with the
incident table's schema, keeps running counts per (borough, day) in its
state store and, after every micro-batch, rewrites the complete count table.
There is no watermark, so rows arriving long after their day still count;
the state is bounded by boroughs × days, not by rows.  The checkpoint
records which files each batch consumed, and the table rewrite is idempotent
per batch, so stopping and restarting neither loses nor double-counts a
file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def daily_counts(stream: DataFrame, borough: str = "alcaldia_catalogo", day: str = "fecha_hecho") -> DataFrame:
    """Running counts per (borough, day); a null borough is its own group
    and rows without a day are not counted."""
    return (stream.filter(F.col(day).isNotNull())
                  .groupBy(F.col(borough).alias("alcaldia"), F.col(day).alias("fecha"))
                  .agg(F.count(F.lit(1)).alias("n")))


def run_daily_counts(spark: SparkSession, source_dir: str, schema: StructType, checkpoint_dir: str,
                     table_dir: str, files_per_batch: int = 1, available_now: bool = True,
                     processing_time: str | None = None):
    """Start (or resume from ``checkpoint_dir``) the counting stream.

    With ``available_now`` the query processes every file present, in
    batches of ``files_per_batch``, and stops; otherwise it runs with the
    given processing-time trigger until stopped.  Returns the query."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    writer = (daily_counts(stream).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current count table written by the stream."""
    return spark.read.parquet(table_dir).select("alcaldia", "fecha", "n")

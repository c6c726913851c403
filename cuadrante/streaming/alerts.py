"""Alerts for unusually busy borough days, kept current while files arrive.

A stream keeps the daily counts of every borough.  After each micro-batch, the
alerts follow anew from all counts: so a late row changes the limits of the 30
days after its own, and may raise alerts there or withdraw them.  The counts are
bounded by boroughs and days, not by rows.  Each batch writes a complete table
of its own, and readers take the newest that is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadrante.operators.series import fill_gaps
from cuadrante.streaming.daily_counts import daily_counts


def borough_alerts(counts: DataFrame, days: int = 30, deviations: float = 2.0) -> DataFrame:
    """Days whose count exceeds the mean of the ``days`` before by more than
    ``deviations`` sample deviations.

    ``counts`` has ``alcaldia``, ``fecha`` and ``n``, one row per borough and
    day; days between a borough's first and last one count as 0.  A borough's
    first ``days`` days raise no alert, nor do rows without a borough."""
    series = fill_gaps(counts.filter(F.col("alcaldia").isNotNull()), keys=["alcaldia"], ds="fecha", y="n")
    before = Window.partitionBy("alcaldia").orderBy("fecha").rowsBetween(-days, -1)
    known = series.select("alcaldia", "fecha", "n", F.avg("n").over(before).alias("media"), F.stddev_samp("n").over(before).alias("_sd"),
                          F.count("n").over(before).alias("_dias"))
    return (known.withColumn("limite", F.col("media") + deviations * F.col("_sd"))
                 .filter((F.col("_dias") == days) & (F.col("n") > F.col("limite") + 1e-9)).select("alcaldia", "fecha", "n", "media", "limite"))


def write_version(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write a batch's complete table.  A batch that runs again after a failure
    replaces its own table only."""
    df.write.mode("overwrite").parquet(f"{table_dir}/lote={batch_id}")


def finished_versions(spark: SparkSession, table_dir: str) -> dict[int, tuple[str, int]]:
    """The complete tables below ``table_dir`` by batch, each with its path and
    the time when it was complete, in milliseconds."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/lote=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    tables = {f.getPath().getParent(): f.getModificationTime() for f in found}
    return {int(p.getName().removeprefix("lote=")): (p.toString(), time) for p, time in tables.items()}


def read_newest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table of the last batch that finished writing."""
    return spark.read.parquet(max(finished_versions(spark, table_dir).items())[1][0])


def run_alerts(spark: SparkSession, source_dir: str, schema: StructType, checkpoint_dir: str, table_dir: str,
               files_per_batch: int = 1, first_day: str = "2016-01-01", processing_time: str | None = None):
    """Start the alert stream, or resume it from ``checkpoint_dir``.

    Without ``processing_time`` the query takes in every file present and
    stops; with it, it waits for more.  The checkpoint knows which files were
    counted, so a restart neither loses nor recounts one."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    counts = daily_counts(stream.filter(F.col("fecha_hecho") >= F.lit(first_day).cast("date")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(borough_alerts(batch), table_dir, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()

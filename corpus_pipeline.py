"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns the next documents.  The last one returns
the pieces of packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cuadrante.llm import ngram_join, packing, passages, quality, secrets
from cuadrante.llm.bpe import vocabulary_path
from cuadrante.session import scratch_path

def sized(df: DataFrame) -> DataFrame:
    """``n_chars`` follows the text."""
    return df.selectExpr(*[("cast(length(text) as bigint) as n_chars" if c == "n_chars" else f"`{c}`") for c in df.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that are not running text go, and documents of little else."""
    return sized(quality.clean(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word runs, the first stays."""
    return ngram_join.keep_one(docs, words=5, similar=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Long passages stay in the first document that has them."""
    return sized(passages.without_repeats(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Credentials that few sources have are replaced."""
    return sized(secrets.redact(docs))


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of full windows, from documents on the same matters."""
    return packing.pack(docs, vocabulary_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs

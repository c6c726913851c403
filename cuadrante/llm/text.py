"""Column expressions for words, and shared steps of the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
WHITE = " \t\n\x0b\x0c\r"


def words(text: Column | str) -> Column:
    """The runs of characters between ASCII white space; null has none."""
    inner = F.btrim(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit(WHITE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "\\s+"))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The same words of an Arrow column, one text's after another's, and the
    texts' borders among them."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    flat, sizes = pc.list_flatten(lists), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    there = pc.not_equal(flat, "")
    if not pc.all(there, min_count=0).as_py():  # a text without words gives one empty word
        sizes = sizes - np.bincount(np.repeat(np.arange(len(sizes)), sizes), pc.invert(there).to_numpy(zero_copy_only=False), len(sizes)).astype(np.int64)
        flat = flat.filter(there)
    return flat, np.concatenate(([0], np.cumsum(sizes)))


def lower_ascii_safe(text: Column) -> Column:
    """Lower case in which only the letters A-Z can turn into ASCII letters:
    the Kelvin sign, whose lower case is ``k``, is first made another letter."""
    return F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("å")))


def hold(df: DataFrame, **columns: Column) -> DataFrame:
    """The input row kept whole as ``row`` beside working columns, so that
    working names never clash with the input's own."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *[c.alias(n) for n, c in columns.items()])


def release(df: DataFrame, names: list[str], **columns: Column) -> DataFrame:
    """The held row's columns followed by new ones, which replace columns of
    the same name."""
    kept = [F.col("row").getField(c).alias(c) for c in names if c not in columns]
    return df.select(*kept, *[c.alias(n) for n, c in columns.items()])

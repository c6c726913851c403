"""Document fingerprints by consistent weighted sampling.

A text is a set of word shingles weighted by how often they occur.  Every
shingle draws two gamma variates and a uniform one, which depend on the
shingle alone, and the shingle with the smallest resulting value is the
sample.  Two texts share a sample with a probability equal to their
generalised Jaccard similarity: the sum of the smaller weights over the sum of
the larger ones.

Shingles draw four times.  Each time a hash deals them to 16 bins, and each
bin keeps its own sample: 64 samples for four draws a shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadrante.llm.text import words

DRAWS, BINS = 4, 16
SAMPLES = DRAWS * BINS
SHINGLE_WORDS = 5
EMPTY = "-" * 8


def shingles(own: Column, size: int) -> Column:
    """The hash of every run of ``size`` words.  Fewer words are one shingle;
    no words have none.  ``own`` is a plain column of words."""
    n = F.size(own)
    return F.when(n == 0, F.array().cast("array<bigint>")).when(n < size, F.array(F.xxhash64(own))).otherwise(
        F.transform(F.sequence(F.lit(1), n - (size - 1)), lambda i: F.xxhash64(F.slice(own, i, size))))


def drawn(shingle: Column, weight: Column, draw: int) -> tuple[Column, Column]:
    """A weighted shingle's bin and value in one draw.

    With gamma variates ``r`` and ``c`` and a uniform ``b``, the value is the
    logarithm of ``c / (y * exp(r))``, where ``y = exp(r * (t - b))`` and
    ``t = floor(ln(weight) / r + b)``."""
    one, two = F.xxhash64(shingle, F.lit(2 * draw)), F.xxhash64(shingle, F.lit(2 * draw + 1))
    uniform = lambda h, at, bits: (F.shiftrightunsigned(h, at).bitwiseAND(F.lit((1 << bits) - 1)) + F.lit(0.5)) * F.lit(2.0 ** -bits)
    r = -F.ln(uniform(one, 0, 20) * uniform(one, 20, 20))
    c = -F.ln(uniform(two, 0, 32) * uniform(two, 32, 32))
    b = uniform(one, 40, 20)
    t = F.when(weight == 1, F.lit(0)).otherwise(F.floor(F.ln(weight) / r + b))
    return F.shiftrightunsigned(one, 60).cast("int"), F.ln(c) - r * (1 + t - b)


def row_fingerprints(df: DataFrame, keys: list[str], text: str = "text", name: str = "fingerprint", size: int = SHINGLE_WORDS) -> DataFrame:
    """``keys``, which must tell rows apart, and the fingerprint of every whole
    text: eight hexadecimal digits for each sample.  Equal texts have equal
    fingerprints; null and empty texts, and those of white space only, have an
    empty one.

    Rows that lie in partitions by some of ``keys`` already are not shuffled.
    Names of keys must not begin with an underscore."""
    base = df.select(*keys, words(F.lower(F.coalesce(F.col(text), F.lit("")))).alias("_words")).select(*keys, shingles(F.col("_words"), size).alias("_all"))
    base = base.select(*keys, "_all", F.array_distinct("_all").alias("_own"))
    ordered = base.select(*keys, "_own", F.when(F.size("_own") < F.size("_all"), F.sort_array("_all")).alias("_sorted"))
    first = F.filter(F.sequence(F.lit(0), F.size("_sorted") - 1), lambda i: (i == 0) | (F.col("_sorted")[i] != F.get("_sorted", i - 1)))
    ordered = ordered.select("*", F.when(F.col("_sorted").isNotNull(), first).alias("_first"))
    counted = F.transform("_first", lambda i, j: F.struct(F.col("_sorted")[i].alias("_shingle"), (F.coalesce(F.get("_first", j + 1), F.size("_sorted")) - i).alias("_weight")))
    single = F.transform("_own", lambda x: F.struct(x.alias("_shingle"), F.lit(1).alias("_weight")))
    rows = ordered.select(*keys, F.inline_outer(F.when(F.col("_first").isNotNull(), counted).otherwise(single)))
    draws = [drawn(F.col("_shingle"), F.col("_weight"), d) for d in range(DRAWS)]
    rows = rows.select(*keys, "_shingle", *[x.alias(f"{kind}{d}") for d, pair in enumerate(draws) for kind, x in zip(("_bin", "_value"), pair)])
    least = rows.groupBy(*keys).agg(F.count("_shingle").alias("_shingles"), *[F.min(F.when(F.col(f"_bin{d}") == b, F.col(f"_value{d}"))).alias(f"_{d}_{b}") for d in range(DRAWS) for b in range(BINS)])
    samples = F.array(*[F.col(f"_{d}_{b}") for d in range(DRAWS) for b in range(BINS)])
    sample = lambda x: F.when(x.isNull(), F.lit(EMPTY)).otherwise(F.lpad(F.hex(F.xxhash64(x).bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    digits = F.when(F.col("_shingles") > 0, F.array_join(F.transform(samples, sample), "")).otherwise("")
    return least.select(*keys, digits.alias(name))


def fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint", size: int = SHINGLE_WORDS) -> DataFrame:
    """Add every whole text's fingerprint, as ``row_fingerprints`` makes it.

    The text column is dropped, so that no text is shuffled; a column called
    ``name`` is replaced, and all others pass unchanged.
    """
    # Texts are known by two hashes and their length.
    value = F.coalesce(F.col(text), F.lit(""))
    key = F.struct(F.xxhash64(value).alias("a"), F.xxhash64(value, F.lit(1)).alias("b"), F.length(value).alias("n"))
    prints = row_fingerprints(df.select(key.alias("key"), value.alias("text")).select("key.*", "text"), ["a", "b", "n"], name="print", size=size)
    kept = [c for c in df.columns if c not in (text, name)]
    held = df.select(F.struct(*kept).alias("row"), key.alias("key"))
    prints = prints.select(F.struct("a", "b", "n").alias("key"), "print")
    return held.join(prints, "key", "left").select(*[F.col("row")[c].alias(c) for c in kept], F.coalesce("print", F.lit("")).alias(name))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples of two fingerprints among those that either
    has: an estimate of their texts' generalised Jaccard similarity.  Two
    empty fingerprints are alike."""
    part = lambda x, k: F.substring(x, 8 * k + 1, F.lit(8))
    samples = F.sequence(F.lit(0), F.lit(SAMPLES - 1))
    either = F.size(F.filter(samples, lambda k: (part(a, k) != EMPTY) | (part(b, k) != EMPTY)))
    same = F.size(F.filter(samples, lambda k: (part(a, k) != EMPTY) & (part(a, k) == part(b, k))))
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).otherwise(same / either.cast("double"))

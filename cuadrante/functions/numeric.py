"""Ratio, hash and array column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """Not null and, for floating columns, not NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def pct(a: Column | str, b: Column | str) -> Column:
    """100·a/b, null when b is 0."""
    return F.try_divide(_col(a) * F.lit(100.0), _col(b))


def pct_diff(new: Column | str, old: Column | str) -> Column:
    """Relative change 100·(new − old)/old, null when old is 0."""
    return F.try_divide((_col(new) - _col(old)) * F.lit(100.0), _col(old))


def hash_bucket(c: Column | str, n: int = 4, offset: int = 2020) -> Column:
    """Non-negative bucket ``pmod(hash(c), n) + offset`` for keys with no date."""
    return F.pmod(F.hash(_col(c)), F.lit(n)) + F.lit(offset)


def split_hash(id_col: Column | str, seed: int = 42) -> Column:
    """First 8 hex digits of MD5('<seed>:<id>') as an unsigned integer.

    Depends only on the id, so a split never changes with row order or
    partitioning (seed 42 and id 7 give 1409445407)."""
    text = F.concat(F.lit(f"{seed}:"), _col(id_col).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def split_label(h: Column, cuts: list[tuple[float, str]], last: str) -> Column:
    """Label by thresholds on u = h / 2^32: the first cut with u < bound wins."""
    u = h / F.lit(float(2 ** 32))
    expr = None
    for bound, label in cuts:
        expr = F.when(u < bound, label) if expr is None else expr.when(u < bound, label)
    return expr.otherwise(last)


def ratio_label(num: Column | str, den: Column | str, threshold: float = 0.2) -> Column:
    """1 when den > 0 and num/den > threshold; 0 otherwise; null when num is null."""
    num, den = _col(num), _col(den)
    return (F.when(num.isNull(), F.lit(None).cast("int"))
            .when((den > 0) & (F.try_divide(num, den) > threshold), 1)
            .otherwise(0))


def argmax(a: Column | str) -> Column:
    """Zero-based position of the largest element of an array."""
    a = _col(a)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def row_mse(a: Column | str, b: Column | str) -> Column:
    """Mean squared difference of two equal-length numeric arrays."""
    sq = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x) / F.size(sq)


def label_text(c: Column | str, width: int = 30) -> Column:
    """Upper-cased label cut to ``width`` characters."""
    return F.upper(F.substring(_col(c).cast("string"), 1, width))

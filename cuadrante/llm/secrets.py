"""Credentials in documents, told apart by who else has them.

A value that many owners hold is an example that people copy.  A value that
stays with one or two owners looks live.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadrante.llm.text import hold, release
from cuadrante.session import cut_lineage

# By kind, in order: pattern, group that is the secret, its least length.
# A shorter match is dropped, and the search goes on behind it.
PATTERNS = {
    "assign": ("(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
}
# Kinds that count only where their owner is the only one, or one of few.
OWNED_PATTERNS = {
    "github": ("gh[pousr]_[A-Za-z0-9]+", 0, 36),
    "jwt": ("eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]+[.][A-Za-z0-9_-]+", 0, 40),
    "slack": ("xox[abprs]-[A-Za-z0-9-]+", 0, 20),
}
EVERY = PATTERNS | OWNED_PATTERNS
MOST_OWNERS = 2


def hinted(text: Column) -> Column:
    """A quick test that every text with a match passes."""
    parts = [F.contains(text, F.lit(x)) for x in ("AKIA", "ghp_", "gho_", "ghu_", "ghs_", "ghr_", "eyJ", "xox")]
    assigned = (F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))) & text.rlike(PATTERNS["assign"][0])
    return reduce(or_, parts) | assigned | text.rlike(PATTERNS["hex"][0])


def matches(text: Column, kind: str) -> Column:
    """All matches of one kind: first and last position, value and kind.
    The text between matches and the matches themselves give the positions."""
    pattern, group, least = EVERY[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("whole"), value.alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out"))

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["whole"]), F.lit(0))
        item = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= least, F.concat(a["out"], F.array(item))).otherwise(a["out"]).alias("out"))

    number = list(EVERY).index(kind)
    return F.transform(F.aggregate(parts, empty, step, lambda a: a["out"]), lambda x: F.struct(
        x["start"].alias("start"), F.lit(number).alias("order"), F.lit(kind).alias("kind"), x["end"].alias("end"), x["value"].alias("value")))


def find(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: every match in the whole text, by start and kind.
    Null and empty texts have none."""
    value = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,value:string>>")
    found = F.when(hinted(value), F.array_sort(F.concat(*[matches(value, k) for k in EVERY]))).otherwise(none)
    return release(hold(df, found=found), df.columns, secrets=F.col("found"))


def ownership(found: DataFrame, owner: str, repository: str) -> DataFrame:
    """By hash of a secret's value: the distinct owners and repositories that
    hold it.  Null names count as one owner or repository."""
    known = found.select(F.col(owner).alias("owner"), F.col(repository).alias("repository"), F.explode("secrets.value").alias("value"))
    pairs = known.select(F.sha2("value", 256).alias("hash"), F.coalesce(F.col("owner").cast("string"), F.lit("")).alias("owner"),
                         F.coalesce(F.col("repository").cast("string"), F.lit("")).alias("repository")).distinct()
    owners = pairs.groupBy("hash", "owner").count()
    return owners.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))


def judge(df: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id", most_owners: int = MOST_OWNERS) -> DataFrame:
    """Add ``secrets``, every match with ``live``: whether at most
    ``most_owners`` owners hold its value.

    Only rows with a match meet the counts, in a join on the value's hash;
    all others pass by.  Repeated rows are judged alike, each by itself.
    """
    names = [c for c in df.columns if c != "secrets"]
    hint = hinted(F.coalesce(F.col(text), F.lit("")))
    held = cut_lineage(find(df.filter(hint), text))
    counts = ownership(held, owner, repository).filter(F.col("owners") > most_owners).select("hash")
    # A row's copied values: rows meet them by their content, not by a key.
    rows = hold(held, secrets=F.col("secrets"), id=F.sha2(F.array_join("secrets.value", "\n"), 256))
    listed = rows.select("id", F.explode("secrets.value").alias("value")).distinct().select("id", "value", F.sha2("value", 256).alias("hash"))
    copied = listed.join(counts, "hash", "left_semi").groupBy("id").agg(F.collect_set("value").alias("copied"))
    flagged = lambda copies: F.transform("secrets", lambda x: x.withField("live", ~F.array_contains(copies, x["value"])))
    joined = rows.join(copied, "id", "left").select("row", flagged(F.coalesce("copied", F.array().cast("array<string>"))).alias("secrets"))
    joined = release(joined, names, secrets=F.col("secrets"))
    free = df.filter(~hint).select(*names, F.array().cast(joined.schema["secrets"].dataType).alias("secrets"))
    return joined.unionByName(free)


def redact(df: DataFrame, text: str = "text", **names) -> DataFrame:
    """The same rows and columns, with every live secret's value replaced by
    ``[secret]`` wherever it stands in its text."""
    judged = judge(df.select(F.struct(*df.columns).alias("held"), F.col(text).alias("body"), *[F.col(c).alias(k) for k, c in (
        {"owner": "source", "repository": "doc_id"} | names).items()]), "body", "owner", "repository")
    live = F.filter("secrets", lambda x: x["live"])
    # Longer values first, so that no part of one is left behind.
    values = F.array_sort(F.array_distinct(live["value"]), lambda a, b: F.length(b) - F.length(a))
    clean = F.when(F.size(live) > 0, F.aggregate(values, F.col("body"), lambda t, v: F.replace(t, v, F.lit("[secret]")))).otherwise(F.col("body"))
    return judged.select(*[clean.alias(c) if c == text else F.col("held")[c].alias(c) for c in df.columns])


def secret_spans(spark, data_dir: str) -> DataFrame:
    """Every document's secrets: counts, and spans as ``kind:start:end``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    judged = judge(docs)
    spans = lambda keep: F.array_join(F.transform(F.filter("secrets", keep), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = lambda x: x["order"] < len(PATTERNS)
    many = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return judged.select("doc_id", *map(many, PATTERNS), F.sha2(spans(base), 256).alias("base_sha256"), spans(lambda x: base(x) | x["live"]).alias("spans"))

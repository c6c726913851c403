"""Line-first cleaning of documents.

Every line is judged by itself: lines without a sentence mark, lines crowded
with signs, menus, notices of web pages and repeats of earlier lines go.  A
document that loses too much of its text in this way is rejected, as is one
that is very short or repeats itself.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadrante.llm.text import hold, release, words

# Marks that end a sentence in the scripts that web text mostly uses.
SENTENCE_MARK = "[.!?…。！？।؟]"
# Separators between the items of a menu or a path of links.
MENU = "[|>»·].*[|>»·].*[|>»·]"
# Notices that pages repeat around their text, in lower case.
NOTICES = ("enable javascript", "use cookies", "uses cookies", "accept cookies", "accept all cookies", "privacy policy",
           "terms of use", "terms of service", "click here", "sign in to", "sign up for", "subscribe to", "lorem ipsum")


def line_fails(line: Column) -> Column:
    """Whether a line is not running text: no sentence mark, more than two
    signs beside 15% of its length, three menu marks or, in a line of up to
    200 characters, a page notice."""
    size = F.length(line)
    signs = size - F.length(F.regexp_replace(line, "\\p{Punct}", ""))
    notice = reduce(or_, [F.contains(F.lower(line), F.lit(x)) for x in NOTICES])
    return (~(F.endswith(line, F.lit(".")) | line.rlike(SENTENCE_MARK)) | (signs > 2 + 0.15 * size)
            | line.rlike(MENU) | ((size <= 200) & notice))


def measure(df: DataFrame, text: str = "text", least_words: int = 50, most_repeated: float = 0.5,
            least_kept: float = 0.7) -> DataFrame:
    """Add the counts and verdicts of the rules to every row.

    ``n_words``, ``word_chars``; ``n_symbols`` of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word windows that occur twice or more;
    ``base_failed``: fewer than ``least_words`` words or a larger share of
    repeated words than ``most_repeated``;
    ``cleaned``: the text without its failing lines;
    ``kept``: false if ``base_failed``, or if the lines with a word keep less
    than ``least_kept`` of their characters.

    Null and empty texts have no words, an empty ``cleaned`` and are not
    kept.  Columns of these names are replaced; all others pass unchanged.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    out = hold(df, text=value, words=words(text), lines=F.filter(F.split(value, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != ""))
    n = F.size("words")
    # A window's hash in the upper bits, its place in the lower ones: sorted,
    # equal windows lie side by side.
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(n))) - 1
    out = out.select("row", "text", "lines", "words", n.alias("n"), F.length(F.array_join("words", "")).alias("chars"),
                     low.alias("low"), F.bitwise_not(low).alias("high"))
    word = F.col("words")
    out = out.select("row", "text", "lines", "n", "chars", "low", "high", F.when(F.col("n") > 3, F.sort_array(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("n").cast("long") - 3),
        lambda i: F.xxhash64(F.slice(word, i.cast("int") + 1, 3)).bitwiseAND(F.col("high")).bitwiseOR(i))))
        .otherwise(F.array().cast("array<bigint>")).alias("windows"))
    equal = F.filter(F.sequence(F.lit(1), F.size("windows") - 1), lambda i: F.col("windows")[i - 1].bitwiseXOR(
        F.col("windows")[i]).bitwiseAND(F.col("high")) == 0)
    out = out.select("row", "text", "lines", "n", "chars", "low", "windows", F.when(F.size("windows") > 1, equal).otherwise(
        F.array().cast("array<int>")).alias("equal"), F.array_distinct("lines").alias("own"))
    places = F.flatten(F.transform("equal", lambda i: F.array(*[F.col("windows")[x].bitwiseAND(F.col("low")) for x in (i - 1, i)])))
    out = out.select("row", "text", "lines", "n", "chars", F.sort_array(F.array_distinct(places)).alias("at"), "own")
    # Each repeated window covers three words, fewer where the next one starts.
    covered = F.aggregate("at", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")), lambda a, x: F.struct(
        (a["n"] + F.least(F.lit(3).cast("long"), x - a["last"])).alias("n"), x.alias("last")), lambda a: a["n"])
    out = out.select("row", "text", "lines", "n", "chars", covered.alias("repeated"), "own", F.filter("own", lambda x: ~line_fails(x)).alias("good"))
    total = lambda x: F.aggregate(x, F.lit(0), lambda a, line: a + F.length(line))
    n, repeated = F.col("n").cast("long"), F.col("repeated")
    failed = (n < least_words) | (repeated > most_repeated * n)
    symbols = F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]", ""))
    return release(
        out, df.columns, n_words=n, word_chars=F.col("chars").cast("long"), n_symbols=symbols.cast("long"),
        n_dup_lines=(F.size("lines") - F.size("own")).cast("long"), n_repeat_words=repeated, base_failed=failed,
        cleaned=F.when((F.size("good") == F.size("lines")), F.col("text")).otherwise(F.array_join("good", "\n")),
        kept=~failed & (total("good") >= least_kept * total("lines")))


def clean(df: DataFrame, text: str = "text", **limits) -> DataFrame:
    """The kept documents with their failing lines removed; same columns."""
    out = measure(df.select(F.struct(*df.columns).alias("held"), F.col(text).alias("body")), "body", **limits)
    # The row number, always 0 or more, keeps the filter behind the rules.
    # Before them it would work each of them out anew for every word.
    out = out.withColumn("row_number", F.monotonically_increasing_id()).filter("kept and row_number >= 0")
    return out.select(*[F.col("cleaned").alias(c) if c == text else F.col("held")[c].alias(c) for c in df.columns])


def quality_counts(spark, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return measure(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")

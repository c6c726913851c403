"""License notices in documents: an exact set-similarity join.

Stretches of a document and the known notices are sets of words.  A notice is
found where a stretch holds at least a given share of its words.  The notices'
words are ordered by their frequency over all documents, rarest first.  A
stretch that meets the threshold holds one of the notice's first few words in
that order, so only stretches with such a word are compared at all.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadrante.llm.text import hold, lower_ascii_safe, release

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Phrases that count wherever their words stand consecutively.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
# Notices by label.
NOTICES = {
    "agpl-3.0": "GNU Affero General Public License",
    "apache-2.0": "licensed under the Apache License Version 2.0",
    "bsd": "Redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-4.0": "licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc-4.0": "licensed under CC BY NC 4.0",
    "cc-by-sa-4.0": "licensed under CC BY SA 4.0",
    "cc0-1.0": "CC0 1.0 Universal Public Domain Dedication",
    "gpl-3.0": "licensed under the GNU General Public License version 3",
    "mit": "released under the MIT License",
    "mit-text": "Permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl-2.0": "subject to the terms of the Mozilla Public License v. 2.0",
}


def license_words(text: Column) -> Column:
    """Lower-case runs of letters, digits and all characters beyond ASCII."""
    return F.filter(F.split(lower_ascii_safe(text), SEPARATORS), lambda w: w != "")


def phrase_places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand consecutively, counted from 0."""
    first, *rest = phrase.split()
    here = lambda i: [F.get(words, i + k + 1) == w for k, w in enumerate(rest)]

    def match(i: Column) -> Column:
        found = words[i] == first
        for x in here(i):
            found = found & x
        return found

    there = F.array_contains(words, first) & F.array_contains(words, rest[-1])
    return F.when(there, F.filter(F.sequence(F.lit(0), F.size(words) - 1), match)).otherwise(F.array().cast("array<int>"))


def scan(df: DataFrame, text: str = "text", notices: dict[str, str] | None = None, threshold: float = 0.9) -> DataFrame:
    """Add ``n_words``, ``places`` (word position and label of every phrase),
    ``notices`` (labels found by the join) and ``score``, the largest share of
    a phrase's or notice's words that a stretch of the text holds among those
    that meet ``threshold``, else 0.

    Null and empty texts have no words and no labels.  Columns of these names
    are replaced; all others pass unchanged.
    """
    sets = {label: sorted(set(re.sub(SEPARATORS, " ", notice.lower()).split())) for label, notice in (notices or NOTICES).items()}
    vocabulary = sorted({w for own in sets.values() for w in own})
    known = F.array(*map(F.lit, vocabulary))
    worded = hold(df, words=license_words(F.col(text)))

    # One row for each word of the notices: the only counts that the driver sees.
    frequency = dict(worded.select(F.explode(F.array_intersect("words", known)).alias("word")).groupBy("word").count().collect())
    order = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}
    ranks = {label: sorted(order[w] for w in own) for label, own in sets.items()}
    need = {label: math.ceil(threshold * len(own)) for label, own in sets.items()}
    reach = max(len(notice.split()) for notice in (notices or NOTICES).values())
    by_rank = sorted(vocabulary, key=order.get)

    def holds(stretch: Column, label: str) -> Column:
        """Length and prefix filters, then the exact overlap of a stretch's
        sorted ranks with the notice's."""
        own, least = ranks[label], need[label]
        prefix = F.array(*map(F.lit, own[:len(own) - least + 1]))
        return (F.size(stretch) >= least) & F.arrays_overlap(stretch, prefix) & (share(stretch, label) >= least / len(own))

    def share(stretch: Column, label: str) -> Column:
        return F.size(F.array_intersect(stretch, F.array(*map(F.lit, ranks[label])))) / F.lit(float(len(ranks[label])))

    # The whole text is the first stretch; only texts that pass as a whole are
    # cut into overlapping ones, in which any run of ``reach`` words lies whole.
    numbers = F.create_map(*[x for i, w in enumerate(by_rank) for x in (F.lit(w), F.lit(i))])
    rank = lambda words: F.sort_array(F.transform(F.array_intersect(words, known), lambda w: numbers[w]))
    labelled = lambda places, label: F.transform(places, lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))
    places = F.concat(*[labelled(phrase_places(F.col("words"), phrase), label) for label, phrase in PHRASES.items()])
    out = worded.select("row", "words", places.alias("places"), rank(F.col("words")).alias("all"))
    possible = F.array_compact(F.array(*[F.when(holds(F.col("all"), label), F.lit(label)) for label in sets]))
    out = out.select("row", "words", "places", possible.alias("possible"))
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(reach))
    stretches = F.when(F.size("possible") > 0, F.transform(starts, lambda i: rank(F.slice("words", i + 1, 2 * reach))))
    out = out.select("row", F.size("words").cast("long").alias("n_words"), "places", "possible", stretches.alias("stretches"))
    largest = lambda label: F.array_max(F.transform(F.filter("stretches", lambda s: holds(s, label)), lambda s: share(s, label)))
    best = [F.when(F.array_contains("possible", label), F.struct(largest(label).alias("share"), F.lit(label).alias("label"))) for label in sets]
    out = out.select("row", "n_words", "places", F.filter(F.array(*best), lambda x: x["share"].isNotNull()).alias("found"))
    score = F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max(F.col("found.share")), F.lit(0.0)))
    return release(out, df.columns, n_words=F.col("n_words"), places=F.col("places"), notices=F.col("found.label"), score=score)


def license_labels(spark, data_dir: str) -> DataFrame:
    """Every document's license phrases and notices."""
    found = scan(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    at, names = F.col("places.at"), lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(at).cast("long").alias("first_word"),
        F.array_max(at).cast("long").alias("last_word"), names(F.col("places.label")).alias("base_labels"),
        names(F.concat("places.label", "notices")).alias("labels"), "score")

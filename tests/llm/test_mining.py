"""Phrases, hard negatives and languages against plain versions of themselves,
over small tables with null, empty, repeated and tied rows."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuadrante.llm import bpe, languages, negatives, phrases, warc


def plain_phrases(rows, support, most):
    pieces, out = collections.defaultdict(list), []
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        pieces[lang or "und"] += [re.findall("[^\x20\x09]+", p) for p in re.split("[.,;:!?\x0A-\x0D]", text)]
    for lang, own in pieces.items():
        n, f = sum(map(len, own)), collections.Counter(tuple(w[i:i + m]) for w in own for m in range(1, 6) for i in range(len(w) - m + 1))
        good = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        held = {p[i:i + m] for p, a in good.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if a >= good[p[i:i + m]]}
        scored = []
        for p, a in good.items():
            if p not in held:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], n))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r, n) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [600, 24 << 20])
def test_phrases_equal_plain_counts(spark, monkeypatch, shard):
    draw = random.Random(3)
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
    words = ["to", "Be", "or", "not", "été", "İs", " x", "new", "York", "City"]
    rows = [("en", None), ("en", ""), (None, "Be, be be\tbe  be"), ("xx", ".,;"), ("en", "to be or not to be. " * 30)]
    rows += [(draw.choice(["en", "en", "fr", None]), draw.choice(["", " "]).join(w + draw.choice([" ", "  ", "\t", ". ", "\n", " ", " "]) for w in draw.choices(words, k=40))) for _ in range(60)]
    docs = spark.createDataFrame([(lang, text, 7) for lang, text in rows], "lang string, text string, phrase int").repartition(3)
    got = phrases.collocations(docs, support=4, most=40).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    want = plain_phrases(rows, 4, 40)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 60


def test_rare_phrases_are_not_counted_in_large_tables(spark, monkeypatch):
    """Many shards with few of the words each, made up for the test."""
    draw, shards = np.random.default_rng(1), phrases.shards
    monkeypatch.setattr(phrases, "shards", lambda batches: (shard for b in batches for at in range(0, b.num_rows, 10) for shard in shards([b.slice(at, 10)])))
    rows = [("en", " ".join(f"w{k}" for k in draw.integers(0, 200, 2000))) for _ in range(600)]
    seen, add_up = spark.sparkContext.accumulator(0), phrases.add_up

    def counted(new, added):
        seen.add(sum(map(len, new)))
        return add_up(new, added)

    monkeypatch.setattr(phrases, "add_up", counted)
    found, _ = phrases.frequent(spark.createDataFrame(rows, "lang string, text string"), 100, 5)
    assert found.count() == 200
    # Pairs occur some 30 times and longer phrases hardly twice, so hardly any is looked at again.
    assert 0 < seen.value < 50_000


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def plain_negatives(rows):
    known = {}
    for i, v, label in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            known[i] = min(known.get(i, (math.inf,)), (label, [math.floor(256 * x) for x in v]))
    out = []
    for i, (label, v) in known.items():
        if i % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j, own) for j, (own, w) in known.items() if j != i)
            for s, p in [(-s, j) for s, j, own in scored if own == label][:5]:
                near = [(j, -t) for t, j, own in scored if own != label and 30 * s <= -100 * t <= 90 * s][:10]
                out += [(i, p, rank, j, s, t) for rank, (j, t) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 3000.0])
def test_negatives_equal_plain_search(spark, monkeypatch, scale):
    draw = random.Random(5)
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 9)
    monkeypatch.setattr(negatives, "SCORES_AT_ONCE", 500)
    vector = lambda: [scale * round(draw.gauss(0.2, 0.4), 1) for _ in range(4)]
    rows = [(i, vector(), draw.randrange(3)) for i in range(200)]
    rows += [(300 + i, rows[10][1], i % 2) for i in range(40)]  # ties
    rows += [(400, None, 1), (410, [1.0, None, 0.0, 0.0], 1), (420, [math.nan] * 4, 1), (430, [math.inf] * 4, 1), (440, vector(), None), (None, vector(), 1), (450, [1.0], 1), (460, [], 2), rows[20]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    rows = [(i, v and [None if x is None else x for x in v], label) for i, v, label in df.select("vec_id", "embedding", "label").collect()]
    want = plain_negatives(rows)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 500
    assert negatives.hard_negatives(df, F.lit(False)).count() == 0


def plain_parse(text, sample):
    """Greedy parsing by substring search, restarted where segments begin."""
    n = 0
    for at in range(0, len(text), languages.SEGMENT):
        part, i = text[at:at + languages.SEGMENT], 0
        while i < len(part):
            size = 1
            while i + size < len(part) and part[i:i + size + 1] in sample:
                size += 1
            i, n = i + size, n + 1
    return n


def test_phrase_counts_equal_plain_parsing():
    draw = random.Random(7)
    text = lambda n, letters: bytes(draw.choice(letters) for _ in range(n))
    samples = {"a": text(900, b"abcd"), "b": text(700, b"bcde"), "c": b"x"}
    texts = [b"", b"a", b"zz", text(1300, b"abcdez"), samples["a"][100:400], text(512, b"bc")]
    parser = languages.Parser(samples)
    got = parser.phrases(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert got.tolist() == [[plain_parse(t, samples[name]) for name in "abc"] for t in texts]


def test_languages_of_held_out_texts(spark):
    draw = random.Random(9)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "er", "ung", "ei"], "cc": ["да", "не", "ост", "ка"]}
    text = lambda lang, n: " ".join("".join(draw.choices(syllables[lang], k=draw.randint(1, 4))) for _ in range(n))
    rows = [(i, lang := draw.choice(list(syllables)), text(lang, draw.choice([4, 30, 900]))) for i in range(200)]
    odd = [(900, "aa", None), (901, None, text("bb", 20)), (902, "cc", ""), (903, "aa", "12 — 34!")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "doc_id long, lang string, text string, score double")
    parser = languages.learn(docs.filter("doc_id < 100 or doc_id >= 900"))
    got = {r["doc_id"]: r for r in languages.identify(docs, parser).collect()}
    assert len(got) == 204 and all(got[i]["lang_pred"] == lang for i, lang, _ in rows)
    assert got[901]["lang_pred"] == "bb" and all(tuple(got[i])[-2:] == ("und", 0.0) for i in (900, 902, 903))
    assert all(0 <= r["score"] <= 1 for r in got.values())
    none = languages.identify(docs, languages.learn(docs.limit(0)))
    assert {r[0] for r in none.select("lang_pred").collect()} == {"und"}


def test_archives_keep_both_payloads_of_a_repeated_id(spark, tmp_path):
    rows = [(1, "a" * 200), (2, "a" * 200), (2, "b" * 300), (2, None), (None, "c" * 200)]
    index = warc.write_archives(spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, url string, html string"), str(tmp_path))
    got = sorted((r["page_id"], r["payload_bytes"], r["record_type"], r["payload"]) for r in warc.read_records(index).collect())
    assert got == [(1, 200, "response", b"a" * 200), (2, 0, "response", b""), (2, 200, "revisit", None), (2, 300, "response", b"b" * 300)]


def test_a_full_memory_changes_no_token(monkeypatch):
    import pyarrow as pa
    texts = [" ".join(f"word{i * k % 97}x{i}" for i in range(60)) for k in range(1, 8)]
    whole = bpe.WordEncoder(bpe.vocabulary_path()).encode(pa.array(texts)).to_pylist()
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 1000)
    monkeypatch.setattr(bpe, "REMEMBERED_PAIRS", 10)
    small = bpe.WordEncoder(bpe.vocabulary_path())
    assert [small.encode(pa.array([t])).to_pylist()[0] for t in texts] == whole

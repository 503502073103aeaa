"""Importance resampling against a plain version that looks at one feature at a time."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from memberlens.llm import importance_sampling
from memberlens.llm.importance_sampling import bucket_gains, draw, resample, weigh


def features(text):
    text = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return words, [crc32(f.encode()) % 10_000 for f in [*words, *[f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]]]


def test_draw_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(importance_sampling, "WORDS_AT_ONCE", 7)
    rng = random.Random(11)
    # Made up for the test: words in several scripts, other signs between them, and odd rows.
    words = ["Tree", "tree", "É", "ß", "x9", "12", "東京", "b", "Ångström", "über"]
    texts = [None, "", " .,! ", "one", "É é", *["".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-"])
                                                    for _ in range(rng.choice([5, 19, 20, 21, 60]))) for _ in range(60)]]
    texts += texts[-3:]
    target = ["tree 12 b", None, "über b b tree"]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id int, text string, weight int, _place string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    s, t = (Counter(b for x in some for b in features(x)[1]) for some in (texts, target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    rows = []
    for i, text in enumerate(texts):
        n_words, buckets = len(features(text)[0]), features(text)[1]
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    ranked = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: n for n, r in enumerate(ranked[:25 * len(ranked) // 100], 1)}
    found = draw(weigh(docs.repartition(4), bucket_gains(docs, wanted)))
    assert sorted(found.select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()) == [(*r, rank.get(r[0])) for r in rows]
    drawn = {r["doc_id"]: r["text"] for r in resample(docs, wanted).collect()}
    assert drawn == {i: texts[i] for i in rank}


def test_no_documents_or_ids(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert draw(weigh(empty, bucket_gains(empty, empty))).count() == 0
    text = "word " * 30
    nameless = spark.createDataFrame([(None, text)] * 8, "doc_id bigint, text string")
    assert sorted(r["rank"] for r in resample(nameless, empty).collect()) == [1, 2]

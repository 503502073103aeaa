"""Choose documents that look like a target collection.

Single words and pairs of neighbours are hashed into a fixed number of buckets.  A bucket's
gain is the logarithm of how much more often its features occur in the target texts than in
the corpus, and a document's weight is the mean gain over its features.  Adding noise of the
Gumbel distribution to the weights and taking the highest sums draws documents without
replacement, each with a chance that grows with its weight.

A null text has no words.  Ties go to the smaller id, then to the smaller hash of the text;
rows that are equal in both are drawn in any order, as they can't be told apart.  A row
without an id is drawn like any other.  Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.counting import corpus_counts
from memberlens.llm.tables import documents, stored
from memberlens.llm.words import slices
from memberlens.operators.ranking import number_rows

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
# Digits, lower-case letters and all characters outside ASCII, as bytes of UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SENTINEL = b"\n"
WORDS_AT_ONCE = 500_000


def hashed_features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all words and word pairs of ``texts``: the text and bucket of each feature,
    and the number of words of each text.

    The texts are joined, with a sentinel between them that no word contains, and searched in
    one pass.  Where each text starts tells which pairs would cross from one to the next."""
    encoded = [(text or "").encode() for text in texts]
    starts = np.cumsum([0, *[len(text) + len(SENTINEL) for text in encoded[:-1]]])
    found = WORD.finditer(SENTINEL.join(encoded).lower())
    last_hash, last_text = 0, -1
    while matches := list(islice(found, WORDS_AT_ONCE)):
        words = [match[0] for match in matches]
        text = np.searchsorted(starts, [match.start() for match in matches], "right") - 1
        hashes = list(map(crc32, words))
        # a checksum can be continued: that of "a b" from that of "a"
        pairs = list(map(crc32, map(b" ".__add__, words), [last_hash, *hashes[:-1]]))
        inside = text == np.append(last_text, text[:-1])
        last_hash, last_text = hashes[-1], text[-1]
        yield (np.concatenate([text, text[inside]]),
               np.concatenate([np.array(hashes), np.array(pairs)[inside]]) % BUCKETS,
               np.bincount(text, minlength=len(texts)))


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in slices(batches):
        for _, buckets, _ in hashed_features(batch.column("text").to_pylist()):
            counts += np.bincount(buckets, minlength=BUCKETS)
    return {"features": counts}


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Each bucket's gain in thousandths, from all texts of both tables."""
    none = np.zeros(BUCKETS, np.int64)
    corpus, wanted = (corpus_counts(table.select("text"), _feature_counts, BUCKETS).get("features", none).tolist()
                      for table in (docs, target))
    corpus_size, wanted_size = float(sum(corpus) + BUCKETS), float(sum(wanted) + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * corpus_size / ((s + 1) * wanted_size)))
                     for s, t in zip(corpus, wanted, strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, text, n_words, n_features, weight`` for every row of ``docs``.  The weight is
    the mean gain, rounded down; 0 without features."""
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, features, total = np.zeros((3, batch.num_rows), np.int64)
            for text, buckets, n_words in hashed_features(batch.column("text").to_pylist()):
                words += n_words
                features += np.bincount(text, minlength=batch.num_rows)
                total += np.bincount(text, gains[buckets], batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), *map(pa.array, (words, features, total // np.maximum(features, 1)))],
                ["doc_id", "text", "n_words", "n_features", "weight"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(weighed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string, "
                                    "n_words bigint, n_features bigint, weight bigint")


def draw(weighed: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``score`` and ``rank`` to weighed rows.  Of the rows with at least ``least_words``
    words, ``percent`` of a hundred are drawn and ranked from 1; the others have no rank.

    The noise depends on the seed and the id alone, so a draw can be repeated."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    unit = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    # Stored, because ranking passes over the rows more than once.
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000.0 * F.log(-F.log(unit)))), "weighed_texts")
    allowed = F.col("n_words") >= least_words
    order = [(~allowed).asc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    if "text" in weighed.columns:
        order.append(F.xxhash64("text"))
    numbered = number_rows(scored, order, "_place")
    drawn = F.floor(numbered.where(allowed).count() * F.lit(percent) / 100)
    return numbered.withColumn("rank", F.when(allowed & (F.col("_place") <= drawn), F.col("_place"))).drop("_place")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """The texts of ``docs`` drawn for their likeness to ``target``, with weights and ranks."""
    return draw(weigh(docs, bucket_gains(docs, target)), percent, seed).where("rank is not null")


def importance_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights, scores and ranks of all ``documents``, with ``benchmark`` as the target."""
    docs = documents(spark, tables_dir)
    gains = bucket_gains(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return draw(weigh(docs, gains).drop("text")).select("doc_id", "n_features", "weight", "score", "rank")

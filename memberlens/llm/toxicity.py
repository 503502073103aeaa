"""Toxicity of documents, from how often each class uses words and word pairs.

Both are counted on toxic documents and on ordinary ones.  An
expression's count is discounted by its distinct contexts, not its repeats, so rare
ones and those that only copies of one text share fall back on contexts counted
over both classes.  Both classes give that backoff the same share of weight, and an
expression that neither class has established says nothing.  A text is
judged by how much likelier its words are in toxic documents, over the whole text
and in its worst passages; a logistic curve turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.counting import corpus_counts
from memberlens.llm.language_mixture import held_out
from memberlens.llm.near_copies import CELLS, key_bit, wanted_keys
from memberlens.llm.tables import documents, stored
from memberlens.llm.words import LOWER_ASCII, mixed, slices, text_bytes, word_hashes, word_spans

ALL_WORDS = 0  # stands for any word where words are counted
COUNTED_AT_ONCE = 4_000_000
DISCOUNT = 2.5
PRIOR = 2.0
LEAST_ORDINARY = 4.0  # rarer expressions of ordinary texts alone say almost nothing
WINDOWS = (1, 3, 12)
CALIBRATION_ROWS = 20_000
THRESHOLD = 0.3
UNLEARNED = -3.0  # log-odds without labels
FEATURES = ["mean", *[f"worst_{w}" for w in WINDOWS], "length"]

_TO_WORDS = LOWER_ASCII.copy()
_TO_WORDS[[b for b in range(128) if not chr(b).isalnum()]] = 32


def _expressions(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Per word: its row, its hash, the hash of its pair with the word before it, and
    hashes of what stands before the word and before the pair.  Case and ASCII
    punctuation don't count, and a row's first word follows nothing."""
    data, offsets = text_bytes(batch.column("text"))
    data = _TO_WORDS[data]
    first, end, row = word_spans(data, offsets)
    hashes = word_hashes(data, first, end)
    before = np.zeros((2, len(hashes)), np.uint64)
    for back in (1, 2):
        before[back - 1, back:] = np.where(row[back:] == row[:-back], hashes[:-back], 0)
    return row, hashes, mixed(before[0] * np.uint64(3) + hashes), before[0], before[1]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each class uses each word and pair, and which of 64 groups of contexts it
    had; the row of ``ALL_WORDS`` counts the words of the class."""
    held: list[tuple[np.ndarray, ...]] = []

    def counted() -> Iterator[pa.RecordBatch]:
        toxic, keys, contexts = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        for k in (0, 1):
            own = keys[toxic == k]
            if not len(own):
                continue
            order = np.argsort(own)
            own, bits = own[order], np.uint64(1) << (contexts[toxic == k][order] & np.uint64(63))
            first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            times, masks = np.diff(np.append(first, len(own))), np.bitwise_or.reduceat(bits, first)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(own[first].view(np.int64), ALL_WORDS)), pa.array(np.full(len(first) + 1, k, np.int32)),
                pa.array(np.append(times, len(own) // 2)), pa.array(np.append(masks.view(np.int64), -1))], ["expression", "toxic", "n", "mask"])

    for batch in slices(batches):
        row, word, pair, before, before_pair = _expressions(batch)
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[row]
        held.append((np.tile(toxic, 2), np.concatenate([word, pair]), np.concatenate([before, before_pair])))
        if sum(len(keys) for _, keys, _ in held) > COUNTED_AT_ONCE:
            yield from counted()
    if held:
        yield from counted()


def established_expressions(labelled: DataFrame) -> DataFrame:
    """``expression, seen_0, seen_1``: discounted counts by class of the words and pairs that a
    class uses in enough different contexts to say something."""
    def of_class(k: int, value: str) -> Column:
        return F.when(F.col("toxic") == k, F.col(value)).otherwise(F.lit(0).cast("bigint"))

    counts = labelled.mapInArrow(_count, "expression bigint, toxic int, n bigint, mask bigint").groupBy("expression").agg(
        *[F.sum(of_class(k, "n")).alias(f"n_{k}") for k in (0, 1)], *[F.bit_or(of_class(k, "mask")).alias(f"mask_{k}") for k in (0, 1)])

    def seen(k: int) -> Column:
        contexts = -64 * F.log(F.greatest(64 - F.bit_count(f"mask_{k}"), F.lit(0.5)) / 64)  # about how many set these bits
        kept = F.greatest(contexts - DISCOUNT, F.lit(0.0)) / F.greatest(contexts, F.lit(1.0))
        return F.when(F.col("expression") == ALL_WORDS, F.col(f"n_{k}").cast("double")).otherwise(F.col(f"n_{k}") * kept)

    return counts.select("expression", *[seen(k).alias(f"seen_{k}") for k in (0, 1)]).where(
        (F.col("seen_1") > 0) | (F.col("seen_0") >= LEAST_ORDINARY))


class ToxicityModel:
    """How much more often each class uses a word or pair than both classes share it.

    A class's probability of an expression is its discounted count plus ``PRIOR``
    occurrences spread like the shared counts, so it moves away from the shared
    probability only as far as the class's own counts carry it.
    """

    def __init__(self, expressions: pa.Table):
        keys = expressions.column("expression").to_numpy()
        seen = [expressions.column(f"seen_{k}").to_numpy() for k in (0, 1)]
        words = [s[keys == ALL_WORDS].sum() + 1 for s in seen]
        above = [np.log((s + PRIOR) / ((seen[0] + seen[1]) * w / sum(words) + PRIOR)) for s, w in zip(seen, words, strict=True)]
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ratios = np.append((above[1] - above[0])[order], 0).astype(np.float32)

    def _found(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        different, back = np.unique(hashes.view(np.int64), return_inverse=True)
        place = np.searchsorted(self.keys, different)
        known = self.keys[place] == different
        return known[back], np.where(known, self.ratios[place], np.float32(0))[back]

    def ratio(self, word: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """Log of toxic over ordinary probability for each word: by its pair where that
        is established, else by the word alone."""
        known, by_pair = self._found(pair)
        return np.where(known, by_pair, self._found(word)[1])


def _features(ratio: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Per row: the mean, the mean of the worst window of each length, and log length."""
    sizes = np.bincount(row, minlength=rows)
    ends = np.cumsum(sizes)
    out = np.zeros((rows, len(FEATURES)))
    out[:, -1] = np.log1p(sizes)
    filled = np.flatnonzero(sizes)
    if len(filled):
        running, first = np.concatenate([[0], np.cumsum(ratio, dtype=np.float64)]), ends[filled] - sizes[filled]
        out[filled, 0] = (running[ends[filled]] - running[first]) / sizes[filled]
        for k, width in enumerate(WINDOWS, 1):
            last = np.minimum(np.arange(len(ratio)) + width, ends[row])
            out[filled, k] = np.maximum.reduceat((running[last] - running[:-1]) / width, first)
    return out


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method; intercept first.  Where nothing was learned,
    every text gets a low score, as most texts are not toxic."""
    if not len(y):
        return (UNLEARNED, *[0.0] * x.shape[1])
    x = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(x.shape[1])
    beta[0] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(beta)), x.T @ (y - p) - 1e-2 * beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(beta.tolist())


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                   calibration_rows: int = CALIBRATION_ROWS) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``; ``labels`` (``doc_id, toxic``)
    lists what may be learned from.

    The counts take in the whole texts of four in five labelled documents.  The curve is
    fitted on at most ``calibration_rows`` of the others.  Null and empty texts score
    like any text without words; a null label is no label, and without labels every
    score is below 0.05.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")) \
        .agg(F.max("toxic").cast("int").alias("toxic"))
    fits_curve = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    # Labels grow with the documents, so they are never broadcast; hashing them lets
    # texts stream past without a sort.
    learned = known.where(~fits_curve)
    key = F.xxhash64("doc_id").alias("key")
    bits = spark.sparkContext.broadcast(corpus_counts(learned.select(key), wanted_keys, CELLS).get("mask", np.zeros(CELLS, np.int64)))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows that have a label, and a few others, so that most texts without one stay where they are."""
        for batch in batches:
            cell, bit = key_bit(batch.column("key").to_numpy())
            yield batch.select(["doc_id", "text"]).filter(pa.array((bits.value[cell] & bit) != 0))

    counted = texts.select("doc_id", "text", key).mapInArrow(labelled, "doc_id bigint, text string").join(learned.hint("shuffle_hash"), "doc_id").select("text", "toxic")
    model = spark.sparkContext.broadcast(ToxicityModel(established_expressions(counted).toArrow()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, word, pair, *_ = _expressions(batch)
            found = _features(model.value.ratio(word, pair), row, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c) for c in found.T]], ["doc_id", *FEATURES])

    measured = stored(texts.mapInArrow(measure, ", ".join(["doc_id bigint", *[f"{f} double" for f in FEATURES]])), "toxicity_features")
    fit = measured.join(known.where(fits_curve), "doc_id").orderBy(F.xxhash64("doc_id", F.lit(1))).limit(calibration_rows).toPandas()
    beta = _curve(fit[FEATURES].to_numpy(float), fit["toxic"].to_numpy(float))
    log_odds = sum((F.col(f) * b for f, b in zip(FEATURES, beta[1:], strict=True)), F.lit(beta[0]))
    return measured.select("doc_id", (1 / (1 + F.exp(-log_odds))).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(2, 4))
    return score_toxicity(docs.select("doc_id", "text"), labels).select(
        "doc_id", held_out(2, 4).alias("held_out"), "score", "predicted")

"""Languages of a document, as a mixture estimated from its words.

Each language has a model of byte trigrams inside words.  For a document,
expectation-maximisation estimates which share of its words comes from each
language.  The set of languages is then the one with the best likelihood after a
penalty for each language, and the answer is the largest share in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.counting import corpus_counts
from memberlens.llm.tables import documents
from memberlens.llm.words import LOWER_ASCII, mixed, slices, text_bytes, word_spans

CELLS = 1 << 16
ROUNDS = 8
PENALTY = 2.0
TRIED = 3
UNKNOWN = "und"


def _inside(first: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which bytes belong to words."""
    edge = np.zeros(size + 1, np.int8)
    edge[first] += 1
    edge[end] -= 1  # a word that ends where another row's word starts cancels out
    return np.cumsum(edge[:-1], dtype=np.int8) > 0


def _trigrams(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The cell of the trigram around each byte; white space closes words."""
    padded = np.zeros(len(data) + 2, np.uint64)
    padded[1:-1] = np.where(_inside(first, end, len(data)), LOWER_ASCII[data], 0)
    code = (padded[:-2] << np.uint64(16)) | (padded[1:-1] << np.uint64(8)) | padded[2:]
    return (mixed(code) >> np.uint64(48)).astype(np.int64)


def _word_cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and row of each word, and the trigram cell of every byte."""
    data, offsets = text_bytes(batch.column("text"))
    first, end, row = word_spans(data, offsets)
    return first, end, row, _trigrams(data, first, end)


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Log-probabilities of trigram cells by language, from all rows of ``text, lang``."""
    def count(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        tables: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            first, end, row, cells = _word_cells(batch)
            codes = pc.dictionary_encode(batch.column("lang"))
            in_word = np.repeat(codes.indices.to_numpy(zero_copy_only=False)[row], end - first)
            place = np.flatnonzero(_inside(first, end, len(cells)))
            for code, lang in enumerate(codes.dictionary.to_pylist()):
                table = tables.setdefault(lang, np.zeros(CELLS, np.int64))
                table += np.bincount(cells[place[in_word == code]], minlength=CELLS)
        return {f"lang {k}": v for k, v in tables.items()}

    counts = corpus_counts(labelled.where("lang is not null and text is not null").select("text", "lang"), count, CELLS)
    return {name[5:]: np.log((table + 0.2) / (table.sum() + 0.2 * CELLS)).astype(np.float32)
            for name, table in sorted(counts.items())}


def _mixture(likely: np.ndarray, words_at: np.ndarray, allowed: np.ndarray, shares: np.ndarray,
             rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's shares of the allowed languages, and its log-likelihood.

    ``likely`` holds each word's likelihood by language, relative to its best one."""
    sizes = np.diff(words_at)
    filled = np.flatnonzero(sizes)
    repeats = sizes[filled]
    shares = np.where(allowed, shares, 0) + np.where(allowed, 1e-6, 0)
    shares = shares / shares.sum(1, keepdims=True)
    fit = np.zeros(len(sizes))
    for step in range(rounds + 1):
        weighted = likely * np.repeat(shares[filled], repeats, 0)
        total = weighted.sum(1) + np.float32(1e-30)
        if step == rounds:
            fit[filled] = np.add.reduceat(np.log(total), words_at[filled])
            return shares, fit
        weighted /= total[:, None]
        shares[filled] = np.add.reduceat(weighted, words_at[filled], 0) / repeats[:, None]
    raise AssertionError


def language_shares(likely: np.ndarray, words_at: np.ndarray) -> np.ndarray:
    """Shares of the languages in the set that the penalised likelihood selects.  Languages
    join in order of their share; after ``TRIED``, only as long as each improves it."""
    rows, langs = len(words_at) - 1, likely.shape[1]
    everything = np.ones((rows, langs), bool)
    full, _ = _mixture(likely, words_at, everything, np.full((rows, langs), 1 / langs, np.float32), ROUNDS)
    rank = np.argsort(np.argsort(-full, 1, kind="stable"), 1, kind="stable")
    best, best_fit = full.copy(), np.full(rows, -np.inf)
    sizes = np.diff(words_at)
    penalty = PENALTY * np.log(sizes + 1.0)
    going = np.ones(rows, bool)
    for size in range(1, langs + 1):
        at = np.flatnonzero(going)
        if not len(at):
            break
        shares, fit = _mixture(likely[np.repeat(going, sizes)], np.concatenate([[0], np.cumsum(sizes[at])]), rank[at] < size, full[at], 1 if size == 1 else 3)
        fit = fit - size * penalty[at]
        better = fit > best_fit[at]
        best[at[better]], best_fit[at[better]] = shares[better], fit[better]
        going[at] = better | (size < TRIED)
    return best


def predict_languages(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` and ``languages`` (the selected set) for every row.

    ``score`` is the share of the document's words in ``lang_pred``.  A null text, or one
    without a letter, is ``und`` with score 0; so is every row if no language was
    learned.  Whole texts are read, and other columns are ignored.
    """
    names = sorted(model)
    shared = docs.sparkSession.sparkContext.broadcast(
        np.stack([model[n] for n in names], 1) if names else np.zeros((CELLS, 0), np.float32))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in slices(batches):
            first, end, row, cells = _word_cells(batch)
            rows = batch.num_rows
            shares = np.zeros((rows, max(1, len(names))), np.float32)
            if len(first) and names:
                # white space stands between words: a word's sum runs to the next word's first byte
                inside = _inside(first, end, len(cells))
                score = np.stack([np.add.reduceat(np.where(inside, table[cells, k], 0), first) for k in range(len(names))], 1)
                likely = np.exp(score - score.max(1, keepdims=True)).astype(np.float32)
                shares = language_shares(likely, np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))]))
            best = shares.argmax(1)
            lettered = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False).to_pylist()
            pred = [names[b] if ok and names else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
            found = [[n for n, s in zip(names, r, strict=False) if s >= 0.01] if p != UNKNOWN else [] for r, p in zip(shares.tolist(), pred, strict=True)]
            value = [min(1.0, float(shares[i, b])) if p != UNKNOWN else 0.0 for i, (b, p) in enumerate(zip(best, pred, strict=True))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(pred, pa.string()), pa.array(value, pa.float64()), pa.array(found, pa.list_(pa.string()))],
                ["doc_id", "lang_pred", "score", "languages"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, languages array<string>")


def held_out(remainder: int, parts: int) -> Column:
    """Whether a document's id puts it in the part that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, tables_dir)
    model = learn_languages(docs.where(~held_out(1, 3)))
    return predict_languages(docs, model).withColumn("held_out", held_out(1, 3)).select(
        "doc_id", "held_out", "lang_pred", "score", "languages")

"""SentencePiece encoding and decoding.

The best pieces of the corpus's frequent words come from a lattice in tables: every
substring of a word that is a piece is an edge, found by joining substrings with the
piece table; edges are grouped by word, and a fold over the word's positions keeps the
best path to each (Viterbi).  Tasks look words up in that result.  Words outside it
are too many to send along and too rare to gain from it: a task works them out where it
meets them, over the same edges.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.tables import documents, in_small_batches
from memberlens.llm.words import slices

MODEL = "piece_bpe_32k.model"
KNOWN_WORDS = 20_000
RECALLED_WORDS = 200_000
COUNTED_WORDS = 200_000
DECODED_IDS = 500_000
# a word takes the space before it along; longer runs are cut, and spare spaces stand alone
WORD = "\x20?[^\x20]{1,48}|\x20"
BYTE_COST = 20.0


class Pieces:
    """The pieces of a SentencePiece model: their text, ids and scores.

    Models with merge ranks for scores (BPE) get the log-probabilities that words of
    these ranks usually have, so that a path's scores may be added up.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in plain])
        if (scores == np.round(scores)).all():
            scores = -np.log(2 - scores)
        self.scored = {model.id_to_piece(i).replace("▁", " "): (i, float(s)) for i, s in zip(plain, scores, strict=True)}
        self.longest = max(map(len, self.scored))
        # every beginning of a piece, so that a search can stop where no piece goes on
        self.begun = {p[:n]: None for p in self.scored for n in range(1, len(p))} | self.scored
        self.text = {i: p.encode() for p, (i, _) in self.scored.items()} | {i: bytes([b]) for b, i in self.bytes.items()}

    def encode_word(self, word: str) -> list[int]:
        """The best path through one word; characters without a piece become bytes."""
        size, find = len(word), self.begun.get
        best, origin, last = [-1e300] * (size + 1), [0] * (size + 1), [-1] * (size + 1)
        best[0] = 0.0
        for start in range(size):
            here, end = best[start], start + 1
            piece = find(word[start:end], False)
            if not piece:
                score = here - BYTE_COST * len(word[start].encode())
                if score >= best[end]:
                    best[end], origin[end], last[end] = score, start, -1
            while piece is not False:
                if piece:
                    score = here + piece[1]
                    if score >= best[end]:
                        best[end], origin[end], last[end] = score, start, piece[0]
                if end == size:
                    break
                end += 1
                piece = find(word[start:end], False)
        ids: list[int] = []
        while size:
            start, piece = origin[size], last[size]
            ids += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(word[start].encode())]
            size = start
        return ids[::-1]


class WordTable(dict):
    """Packed ids by word; a word it lacks is worked out, and recalled while there is room."""

    def __init__(self, pieces: Pieces, known: dict[str, bytes]):
        super().__init__(known)
        self.pieces, self.room = pieces, len(known) + RECALLED_WORDS

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.pieces.encode_word(word), np.int32).tobytes()
        if len(self) < self.room:
            self[word] = ids
        return ids

    def __reduce__(self):
        return WordTable, (self.pieces, dict(self))


def _repeated_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split, counts = re.compile(WORD).findall, Counter()

    def repeated() -> pa.RecordBatch:
        found = [(w, n) for w, n in counts.items() if n > 1]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["word", "n"])

    for batch in slices(batches):
        for text in batch.column("text").to_pylist():
            counts.update(split(" " + (text or "")))
        if len(counts) > COUNTED_WORDS:
            yield repeated()
            counts.clear()
    yield repeated()


def frequent_words(docs: DataFrame, most: int = KNOWN_WORDS) -> DataFrame:
    """The ``most`` most frequent ``word``s of all texts.  Splits leave out words that they
    meet once, so counts are lower bounds; that is enough to choose what to look up."""
    counts = docs.select("text").mapInArrow(_repeated_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.orderBy(F.desc("n"), "word").limit(most).select("word").repartition(64, "word")


def best_pieces(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``word, ids``: the best path through the lattice of each distinct word."""
    spark = words.sparkSession
    # the vocabulary file bounds this table
    table = F.broadcast(spark.createDataFrame([(p, i, s) for p, (i, s) in pieces.scored.items()],
                                              "piece string, id int, score double"))
    size = F.char_length("word")
    starts = words.select("word", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
    spans = starts.select("word", "start", F.explode(F.sequence(F.col("start") + 1, F.least(size, F.col("start") + pieces.longest))).alias("end")) \
        .withColumn("piece", F.substring(F.col("word"), F.col("start") + 1, F.col("end") - F.col("start")))
    byte_ids = F.array(*[F.lit(pieces.bytes[b]) for b in range(256)])
    raw = F.transform(F.sequence(F.lit(0), F.octet_length("piece") - 1), lambda i: F.element_at(
        byte_ids, F.conv(F.substring(F.hex(F.encode("piece", "UTF-8")), i * 2 + 1, F.lit(2)), 16, 10).cast("int") + 1))
    edges = spans.join(table, "piece", "left").where("id is not null or end = start + 1").select(
        "word", "start", "end", F.coalesce("score", -BYTE_COST * F.octet_length("piece")).alias("score"),
        F.when(F.col("id").isNotNull(), F.array("id")).otherwise(raw).alias("ids"))
    grouped = edges.groupBy("word").agg(F.collect_list(F.struct("end", "start", "score", "ids")).alias("edges"))

    def extend(best: Column, end: Column) -> Column:
        paths = F.transform(F.filter("edges", lambda e: e["end"] == end), lambda e: F.struct(
            (F.get(best, e["start"])["score"] + e["score"]).alias("score"), e["start"].alias("start"),
            F.concat(F.get(best, e["start"])["ids"], e["ids"]).alias("ids")))
        return F.concat(best, F.array(F.array_max(paths)))

    first = F.array(F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("start"), F.array().cast("array<int>").alias("ids")))
    return grouped.select("word", F.aggregate(F.sequence(F.lit(1), size), first, extend, lambda best: F.element_at(best, -1)["ids"]).alias("ids"))


def encode(docs: DataFrame, pieces: Pieces, most_words: int = KNOWN_WORDS) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``: the pieces of its whole text.

    Null and empty texts have no ids.  Characters without a piece become byte pieces, so
    :func:`decode` gives every text back exactly.  Other columns are ignored.
    """
    texts = in_small_batches(docs).select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = {r["word"]: np.array(r["ids"], np.int32).tobytes()
             for r in best_pieces(frequent_words(texts, most_words), pieces).collect()}
    table = docs.sparkSession.sparkContext.broadcast(WordTable(pieces, known))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, look_up = re.compile(WORD).findall, table.value.__getitem__
        for batch in slices(batches):
            packed = [b"".join(map(look_up, split(" " + t))) if t else b"" for t in batch.column("text").to_pylist()]
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return texts.mapInArrow(encoded, "doc_id bigint, ids array<int>")


def _id_slices(batches: Iterator[pa.RecordBatch], most: int = DECODED_IDS) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``most`` ids; a longer row comes alone."""
    for batch in batches:
        start = total = 0
        for i, n in enumerate(batch.column("ids").value_lengths().to_pylist()):
            if total + (n or 0) > most and i > start:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n or 0
        yield batch.slice(start)


def decode(tokens: DataFrame, pieces: Pieces) -> DataFrame:
    """``tokens`` with the ``text`` that each row's ``ids`` spell; ids that aren't pieces are left out."""
    names = tokens.columns
    text = [pieces.text.get(i, b"") for i in range(max(pieces.text) + 1)]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array([*text, b""], pa.large_binary())
        for batch in _id_slices(batches):
            ids = batch.column("ids")
            flat = ids.flatten().to_numpy(zero_copy_only=False)
            parts = spelled.take(pa.array(np.where((flat >= 0) & (flat < len(text)), flat, len(text))))
            _, ends, data = parts.buffers()  # the taken pieces lie end to end
            ends = np.frombuffer(ends, np.int64)[np.cumsum([0, *(n or 0 for n in ids.value_lengths().to_pylist())])] if len(flat) else [0] * (len(ids) + 1)
            data = memoryview(data) if data else b""
            texts = [bytes(data[a + 1:b]).decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return in_small_batches(tokens).mapInArrow(decoded, f"{schema}, text string")


def encoding(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id, ids, n_pieces, decoded_sha256`` of every row, with the model in ``folder``
    (by default the one that TOKENIZER_DIR names)."""
    pieces = Pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL))
    return decode(encode(docs, pieces), pieces).select("doc_id", "ids", F.size("ids").alias("n_pieces"), F.sha2("text", 256).alias("decoded_sha256"))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in pieces, with a digest of the text that they decode to."""
    return encoding(documents(spark, tables_dir))

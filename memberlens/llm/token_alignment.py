"""Which tokens of two vocabularies stand for the same stretch of text.

Every text is encoded twice: by a byte-level BPE vocabulary (A) and by a SentencePiece model
(B).  Where tokens of both end at the same byte, the text is cut; the tokens between two cuts
form a group, and each A token of a group is linked with each B token of it.  Counting in how
many documents two tokens are linked tells which entry of one vocabulary best stands for an
entry of the other, for instance to carry embeddings over.

Groups are found by skipping along the diagonal: while both token sequences end at the same
bytes, one comparison of raw memory covers twice as many tokens as the one before.

A null text, an empty one, and one that an encoder doesn't give back byte for byte have no
tokens.  Rows with repeated or missing ids are encoded each on its own; other columns are
not read.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from memberlens.llm.tables import documents, stored
from memberlens.llm.words import slices

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# How byte-level BPE splits text into words before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{1000}")
TEXT_BYTES = 1 << 20        # encoded at once
BLOCK_LINKS = 4_000_000     # links of different tokens per block of documents, about
PROBED = 12                 # tokens compared one by one before a stretch counts as long
PRODUCT = 256               # groups with more links are reduced to distinct tokens first
ZSTD = pa.Codec("zstd", 3)


def _bytes_of_characters() -> dict[str, int]:
    """Byte-level BPE writes each byte as a printable character: printable ones as they
    are, the others as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(others)}}


class ByteVocabulary:
    """Byte-level BPE read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {token["id"] for token in model["added_tokens"]}
        byte = _bytes_of_characters()
        ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if i not in special}
        self.tokens = [b""] * (max(model["model"]["vocab"].values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.lengths = np.array([len(token) for token in self.tokens])
        self._fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._patient = Tokenizer.from_file(path)
        self._patient.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        """Ids whose bytes are those of ``text``.  Both encoders give the same ones; the fast
        one can't split very long white space."""
        if LONG_SPACE.search(text):
            return self._patient.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class PieceVocabulary:
    """A SentencePiece model, which puts a space before each text itself."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(len(self._model))]
        self.tokens = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(pieces)]
        self.lengths = np.array([len(token) for token in self.tokens])

    def encode(self, text: str) -> list[int]:
        """Ids whose bytes are a space and ``text``; none where the model changes the text."""
        ids = self._model.encode(text, num_threads=1)
        return ids if b"".join(map(self.tokens.__getitem__, ids)) == b" " + text.encode() else []


@lru_cache(maxsize=1)
def _vocabularies(folder: str) -> tuple[ByteVocabulary, PieceVocabulary]:
    return (ByteVocabulary(os.path.join(folder, BYTE_VOCABULARY)),
            PieceVocabulary(os.path.join(folder, PIECE_VOCABULARY)))


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut two token sequences over the same bytes where both have a token's end.

    Takes the ends in ascending order, the last one equal; returns for each group the number
    of A and of B tokens up to its end."""
    a, b = a_ends.astype(np.uint32), b_ends.astype(np.uint32)
    a_raw, b_raw = a.tobytes(), b.tobytes()
    size, a, b = len(a), [*a.tolist(), -1], [*b.tolist(), -2]
    i = j = 0
    steps: list[int] = []  # of each stretch its first tokens and length, and the end of the group after it
    while i < size:
        run = 0
        while run < PROBED and a[i + run] == b[j + run]:
            run += 1
        if run == PROBED:
            run = _same_ends(a_raw, b_raw, i, j)
        x, y = i + run, j + run
        steps += (i, j, run)
        i, j = x, y
        if i < size:
            while a[x] != b[y]:
                if a[x] < b[y]:
                    x += 1
                else:
                    y += 1
            i, j = x + 1, y + 1
        steps += (i, j)
    first_a, first_b, runs, end_a, end_b = np.array(steps, np.int64).reshape(-1, 5).T
    groups = runs + (end_a > first_a + runs)
    place = np.arange(groups.sum()) - np.repeat(np.cumsum(groups) - groups, groups)
    a_stop = np.repeat(first_a, groups) + place + 1
    b_stop = np.repeat(first_b, groups) + place + 1
    closing = np.cumsum(groups) - 1
    a_stop[closing], b_stop[closing] = end_a, end_b
    return a_stop, b_stop


def _same_ends(a: bytes, b: bytes, i: int, j: int) -> int:
    """For how many tokens from ``i`` and ``j`` on both sequences of four-byte ends agree:
    double the stretch while it does, then halve it."""
    run, step, growing = PROBED, PROBED, True
    while step:
        one, two = a[4 * (i + run):4 * (i + run + step)], b[4 * (j + run):4 * (j + run + step)]
        if one == two:
            run += len(one) // 4
            if len(one) < 4 * step:  # both end here
                break
        else:
            growing = False
        step = step * 2 if growing else step // 2
    return run


@dataclass
class Aligned:
    """Tokens of a run of texts end to end, with the offsets at which each text's tokens and
    groups start; ``a_stop`` and ``b_stop`` tell how many tokens lie before each group's end."""

    a: np.ndarray
    b: np.ndarray
    a_at: np.ndarray
    b_at: np.ndarray
    a_stop: np.ndarray
    b_stop: np.ndarray
    group_at: np.ndarray


def align(texts: list[str | None], folder: str) -> Aligned:
    """Encode texts by both vocabularies and group their tokens."""
    one, two = _vocabularies(folder)
    encoded = [(one.encode(" " + text), ids) if text and (ids := two.encode(text)) else ([], []) for text in texts]
    a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in zip(*encoded, strict=True))
    a_at, b_at = (np.cumsum([0, *map(len, ids)]) for ids in zip(*encoded, strict=True))
    a_stop, b_stop = common_ends(np.cumsum(one.lengths[a]), np.cumsum(two.lengths[b]))
    return Aligned(a, b, a_at, b_at, a_stop, b_stop, np.searchsorted(a_stop, a_at, "right"))


def _links(found: Aligned, b_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, pair of ids (``a * b_size + b``) and number of the links within each group.
    A pair may come several times."""
    a_from, b_from = np.append(0, found.a_stop[:-1]), np.append(0, found.b_stop[:-1])
    a_n, b_n = found.a_stop - a_from, found.b_stop - b_from
    doc = np.searchsorted(found.group_at, np.arange(len(a_n)), "right") - 1
    links = np.where(a_n * b_n <= PRODUCT, a_n * b_n, 0)
    group = np.repeat(np.arange(len(links)), links)
    place = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    pair = found.a[a_from[group] + place // b_n[group]] * b_size + found.b[b_from[group] + place % b_n[group]]
    docs, pairs, times = [doc[group]], [pair], [np.ones(len(pair), np.int64)]
    for g in np.flatnonzero(links == 0):
        a, a_times = np.unique(found.a[a_from[g]:found.a_stop[g]], return_counts=True)
        b, b_times = np.unique(found.b[b_from[g]:found.b_stop[g]], return_counts=True)
        pairs.append(np.add.outer(a * b_size, b).ravel())
        times.append(np.multiply.outer(a_times, b_times).ravel())
        docs.append(np.full(len(pairs[-1]), doc[g]))
    return np.concatenate(docs), np.concatenate(pairs), np.concatenate(times)


def _group_digests(found: Aligned) -> list[str]:
    """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
    groups = np.arange(len(found.a_stop))
    a_closes, b_closes = np.zeros(len(found.a), bool), np.zeros(len(found.b), bool)
    a_closes[found.a_stop - 1] = b_closes[found.b_stop - 1] = True
    a_group = np.repeat(groups, np.diff(found.a_stop, prepend=0))
    b_group = np.repeat(groups, np.diff(found.b_stop, prepend=0))
    b_before, a_upto = np.append(0, found.b_stop)[a_group], found.a_stop[b_group]
    line = np.empty(len(found.a) + len(found.b), np.int64)  # an id and what follows it
    line[np.arange(len(found.a)) + b_before] = found.a * 3 + a_closes
    line[np.arange(len(found.b)) + a_upto] = found.b * 3 + 2 * b_closes
    written = _written(int(max(found.a.max(initial=0), found.b.max(initial=0))).bit_length())
    at = found.a_at + found.b_at
    return [hashlib.sha256(b"".join([written[c] for c in line[i:j].tolist()])[:-1]).hexdigest() if j > i else ""
            for i, j in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]


@lru_cache(maxsize=2)
def _written(bits: int) -> list[bytes]:
    """Every id below ``2 ** bits`` in decimal, followed by a comma, a bar or a semicolon."""
    return [b"%d%c" % (i, end) for i in range(1 << bits) for end in b",|;"]


def _packed(*numbers: np.ndarray) -> bytes:
    """Counts compressed with equal bytes of all numbers side by side."""
    planes = np.concatenate([np.ascontiguousarray(n.astype("<u4")).view(np.uint8).reshape(-1, 4).T.ravel() for n in numbers])
    return ZSTD.compress(planes.tobytes(), asbytes=True)


def _unpacked(packed: bytes, *lengths: int) -> Iterator[np.ndarray]:
    planes = np.frombuffer(ZSTD.decompress(packed, 4 * sum(lengths), asbytes=True), np.uint8)
    for n in lengths:
        yield np.ascontiguousarray(planes[:4 * n].reshape(4, n).T).view("<u4").ravel().astype(np.int64)
        planes = planes[4 * n:]


DIGEST = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
BLOCK = ("block string, doc_id array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, "
         "n_links array<bigint>, groups_sha256 array<string>, pair array<bigint>, docs array<bigint>, "
         "entries bigint, links binary")


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[new], np.add.reduceat(times[order], new)


class _Block:
    """Documents whose links are looked up together."""

    def __init__(self):
        self.columns: dict[str, list] = {c: [] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
        self.doc, self.pair, self.times, self.entries = [], [], [], 0

    def add(self, doc_ids: list[int | None], found: Aligned, b_size: int) -> None:
        doc, pair, times = _links(found, b_size)
        n_links = np.bincount(doc, times, len(doc_ids)).astype(np.int64)
        doc_pair = doc << 32 | pair
        links, times = np.unique(doc_pair, return_counts=True) if (times == 1).all() else _summed(doc_pair, times)
        self.doc.append((links >> 32) + len(self.columns["doc_id"]))
        self.pair.append(links & 0xFFFFFFFF)
        self.times.append(times)
        self.entries += len(links)
        for name, values in (("doc_id", doc_ids), ("n_a", np.diff(found.a_at)), ("n_b", np.diff(found.b_at)),
                             ("n_groups", np.diff(found.group_at)), ("n_links", n_links), ("groups_sha256", _group_digests(found))):
            self.columns[name].extend(values)

    def row(self, name: str) -> pa.RecordBatch:
        """Each document's links as steps through the block's list of distinct pairs."""
        doc = np.concatenate(self.doc)
        pairs, index, docs = np.unique(np.concatenate(self.pair), return_inverse=True, return_counts=True)
        sizes = np.bincount(doc, minlength=len(self.columns["doc_id"]))
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        steps = np.diff(index, prepend=0)
        steps[starts] = index[starts]
        values = {"block": name, **self.columns, "pair": pairs, "docs": docs, "entries": len(index),
                  "links": _packed(sizes, steps, np.concatenate(self.times))}
        return pa.RecordBatch.from_pydict({k: [v] for k, v in values.items()}, _arrow_schema())


def _arrow_schema() -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema([("block", pa.string()), *[(c, longs) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")],
                      ("groups_sha256", pa.list_(pa.string())), ("pair", longs), ("docs", longs), ("entries", pa.int64()), ("links", pa.binary())])


def align_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Both encodings of every text of ``docs`` (``doc_id, text``) and its groups.

    Returns ``doc_id``, the ids ``a`` and ``b``, and for each group the number of A and B
    tokens up to its end (``a_stop, b_stop``).  ``folder`` holds both vocabularies, by default
    that which TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TEXT_BYTES):
            found = align(batch.column("text").to_pylist(), folder)
            a_before, b_before = np.repeat(found.a_at[:-1], np.diff(found.group_at)), np.repeat(found.b_at[:-1], np.diff(found.group_at))
            lists = [pa.ListArray.from_arrays(at.astype(np.int32), values) for at, values in (
                (found.a_at, found.a), (found.b_at, found.b),
                (found.group_at, found.a_stop - a_before), (found.group_at, found.b_stop - b_before))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *lists], ["doc_id", "a", "b", "a_stop", "b_stop"])

    return docs.select("doc_id", "text").mapInArrow(
        aligned, "doc_id bigint, a array<bigint>, b array<bigint>, a_stop array<bigint>, b_stop array<bigint>")


def linked_blocks(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Align all texts and keep, for blocks of documents, the distinct linked pairs, in how
    many of the block's documents each is found, and the documents' links in packed form."""
    folder = folder or os.environ["TOKENIZER_DIR"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        b_size = len(_vocabularies(folder)[1].tokens)
        block = _Block()
        for batch in slices(batches, TEXT_BYTES):
            block.add(batch.column("doc_id").to_pylist(), align(batch.column("text").to_pylist(), folder), b_size)
            if block.entries >= BLOCK_LINKS:
                yield block.row(os.urandom(12).hex())
                block = _Block()
        if block.columns["doc_id"]:
            yield block.row(os.urandom(12).hex())

    return docs.select("doc_id", "text").mapInArrow(blocks, BLOCK)


def pair_counts(blocks: DataFrame, b_size: int) -> DataFrame:
    """``pair, count, best``: in how many documents of the corpus two tokens are linked, and
    whether no other partner of the A token has more.  An A token has at most as many partners
    as B has tokens, so its group is bounded."""
    counts = (blocks.select(F.explode(F.arrays_zip("pair", "docs")).alias("found"))
              .groupBy("found.pair").agg(F.sum("found.docs").alias("count")))
    most = F.max("count").over(Window.partitionBy(F.expr(f"pair div {b_size}")))
    return counts.select("pair", "count", (F.col("count") == most).alias("best"))


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what was looked up for a block over each document's links."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch.column(name)[at] for name in batch.schema.names}
            answers = row["looked_up"].values
            looked_up = np.empty(len(answers), np.int64)
            looked_up[answers.field("place").to_numpy()] = answers.field("value").to_numpy()
            docs, entries = len(row["doc_id"]), row["entries"].as_py()
            sizes, steps, times = _unpacked(row["links"].as_py(), docs, entries, entries)
            doc = np.repeat(np.arange(docs), sizes)
            running = np.append(0, np.cumsum(steps))
            before = running[np.cumsum(sizes) - sizes]
            value = looked_up[running[1:] - np.repeat(before, sizes)]
            best = np.bincount(doc, times * (value & 1), docs).astype(np.int64)
            total = np.zeros(docs, np.int64)
            np.add.at(total, doc, times * (value >> 1))
            kept = {name: row[name].values for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
            yield pa.RecordBatch.from_pydict({**kept, "n_best": best, "count_sum": total})


def corpus_alignment(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """How well each text's links agree with the whole corpus.

    Per row of ``docs`` (``doc_id, text``): its tokens, groups and links, a digest of the
    groups, ``n_best`` (links to the partner that the A token has in most documents, ties
    included) and ``count_sum`` (the document counts of all links added up).

    Blocks ask for each of their distinct pairs once, so what is shuffled is far smaller than
    the number of links, and the most frequent pair has one request per block."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    blocks = stored(linked_blocks(docs, folder), "token_blocks")
    counts = pair_counts(blocks, len(_vocabularies(folder)[1].tokens))
    asked = blocks.select("block", F.posexplode("pair").alias("place", "pair"))
    value = (F.shiftleft("count", 1) + F.col("best").cast("bigint")).alias("value")
    looked_up = (asked.join(counts, "pair").groupBy("block")
                 .agg(F.collect_list(F.struct("place", value)).alias("looked_up")))
    # a block without any link asks for nothing
    nothing = F.expr("array()").cast("array<struct<place:int,value:bigint>>")
    joined = (blocks.drop("pair", "docs").join(looked_up, "block", "left")
              .withColumn("looked_up", F.coalesce("looked_up", nothing)))
    return joined.mapInArrow(_totals, f"doc_id bigint, {DIGEST}, n_best bigint, count_sum bigint")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token alignment of the whole ``documents`` table."""
    return corpus_alignment(documents(spark, tables_dir)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

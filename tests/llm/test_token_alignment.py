"""Token alignment against a plain version that compares sets of token ends."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from memberlens.llm import token_alignment
from memberlens.llm.token_alignment import PieceVocabulary, common_ends

# Made up for the tests: control strings, broken words, runs without spaces and odd rows.
TEXTS = [None, "", " ", "Hello there", "Hello there", "<|endoftext|> and </s>[INST] are plain text", "▁ is a character",
         "zero\x00byte", "Straße, naïve façade — 東京 🙂🙂", "=" * 3001, " " * 2500 + "x", "\n\n\n\t tab", "0" * 777,
         "don't we'll  double  spaces ", "aé" * 500]


def plain_groups(a_ends, b_ends):
    cuts = sorted(set(a_ends) & set(b_ends))
    return [sum(e <= c for e in a_ends) for c in cuts], [sum(e <= c for e in b_ends) for c in cuts]


def test_skipping_finds_all_common_ends():
    rng = random.Random(5)
    for size in [1, 2, 3, 8, 40, 200] * 20:
        shared = rng.random()
        a = {i for i in range(1, size) if rng.random() < 0.7}
        b = {i for i in range(1, size) if (i in a if rng.random() < shared else rng.random() < 0.5)}
        a, b = sorted(a | {size}), sorted(b | {size})
        assert [x.tolist() for x in common_ends(np.array(a), np.array(b))] == list(plain_groups(a, b))


def plain_alignment(texts, folder):
    """Per text its groups of ids, found token by token with the tokenizers' own encoders."""
    one = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_VOCABULARY))
    one.encode_special_tokens = True
    two, byte = PieceVocabulary(os.path.join(folder, token_alignment.PIECE_VOCABULARY)), token_alignment._bytes_of_characters()
    sentences = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_VOCABULARY))
    for text in texts:
        groups = []
        if text:
            whole = b" " + text.encode()
            a = [(i, bytes(byte[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, two.tokens[i]) for i in sentences.encode(text)]
            if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b):
                a_ends, b_ends = (np.cumsum([len(t) for _, t in x]).tolist() for x in (a, b))
                i = j = 0
                for k, m in zip(*plain_groups(a_ends, b_ends), strict=True):
                    groups.append(([x for x, _ in a[i:k]], [x for x, _ in b[j:m]]))
                    i, j = k, m
        yield groups


@pytest.mark.parametrize("block_links", [1, 4_000_000])
def test_alignment_equals_a_plain_version(spark, monkeypatch, block_links):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block_links)
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(i if i != 4 else None, t, "x", 1) for i, t in enumerate(TEXTS)],
                                 "doc_id bigint, text string, pair string, count int").repartition(3)
    found = {(r["doc_id"]): r.asDict() for r in token_alignment.corpus_alignment(docs).collect()}
    groups = list(plain_alignment(TEXTS, folder))
    linked = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    count = Counter(p for links in linked for p in links)
    most = {}
    for (a, _), n in count.items():
        most[a] = max(n, most.get(a, 0))
    assert len(found) == len(TEXTS)
    for i, (text, own, links) in enumerate(zip(TEXTS, groups, linked, strict=True)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        assert found[i if i != 4 else None] == {
            "doc_id": i if i != 4 else None, "n_a": sum(len(a) for a, _ in own), "n_b": sum(len(b) for _, b in own),
            "n_groups": len(own), "n_links": sum(links.values()),
            "groups_sha256": hashlib.sha256(written.encode()).hexdigest() if own else "",
            "n_best": sum(n for (a, b), n in links.items() if count[a, b] == most[a]),
            "count_sum": sum(n * count[p] for p, n in links.items())}, text
    tokens = {r["doc_id"]: r for r in token_alignment.align_tokens(docs).collect()}
    for i, own in enumerate(groups):
        row = tokens[i if i != 4 else None]
        assert row["a"] == [x for a, _ in own for x in a] and row["b"] == [x for _, b in own for x in b]
        assert [*np.diff(row["a_stop"], prepend=0)] == [len(a) for a, _ in own]
        assert [*np.diff(row["b_stop"], prepend=0)] == [len(b) for _, b in own]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_alignment.corpus_alignment(docs).count() == 0
    assert token_alignment.align_tokens(docs).count() == 0

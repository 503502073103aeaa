"""Every operator against a plain version of its rule, on small invented documents with
nulls, empty texts, repeats and columns whose names clash with the operators' own."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from memberlens.llm import edit_fingerprints, exact_copies, language_mixture, near_copies, passages, pieces, repeated_text, source_mixing, toxicity

COLUMNS = "doc_id bigint, text string, lang string, source string, size int, block string, pivot string, start string"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def sentence(rng, n, words="abcdefghij"):
    return " ".join("".join(rng.choices(words, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made up for the tests: copies, near copies, a shared passage and odd rows."""
    rng = random.Random(3)
    base, passage = sentence(rng, 200), sentence(rng, 70)
    found = [None, "", " \n ", "one two", "One TWO", "É x", "é x", base, base.upper(), "a" * 400, "ab " * 300, base]
    for _ in range(12):
        words = base.split()
        for _ in range(rng.randint(1, 8)):
            words[rng.randrange(200)] = "changed"
        found.append(" ".join(words))
    found += [f"{sentence(rng, 60)} {passage} {sentence(rng, 50)}" for _ in range(5)]
    return dict(enumerate(found))


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, f"s{i % 3}" if i % 4 else None, 1, "b", "p", "s") for i, t in texts.items()], COLUMNS)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_cuckoo_index_inserts_deletes_and_grows():
    index, rng = exact_copies.CuckooIndex(4), random.Random(1)
    keys = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(3000)]
    live = set()
    for _ in range(12_000):
        key = rng.choice(keys)
        if key in live:
            assert index.find(key) == [key, 1] and index.delete(key)
            live.remove(key)
        else:
            assert index.find(key) is None and not index.delete(key)
            index.insert([key, 1])
            live.add(key)
    assert {e[0] for e in index.live()} == live


def test_exact_copies(docs, texts, nothing):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(lower(t), []).append(i)
    got = {r["doc_id"]: r for r in exact_copies.find_copies(docs).collect()}
    for i, t in texts.items():
        group = groups[lower(t)]
        assert tuple(got[i]) == (i, max(group), len(group), i == max(group), hashlib.sha256(lower(t).encode()).hexdigest())
    gone = docs.select(F.lit(hashlib.sha256(b"one two").hexdigest()).alias("text_sha256")).limit(1)
    assert [r["kept"] for r in exact_copies.find_copies(docs, gone).where("doc_id in (3, 4)").collect()] == [False, False]
    assert exact_copies.find_copies(nothing).count() == 0


def test_near_copies(docs, texts, nothing):
    sets = {}
    for i, t in texts.items():
        words = SPACE.findall(lower(t))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and both * 100 >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    least[a] = min(least[a], least[b])
    got = {tuple(r) for r in near_copies.group_near_copies(docs).collect()}
    assert got == {(i, len(sets[i]), least[i]) for i in texts}
    assert near_copies.group_near_copies(nothing).count() == 0


def test_bitmaps_lose_no_link():
    """Made-up sets around a few bases, of sizes that straddle the widths of bitmaps."""
    rng, sets = np.random.default_rng(8), []
    for size in (1, 3, 31, 33, 60, 70, 120, 130, 500):
        base = rng.integers(0, 2**63, size, dtype=np.uint64)
        sets += [np.unique(np.concatenate([base[int(size * cut):], rng.integers(0, 2**63, more, dtype=np.uint64)]))
                 for cut, more in ((0, 0), (0.1, 0), (0.2, 1), (0, size // 4), (0.5, size // 2))]
        sets.append(rng.integers(0, 2**63, size, dtype=np.uint64))
    sets = sorted((s for s in sets if len(s)), key=len)
    at = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    possible = near_copies.may_link(np.diff(at), near_copies.parity_bitmaps(np.concatenate(sets), at).to_pylist())
    linked = {i for i, a in enumerate(sets) for j, b in enumerate(sets)
              if i != j and 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))}
    assert linked and linked <= set(np.flatnonzero(possible).tolist())
    assert not possible[[i for i, s in enumerate(sets) if len(s) == 500 and i not in linked]].any()


def test_repeated_text(docs, texts, nothing):
    seen, want = set(), {}
    for i, t in texts.items():
        raw = (t or "").encode()
        out = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                out[k:k + 100] = b"\1" * 100
            seen.add(raw[k:k + 100])
        want[i] = (len(raw), sum(out), bytes(out).count(b"\0\1") + out.startswith(b"\1"), bytes(b for b, x in zip(raw, out, strict=True) if not x))
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeated_text.remove_repeats(docs).collect()}
    assert got == want
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_shared_passages(docs, texts, nothing):
    found = passages.find_shared_passages(docs).collect()
    later = {r["doc_id"] for r in found}
    assert {8, *range(11, 24), *range(25, 29)} <= later and not later & {0, 1, 2, 3, 4, 5, 6, 7, 24}
    assert all(r["similarity"] >= 0.75 and r["words"] >= 50 and r["other_id"] < r["doc_id"] for r in found)
    one = next(r for r in found if r["doc_id"] == 28)
    own, other = (texts[i].split()[a:a + n] for i, a, n in ((28, one["first_word"], one["words"]), (one["other_id"], one["other_first_word"], one["other_words"])))
    assert own == other and len(own) == 70
    assert passages.find_shared_passages(nothing).count() == 0


def test_near_passages_are_found_past_documents_that_are_less_alike(spark):
    """Of each three documents, the first has a passage with too many changes, the second
    the passage itself, and the third a copy of it or one with two words changed."""
    rng, rows = random.Random(15), []
    for i in range(0, 900, 3):
        passage = sentence(rng, 50).split()
        older, near = passage.copy(), passage.copy()
        older[12] = older[30] = older[31] = "changed"
        if i % 2:
            near[24] = near[25] = "edited"
        rows += [(i + k, f"{sentence(rng, 60)} {' '.join(p)} {sentence(rng, 60)}") for k, p in enumerate((older, passage, near))]
    sets = [{tuple(w[k:k + 5]) for k in range(60, 106)} for w in (t.split() for _, t in rows)]
    want = {(b, a) for i in range(0, 900, 3) for a, b in ((i, i + 1), (i, i + 2), (i + 1, i + 2))
            if len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b])}
    assert want == {(i + 2, i + 1) for i in range(0, 900, 3)}
    found = passages.find_shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    got = {(r["doc_id"], r["other_id"]) for r in found}
    assert got <= want and len(got) >= 0.99 * len(want)


def test_compact_windows_are_the_spans_of_least_values():
    values = np.random.default_rng(5).permutation(200).astype(np.uint64) << np.uint64(40)
    want = set()
    for c in range(200):
        a = b = c
        while a and values[a - 1] > values[c]:
            a -= 1
        while b < 199 and values[b + 1] > values[c]:
            b += 1
        if b - a + 1 >= 12:
            want.add((a, c, b))
    assert set(passages.compact_windows(values, 12)) == want


def test_fingerprints_follow_edits_and_order(spark):
    rng = random.Random(4)
    words = sentence(rng, 400).split()
    versions = {"same": words, "edited": words[:300] + sentence(rng, 100).split(), "moved": words[200:] + words[:200],
                "other": sentence(rng, 400).split(), "none": []}
    rows = spark.createDataFrame([(k, " ".join(words), " ".join(v)) for k, v in versions.items()] + [("null", None, "")], "k string, a string, b string")
    one = rows.select("k", edit_fingerprints.fingerprint(F.col("a")).alias("a"), edit_fingerprints.fingerprint(F.col("b")).alias("b"))
    near = {r["k"]: r["n"] for r in one.select("k", edit_fingerprints.likeness(F.col("a"), F.col("b")).alias("n")).collect()}
    assert near["same"] == near["null"] == 1 and near["other"] == near["none"] == 0
    assert 0.3 < near["edited"] < 0.9 and near["moved"] < 1


def test_pieces_are_decoded_in_bounded_slices():
    batch = pa.record_batch({"doc_id": list(range(6)), "ids": pa.array([[1, 2], None, [3], [4] * 9, [], [5]], pa.list_(pa.int32()))})
    cut = list(pieces._id_slices([batch, batch.slice(0, 0)], 4))
    assert [part.num_rows for part in cut] == [3, 1, 2, 0] and pa.Table.from_batches(cut).to_pylist() == batch.to_pylist()


def test_long_texts_reach_python_in_small_batches(spark):
    """All texts are made up."""
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": pa.array([batch.nbytes], pa.int64())})

    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 100_000).alias("text")).coalesce(1)
    pieces.encode(docs, pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)), 50)
    found = [r["bytes"] for r in docs.mapInArrow(sizes, "bytes bigint").collect()]
    assert sum(found) >= 20_000_000 and max(found) < 5_000_000


def test_languages(spark, docs, nothing):
    rng = random.Random(7)
    rows = [(i, sentence(rng, 40, "abcdefg" if i % 2 else "mnopqrs"), "xx" if i % 2 else "yy") for i in range(120)]
    rows += [(500, rows[0][1] + " " + sentence(rng, 10, "abcdefg"), None), (501, None, "xx"), (502, "12 34 !", "yy")]
    learned = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {r["doc_id"]: r for r in language_mixture.predict_languages(learned, language_mixture.learn_languages(learned.where("doc_id < 60"))).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows[60:120])
    assert got[500]["languages"] == ["xx", "yy"] and 0.7 < got[500]["score"] < 0.9
    assert [got[i]["lang_pred"] for i in (501, 502)] == ["und", "und"]
    assert {r["lang_pred"] for r in language_mixture.predict_languages(docs, language_mixture.learn_languages(docs)).collect()} == {"und"}
    assert language_mixture.predict_languages(nothing, {}).count() == 0


def test_a_document_may_mix_more_than_three_languages(spark):
    rng = random.Random(17)
    letters = {"l1": "abcde", "l2": "fghij", "l3": "klmno", "l4": "pqrst", "l5": "uvwxy"}
    rows = [(i, sentence(rng, 60, letters[lang]), lang) for i, lang in enumerate([*letters] * 10)]
    mixes = [(100 + n, " ".join(sentence(rng, 40, letters[k]) for k in [*letters][:n]), None) for n in range(1, 6)]
    learned = spark.createDataFrame(rows + mixes, "doc_id bigint, text string, lang string")
    for r in language_mixture.predict_languages(learned, language_mixture.learn_languages(learned)).where("doc_id > 100").collect():
        n = r["doc_id"] - 100
        assert r["languages"] == [*letters][:n] and r["score"] == pytest.approx(1 / n, abs=0.02)


def test_toxicity(spark, nothing):
    """The rude words are made up."""
    rng = random.Random(8)
    vocabulary = sentence(rng, 300).split()
    rows = []
    for i in range(1200):
        words = rng.choices(vocabulary, k=40)
        for _ in range(3 * (i % 4 == 0)):
            words[rng.randrange(40)] = rng.choice(["blorg", "snarf", "gruk"])
        rows.append((i, " ".join(words) if i != 1 else None, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    scores = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, docs.select("doc_id", "toxic").where("doc_id < 800")).collect()}
    right = sum(scores[i]["predicted"] == toxic for i, _, toxic in rows[800:])
    assert right > 390 and all(0 <= r["score"] <= 1 for r in scores.values()) and len(scores) == 1200
    assert toxicity.score_toxicity(nothing, docs.select("doc_id", "toxic").limit(0)).count() == 0
    unlearned = toxicity.score_toxicity(docs.limit(50), docs.select("doc_id", "toxic").limit(0)).collect()
    assert len(unlearned) == 50 and not any(r["predicted"] for r in unlearned)


def test_pieces_spell_every_text(docs, texts, nothing):
    model = pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    odd = docs.select("doc_id", F.when(F.col("doc_id") == 3, F.lit("a  b\t▁ <0x41> </s> 漢字 \U0001F600 ")).otherwise(F.col("text")).alias("text"))
    tokens = pieces.encode(odd, model, 50)
    want = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    assert {r["doc_id"]: r["text"] for r in pieces.decode(tokens, model).collect()} == want
    words = list(Counter(re.findall(pieces.WORD, " the cats 漢 sat\n " + want[7])))
    found = pieces.best_pieces(docs.sparkSession.createDataFrame([(w,) for w in words], "word string"), model).collect()
    assert {r["word"]: r["ids"] for r in found} == {w: model.encode_word(w) for w in words}
    assert pieces.encode(nothing, model).count() == 0


def test_source_mix(spark, docs, texts, nothing):
    rng = random.Random(9)
    rows = [(i, sentence(rng, rng.randint(0, 60)) if i % 50 else None, "abcde"[min(4, int(rng.expovariate(0.7)))] if i % 9 else None) for i in range(900)]
    many = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    info, mix = source_mixing.mix_sources(many, block_words=256)
    taken = {r["row_id"]: r["n"] for r in mix.groupBy("row_id").agg(F.sum("words").alias("n")).collect()}
    size, target, got = Counter(), {}, Counter()
    for r in info.collect():
        assert r["size"] == len((rows[r["doc_id"]][1] or "").split()) and taken.get(r["row_id"], 0) <= 2 * r["size"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
        got[r["source"]] += taken.get(r["row_id"], 0)
    weights = dict(zip([*sorted(s for s in size if s), None], (3, 1, 2, 3, 1, 2), strict=False))
    capped, budget = {}, 1.5 * sum(size.values())
    while True:
        level = (budget - sum(capped.values())) / sum(w for s, w in weights.items() if s not in capped)
        over = {s: 2 * size[s] for s, w in weights.items() if s not in capped and level * w > 2 * size[s]}
        if not over:
            break
        capped |= over
    assert target == pytest.approx({s: capped.get(s, level * w) for s, w in weights.items()})
    assert all(abs(got[s] - target[s]) <= 1 for s in size)
    shards = [r["n"] for r in mix.groupBy("shard").agg(F.sum("words").alias("n")).collect()]
    assert len(shards) == 16 and max(shards) < 2 * min(shards)
    assert source_mixing.mix_sources(nothing)[0].count() == 0

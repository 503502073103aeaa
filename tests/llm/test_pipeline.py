"""The stages on rows whose ``doc_id`` is missing or repeated."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_operators import sentence

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars int"


@pytest.fixture()
def run_stage(spark, scratch):
    def run(stage, rows):
        path = f"{scratch}/{stage.__name__}"
        spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in rows], COLUMNS).repartition(3).write.parquet(path)
        found = stage(spark, spark.read.parquet(path), scratch)
        assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        return Counter((r["doc_id"], r["text"]) for r in found.collect())
    return run


@pytest.fixture(scope="module")
def words():
    rng = random.Random(12)
    return [sentence(rng, 80) for _ in range(4)]


def test_a_stage_drops_rows_and_not_ids(run_stage, words):
    a, b, c, d = words
    assert run_stage(corpus_pipeline.with_language, [(7, a), (7, "12"), (None, b), (None, None)]) == Counter([(7, a), (None, b)])
    rows = [(7, a), (7, b), (9, a), (5, c), (5, c), (None, d), (None, d), (None, c)]
    assert run_stage(corpus_pipeline.without_copies, rows) == Counter([(7, b), (9, a), (5, c), (None, d)])
    near = [(9, a), (9, b), (7, a + " more"), (5, c), (5, c + " more"), (None, d), (None, d + " more")]
    kept = run_stage(corpus_pipeline.without_near_copies, near)
    assert kept[7, a + " more"] == kept[9, b] == 1 and sum(kept.values()) == 4
    assert sum(n for (i, _), n in kept.items() if i == 5) == sum(n for (i, _), n in kept.items() if i is None) == 1


def test_the_mix_draws_each_row_by_itself(run_stage, words):
    a, b, c, d = words
    found = run_stage(corpus_pipeline.mixed, [(7, a), (7, b), (7, c), (None, d)])
    drawn = sum(n * len(t.split()) for (_, t), n in found.items())
    assert drawn == 1.5 * 4 * 80 and {t for _, t in found} >= set(words)

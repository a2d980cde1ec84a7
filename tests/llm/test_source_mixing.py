"""Source shares and the documents taken for them."""

import collections

import pytest

from sanctionlens.llm import source_mixing
from tests.llm.conftest import prose


def water_filled(sizes, weights, share, epochs):
    """Reshare the excess step by step, as the definition says."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > epochs * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: epochs * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def test_targets_and_taken_words(spark):
    rows = [(i, prose(i, 20 + i % 90), [None, "b", "a", "Z", "\u00e9"][min(i % 17, 4)]) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mixing.mix_sources(documents).collect()
    sizes = collections.Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    expected = water_filled(sizes, source_mixing.SOURCE_WEIGHTS, 1.5, 2.0)
    taken = collections.Counter()
    for r in mix:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        assert r.taken == r.copies * r.size <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 110 / 2 for s in sizes)
    assert sorted(mix) == sorted(source_mixing.mix_sources(documents.repartition(5)).collect())
    mixed = source_mixing.repeat_documents(documents, source_mixing.mix_sources(documents))
    assert mixed.count() == sum(r.copies for r in mix) and mixed.columns == documents.columns


def test_every_row_comes_as_often_as_the_mix_says(spark):
    """Rows without an id, with a shared id and with columns named like those made on the way."""
    rows = [(None, "a b c", "s", 7), (1, "d e f g", "s", 8), (1, "h i", "s", 9), (2, "j", None, 1), (2, "j", None, 1), (3, None, "s", 2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    mix = source_mixing.mix_sources(documents, total_share=2.0)
    assert {r.copies for r in mix.where("size > 0").collect()} == {2}
    mixed = source_mixing.repeat_documents(documents, mix)
    assert mixed.columns == documents.columns
    assert collections.Counter(map(tuple, mixed.where("text IS NOT NULL").collect())) == collections.Counter(rows[:5] * 2)
    assert mixed.where("doc_id = 3").count() == mix.where("doc_id = 3").first().copies


def test_odd_rows(spark, odd_documents):
    mix = source_mixing.mix_sources(odd_documents).collect()
    assert len(mix) == odd_documents.count()
    assert all(r.taken == 0 for r in mix if r.size == 0) and {r.size for r in mix if r.doc_id in (3, 4, 5)} == {0}
    assert source_mixing.mix_sources(odd_documents.limit(0)).count() == 0

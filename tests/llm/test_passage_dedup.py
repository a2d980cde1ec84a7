"""Repeated passages against every run of lines compared as text."""

import collections

from sanctionlens.llm import passage_dedup
from tests.llm.conftest import prose


def expected_texts(texts, min_words):
    places = collections.defaultdict(set)
    for doc_id, text in texts.items():
        lines = text.split("\n")
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = lines[i:j]
                if run[0].split() and run[-1].split() and len(" ".join(run).split()) >= min_words:
                    places["\n".join(run)].add((doc_id, i, j))
    gone = collections.defaultdict(set)
    for found in places.values():
        first = min(found)[0]
        for doc_id, i, j in found:
            if doc_id > first:
                gone[doc_id] |= set(range(i, j))
    return {d: "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone[d]) for d, t in texts.items()}


def test_passages_in_different_surroundings(spark):
    shared = [prose(i, 70) for i in range(3)] + [prose(9, 55).replace("\n", " "), prose(10, 30)]
    texts = {
        i: "\n".join([prose(100 + i, 40 + i), shared[i % 5], prose(200 + i, 15), shared[i * 3 % 5], prose(300 + i, i)])
        for i in range(30)
    }
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in passage_dedup.remove_repeated_passages(documents).collect()}
    assert found == expected_texts(texts, passage_dedup.MIN_WORDS)


def test_odd_rows(odd_documents):
    found = passage_dedup.remove_repeated_passages(odd_documents).collect()
    given = {r.doc_id: r.text for r in odd_documents.collect()}
    assert len(found) == odd_documents.count()
    for r in found:
        assert r.text == ("" if r.doc_id == 2 else given[r.doc_id])
    assert passage_dedup.remove_repeated_passages(odd_documents.limit(0)).count() == 0

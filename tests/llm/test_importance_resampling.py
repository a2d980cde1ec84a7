"""Importance resampling against counters over whole texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from sanctionlens.llm import importance_resampling
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, max_words):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return words, [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


def resampled(documents, target, max_words, n_buckets, min_words, percent):
    def buckets(text):
        return [zlib.crc32(f.encode()) % n_buckets for f in features(text, max_words)[1]]

    corpus = Counter(b for _, text in documents for b in buckets(text))
    wanted = Counter(b for text in target for b in buckets(text))
    n_corpus, n_target = sum(corpus.values()) + n_buckets, sum(wanted.values()) + n_buckets

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * n_corpus / ((corpus[b] + 1) * n_target)))

    rows = []
    for doc_id, text in documents:
        weight = sum(map(gain, buckets(text)))
        name = f"2024:{'' if doc_id is None else doc_id}"
        h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        words, found = features(text, max_words)
        rows.append((doc_id, len(found), weight, score, len(words) >= min_words))
    drawn = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = drawn[: len(drawn) * percent // 100]
    ranks = {id(r): i for i, r in enumerate(drawn, 1)}
    return [(*r[:4], ranks.get(id(r))) for r in rows]


@pytest.mark.parametrize("max_words", [1, 3])
def test_same_weights_and_ranks_as_counters(spark, odd_documents, max_words):
    documents = [(r.doc_id, r.text) for r in odd_documents.collect()]
    documents += [(100 + i, prose(i, 5 + 3 * i).title()) for i in range(60)]
    target = [prose(3, 200), None, "", "one ONE", "café"]
    found = importance_resampling.resample(
        spark.createDataFrame(documents, "doc_id long, text string").repartition(5),
        spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int"),
        max_words=max_words,
        n_buckets=500,
        drawn_percent=40,
    )
    wanted = resampled(documents, target, max_words, 500, 20, 40)
    # Equal rows have neighbouring ranks in either order.
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(wanted, key=repr)


def test_empty_tables(spark, odd_documents):
    nothing = odd_documents.limit(0)
    assert importance_resampling.resample(nothing, odd_documents).count() == 0
    assert importance_resampling.resample(odd_documents, nothing).count() == odd_documents.count()

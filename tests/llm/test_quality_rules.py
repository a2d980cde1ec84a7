"""Text statistics against a plain count, and rules learned from labelled texts."""

import collections
import random
import re

from sanctionlens.llm import quality_rules
from tests.llm.conftest import prose


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines), len(lines) - len(set(lines)), len(covered),
    )


def test_statistics(spark, odd_documents):
    texts = ["a b c a b c", "a a a a", "x\nx\n\nx y\r\n#%", "a b c d b c d e", " \u00a0 \x0b b"]
    documents = odd_documents.select("doc_id", "text").unionByName(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    )
    given = {r.doc_id: r.text for r in documents.collect()}
    for r in quality_rules.text_statistics(documents).collect():
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words)
        assert found == expected(given[r.doc_id]), r.doc_id


def test_learned_rules_reject_what_is_bad_and_keep_the_rest(spark):
    draw = random.Random(4)
    rows = [(i, prose(i, draw.randint(60, 150)), 1) for i in range(400)]
    rows += [(1000 + i, prose(i, 80).replace(" ", " # "), 0) for i in range(60)]
    rows += [(2000 + i, "\n".join([prose(i, 9)] * 2 + [prose(i + 7, 70)] + [prose(i, 9)] * 2), 0) for i in range(60)]
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 2] + [(2, None)], "doc_id long, quality int")
    verdicts = {r.doc_id: r.kept for r in quality_rules.judge_quality(documents, labels).collect()}
    held_out = [(verdicts[i], quality) for i, _, quality in rows if not i % 2]
    assert sum(kept == bool(quality) for kept, quality in held_out) / len(held_out) > 0.97


def test_odd_rows(spark, odd_documents):
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality_rules.judge_quality(odd_documents, no_labels).collect()
    assert len(judged) == odd_documents.count()
    assert {r.doc_id for r in judged if r.kept} == {1, 2, 7, None}
    kept = quality_rules.drop_low_quality(odd_documents, no_labels)
    assert kept.columns == odd_documents.columns and kept.count() == 5
    assert quality_rules.judge_quality(odd_documents.limit(0), no_labels).count() == 0

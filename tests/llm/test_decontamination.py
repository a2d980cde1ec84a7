"""Benchmark items in documents against every window compared one by one."""

import collections
import math
import random

from sanctionlens.llm import decontamination
from tests.llm.conftest import prose


def bag(words, n):
    n = min(n, len(words))
    return collections.Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))


def expected_pairs(documents, items):
    found = set()
    for doc_id, text in documents.items():
        words = (text or "").lower().split()
        for item_id, item in items.items():
            own = item.lower().split()
            for start in range(len(words)):
                window, width = words[start : start + len(own)], min(5, len(own))
                if len(window) >= width:
                    a, b = bag(window, width), bag(own, width)
                    if sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                        found.add((doc_id, item_id))
    return found


def test_pairs_equal_those_of_all_windows(spark):
    draw = random.Random(8)
    items = {i: prose(i, draw.randint(14, 90)) for i in range(12)} | {50: "Kalo miren tas", 51: "one"}
    documents = {}
    for i in range(60):
        words = items[i % 12].split()
        for _ in range(i // 12):
            at = draw.randrange(len(words))
            words[at : at + draw.randint(0, 1)] = [prose(draw.random(), 1)] * draw.randint(0, 1)
        documents[i] = f"{prose(100 + i, draw.randint(0, 40))}\n{' '.join(words).upper()} {prose(200 + i, draw.randint(0, 9))}"
    documents |= {90: "so kalo  miren\ntas it is", 91: None, 92: "", 93: "one two"}
    found = decontamination.find_contamination(
        spark.createDataFrame(list(documents.items()), "doc_id long, text string"),
        spark.createDataFrame(list(items.items()), "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected_pairs(documents, items)
    assert len(found) == len({(r.doc_id, r.item_id) for r in found})


def test_items_with_moved_or_missing_parts(spark):
    items = {i: prose(300 + i, 30 + 5 * i) for i in range(8)}
    documents = {}
    for i, item in items.items():
        words = item.split()
        for k, cut in enumerate((len(words) // 2, len(words) - 10, 10)):
            documents[10 * i + k] = " ".join([prose(400 + i, 7 * k), *words[cut:], *words[:cut], prose(500 + i, 20)])
        documents[10 * i + 3] = " ".join([prose(600 + i, 9), *words[: math.ceil(0.85 * len(words))]])
    found = decontamination.find_contamination(
        spark.createDataFrame(list(documents.items()), "doc_id long, text string"),
        spark.createDataFrame(list(items.items()), "item_id long, text string"),
    ).collect()
    expected = expected_pairs(documents, items)
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert {doc_id % 10 for doc_id, _ in expected} == {0, 1, 2, 3}


def test_repeated_shingles_count_as_often_as_both_sides_hold_them(spark):
    draw = random.Random(5)
    items = {i: " ".join(draw.choices(["ka lo mi ren tas vu", "der pol qui", "sha"], k=12)) for i in range(10)}
    documents = {}
    for i in range(60):
        pieces = items[i % 10].split("sha")
        draw.shuffle(pieces)
        documents[i] = f"{prose(i, i % 7)} {'sha'.join(pieces)} {items[(i + i // 10) % 10]}"
    found = decontamination.find_contamination(
        spark.createDataFrame(list(documents.items()), "doc_id long, text string"),
        spark.createDataFrame(list(items.items()), "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected_pairs(documents, items)


def test_long_items(spark):
    item = prose(1, 10_000)
    texts = [(1, f"{prose(2, 3_000)} {item} {prose(3, 500)}"), (2, prose(4, 10_000)), (3, item[: len(item) // 2])]
    found = decontamination.find_contamination(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string")
    ).collect()
    assert [tuple(r) for r in found] == [(1, 7, 1.0, 3_000)]


def test_odd_rows(spark, odd_documents):
    items = [(1, None), (2, ""), (3, prose(1, 120)[:300]), (3, prose(1, 120)[:300])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contamination(odd_documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 3), (2, 3), (None, 3)}
    kept = decontamination.drop_contaminated(odd_documents, benchmark)
    assert kept.columns == odd_documents.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, 7, 8}
    for empty in (benchmark.limit(0), benchmark.limit(2)):
        assert decontamination.find_contamination(odd_documents, empty).count() == 0
    assert decontamination.find_contamination(odd_documents.limit(0), benchmark).count() == 0

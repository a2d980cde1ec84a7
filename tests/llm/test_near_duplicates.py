"""Near-duplicate groups against all pairs compared one by one."""

import itertools
import random

from sanctionlens.llm import near_duplicates
from sanctionlens.operators.components import connected_components
from tests.llm.conftest import prose


def shingles(text, n):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = lowered.encode().split()
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1)} if words else set()


def expected_groups(texts, n):
    parent = {doc_id: doc_id for doc_id in texts}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {doc_id: (root(doc_id), len(sets[doc_id])) for doc_id in texts}


def test_groups_equal_those_of_all_pairs(spark):
    draw, texts = random.Random(5), {}
    for base in range(12):
        words = prose(base, draw.choice([3, 12, 60, 300])).split(" ")
        for copy in range(12):
            edited = list(words)
            for _ in range(copy * len(words) // 60):
                edited[draw.randrange(len(edited))] = prose(draw.random(), 1)
            texts[len(texts) * 7 % 144] = " ".join(edited)
    found = near_duplicates.near_duplicate_groups(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), n_words=2
    ).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found} == expected_groups(texts, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_branches_of_a_large_group_are_linked(spark):
    """Edited copies of one text of which some resemble only each other, as they share edits."""
    draw = random.Random(8)

    def edited(words, n):
        words = list(words)
        for _ in range(n):
            words[draw.randrange(len(words))] = prose(draw.random(), 1)
        return words

    centre = prose(3, 200).split(" ")
    texts = [edited(centre, draw.randint(1, 12)) for _ in range(40)]
    for _ in range(8):
        branch = edited(centre, draw.randint(16, 24))
        texts += [branch, *[edited(branch, draw.randint(1, 10)) for _ in range(4)]]
    draw.shuffle(texts)
    documents = {i: " ".join(words) for i, words in enumerate(texts)}
    found = near_duplicates.near_duplicate_groups(
        spark.createDataFrame(list(documents.items()), "doc_id long, text string"), n_words=2
    ).collect()
    wanted = expected_groups(documents, 2)
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found} == wanted
    assert len({group for group, _ in wanted.values()}) > 3


def test_odd_rows(spark, odd_documents):
    found = near_duplicates.near_duplicate_groups(odd_documents).collect()
    assert len(found) == odd_documents.count()
    by_id = {r.doc_id: r for r in found}
    assert by_id[1].component_id == by_id[2].component_id == by_id[None].component_id == 1
    assert not by_id[None].kept and by_id[3].kept and by_id[3].n_shingles == 0 and by_id[6].n_shingles == 1
    kept = near_duplicates.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6, 7, 8]
    assert near_duplicates.near_duplicate_groups(odd_documents.limit(0)).count() == 0


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(3, 3), (None, 5)]
    found = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 100) for i in range(100, 141)} | {(i, 7) for i in range(7, 30)}
    assert len(found) == 41 + 23

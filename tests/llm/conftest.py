import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ren", "tas", "vu", "der", "pol", "qui", "sha", "bro", "ne"]


def prose(seed, n_words):
    """Invented words with sentence ends and line ends."""
    draw = random.Random(seed)
    words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n_words)]
    return "".join(w + draw.choice([" ", " ", " ", " ", " ", ", ", ".\n"]) for w in words).strip()


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows that trip careless code, with extra columns named like those the operators make themselves."""
    usual = prose(1, 120)
    texts = [
        (1, usual, "a"),
        (2, usual, "a"),
        (2, usual, "a"),
        (3, None, "b"),
        (4, "", None),
        (5, " \n\t ", None),
        (6, "one", "b"),
        (7, prose(2, 60_000), "c"),
        (8, "a\0b \u2028 \ud83d\ude00 caf\u00e9  x", "c"),
        (None, usual, "c"),
    ]
    rows = [(doc_id, text, source, "x", 1, 2, 3, "y", 4, 5) for doc_id, text, source in texts]
    return spark.createDataFrame(
        rows,
        "doc_id long, text string, source string, words string, size int, n int, band int, node string, copies int, start int",
    )

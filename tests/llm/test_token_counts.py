"""Token counts: the finite-state machine against the tokenizer itself."""

import os
import random

import pytest
import tokenizers

from sanctionlens.llm import token_counts

# Alphabets made up to hit word starts, contractions, blank runs, bytes of one character and special strings.
ALPHABETS = [
    [*"abéZ  \n\t'.,12_!×²中\xa0\x1c\x00\r", "'re", "'l", "<|endoftext|>", "<|endo", "<", "|>"],
    [*"aeinst"],
    [*"-=_*.' "],
    [*" \n\t　\xa0"],
    [*"ÃÂ\u0083中国\U0001f600"],
    [*"'rvelstmd "],
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def length(tokenizer_path):
    whole = tokenizers.Tokenizer.from_file(tokenizer_path)
    return lambda text: len(whole.encode(text, add_special_tokens=False).ids)


def test_machine_counts_what_the_tokenizer_gives(tokenizer_path, length):
    # A small store of states is dropped and rebuilt many times.
    draw, counter = random.Random(3), token_counts.TokenCounter(tokenizer_path, most_states=3000)
    for _ in range(6000):
        text = "".join(draw.choices(draw.choice(ALPHABETS), k=draw.randint(0, 40)))
        assert counter.count(text) == length(text), repr(text)


def test_chunk_maps_compose_to_the_whole(tokenizer_path, length):
    draw, counter = random.Random(4), token_counts.TokenCounter(tokenizer_path)
    for _ in range(3000):
        text = "".join(draw.choices(draw.choice(ALPHABETS), k=draw.randint(0, 60)))
        cuts = sorted(draw.randint(0, len(text)) for _ in range(draw.randint(0, 6)))
        chunks = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        maps = [counter.chunk_map(chunk, i == 0) for i, chunk in enumerate(chunks)]
        assert counter.scan(maps).n_tokens == length(text), chunks


def test_states_do_not_grow_with_a_word(tokenizer_path, length):
    counter = token_counts.TokenCounter(tokenizer_path)
    for text in ("ab" * 50_000, " " * 50_000, "-" * 50_000):
        assert counter.count(text) == length(text)
    assert len(counter._states) < 2000


def test_every_row_is_counted(spark, odd_documents, tokenizer_path, length):
    found = token_counts.count_tokens(odd_documents, tokenizer_path, token_limit=100, chunk_chars=1000).collect()
    wanted = []
    for row in odd_documents.select("doc_id", "text").collect():
        text = row.text or ""
        wanted.append((row.doc_id, len(text.encode()), length(text), length(text) > 100))
    assert sorted(map(tuple, found), key=repr) == sorted(wanted, key=repr)
    assert token_counts.count_tokens(odd_documents.limit(0), tokenizer_path).count() == 0

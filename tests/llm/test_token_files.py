"""Token files: an exact round trip against the tokenizer itself."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from sanctionlens.llm import token_files
from sanctionlens.workspace import new_run_dir


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


def test_pieces_give_the_ids_of_whole_texts(tokenizer_path):
    draw, encoder = random.Random(2), token_files.PieceEncoder(tokenizer_path)
    # Text made up to hit every kind of cut: odd spaces, marks, letters with accents, special tokens.
    parts = [*"ab\u00e9Z  \n\t'.,12_!\u00d7\u00b2\u4e2d\xa0\x1c\x00\r", ", ", ". ", "'re", "\u2028", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(5000)]
    whole = tokenizers.Tokenizer.from_file(tokenizer_path)
    for text, ids in zip(texts, encoder.encode(pa.array(texts))):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_hold_every_text_in_order(spark, odd_documents, tokenizer_path):
    path = new_run_dir(spark, "token-test")
    token_files.write_token_files(odd_documents, path, tokenizer_path)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    whole, at = tokenizers.Tokenizer.from_file(tokenizer_path), 0
    rows = sorted(odd_documents.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert len(found) == len(rows)
    for row, read in zip(rows, found):
        ids = np.frombuffer(read.ids, "<u4").tolist()
        assert (read.doc_id, read.start) == (row.doc_id, at)
        assert ids == whole.encode(row.text or "", add_special_tokens=False).ids + [token_files.END_ID]
        at += len(ids)
    assert token_files.token_digests(odd_documents.limit(0), tokenizer_path).count() == 0

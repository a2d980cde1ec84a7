"""Fill-in-the-middle: against a plain rearrangement of whole texts, and back again."""

import hashlib
import random
import re

import pytest

from sanctionlens.llm import fill_in_middle

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def rearranged(doc_id, text):
    """Form and output of one text, with everything in memory."""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return "plain", text
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 20:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def documents(spark, odd_documents):
    draw = random.Random(5)
    # Short made-up texts of letters, marks and characters of several bytes; some hold a marker.
    parts = [*"abZ 1\n_<>", "é", "中", "\U0001f600", "word", "<P>", "<M", "S>"]
    rows = [(100 + i, "".join(draw.choices(parts, k=draw.randint(0, 25)))) for i in range(600)]
    return odd_documents.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))


def test_outputs_equal_those_of_whole_texts(documents):
    found = fill_in_middle.joined_texts(fill_in_middle.infilling_pieces(documents, piece_units=7)).collect()
    wanted = [(r.doc_id, *rearranged(r.doc_id, r.text or "")) for r in documents.collect()]
    assert sorted(map(tuple, found), key=repr) == sorted(wanted, key=repr)
    assert {form for _, form, _ in wanted} == {"plain", "psm", "spm"}


def test_digests_are_those_of_output_and_original(documents):
    for piece_units in (3, fill_in_middle.PIECE_UNITS):
        found = fill_in_middle.infilling_digests(documents, piece_units=piece_units).collect()
        wanted = []
        for row in documents.collect():
            text = row.text or ""
            form, output = rearranged(row.doc_id, text)
            sha256 = [hashlib.sha256(x.encode()).hexdigest() for x in (output, text)]
            chars = (None, None)
            if form != "plain":
                parts = dict(re.findall("<([PSM])>([^<]*(?:<(?![PSM]>)[^<]*)*)", output))
                chars = len(parts["P"]), len(parts["M"])
            wanted.append((row.doc_id, len(UNIT.findall(text)), form, *chars, *sha256))
        assert sorted(map(tuple, found), key=repr) == sorted(wanted, key=repr)


def test_units_are_found_across_blocks(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "_BYTES_AT_ONCE", 5)
    text = "abcdefgh  中éx,long_word\U0001f600end"
    starts = [len(text[: m.start()].encode()) for m in UNIT.finditer(text)]
    units = fill_in_middle.Units(text.encode())
    assert len(units) == len(starts)
    assert units.offsets(list(range(len(starts) + 1))) == [*starts, len(text.encode())]


def test_no_documents_give_no_rows(odd_documents):
    assert fill_in_middle.infilling_digests(odd_documents.limit(0)).count() == 0

"""Rearrange documents for training a model to fill in the middle of a text.

A text is cut into a prefix, a middle and a suffix, which are put out in another
order with a marker before each.  Texts leave their row as pieces of limited size,
keyed by document and place in the output.  One shuffle by document and a sort by
place put them in order, so a task streams even a very long document piece by piece.
Sorting the same partitions again by the place in the original restores the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PREFIX, MIDDLE, SUFFIX = MARKERS = (b"<P>", b"<M>", b"<S>")
# The order in which each form puts out its parts.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
PIECE_UNITS = 1 << 14

_BYTES_AT_ONCE = 1 << 20
_DOCUMENT = "row long, doc_id long, n long, form string, prefix_chars long, middle_chars long"
PIECE_SCHEMA = f"{_DOCUMENT}, place long, piece binary"
_ORIGINAL_SCHEMA = f"{_DOCUMENT}, output_sha256 string, place long, piece binary"
_DIGEST_SCHEMA = f"{_DOCUMENT}, output_sha256 string, restored_sha256 string"
# Places in the original text: the part first, then the order within it.
_PART_PLACES = 1 << 40


def _unit_starts(text: bytes, at: int) -> np.ndarray:
    """Which of the bytes from ``at`` on start a unit: a run of letters A-Z or one other character."""
    raw = np.frombuffer(text, np.uint8, min(_BYTES_AT_ONCE, len(text) - at), at)
    letter = ((raw | 32) - np.uint8(ord("a"))) < 26
    after_letter = np.concatenate(([at > 0 and text[at - 1 : at].isalpha()], letter[:-1]))
    return ((raw & 0xC0) != 0x80) & ~(letter & after_letter)


class Units:
    """Finds units of a text by number without storing where all of them start."""

    def __init__(self, text: bytes):
        self._text = text
        counts = [np.count_nonzero(_unit_starts(text, at)) for at in range(0, len(text), _BYTES_AT_ONCE)]
        self._before = np.cumsum([0, *counts])

    def __len__(self) -> int:
        return int(self._before[-1])

    def offsets(self, numbers: list[int]) -> list[int]:
        """The byte at which each of the numbered units starts; the number after the last gives the end."""
        found: dict[int, int] = {len(self): len(self._text)}
        blocks = np.searchsorted(self._before, numbers, side="right") - 1
        for block in set(blocks.tolist()) - {len(self._before) - 1}:
            at = block * _BYTES_AT_ONCE
            starts = np.flatnonzero(_unit_starts(self._text, at))
            inside = [k for k, b in zip(numbers, blocks) if b == block]
            found.update((k, at + int(starts[k - self._before[block]])) for k in inside)
        return [found[k] for k in numbers]


def _n_chars(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def arrangement(doc_id: int | None, seed: int, n: int, marked: bool) -> tuple[str, int, int]:
    """Draw the form of a document of ``n`` units, and where its middle starts and ends, from its id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not n or marked or draws[2] % 100 >= 100 - PLAIN_PERCENT:
        return "plain", 0, 0
    low, high = sorted(h % (n + 1) for h in draws[:2])
    return "spm" if draws[3] % 100 < SUFFIX_FIRST_PERCENT else "psm", low, high


def _in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches that end once they hold a few thousand rows or enough bytes in their last column."""

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"")
        if len(held) == 4096 or size >= 1 << 24:
            yield batch(held)
            held, size = [], 0
    if held:
        yield batch(held)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        *narrow, last = batch.columns
        for i, values in enumerate(zip(*[c.to_pylist() for c in narrow])):
            yield *values, last[i].as_py()


def _streamed(table: DataFrame, rows_of: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``rows_of`` to each partition as a stream."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return table.mapInArrow(lambda batches: _in_batches(rows_of(batches), arrow_schema), schema)


def _cut(batches: Iterator[pa.RecordBatch], seed: int, piece_units: int) -> Iterator[tuple]:
    """The pieces of every document, numbered in the order of the output."""
    for row, doc_id, text in _rows(batches):
        units = Units(text)
        n = len(units)
        form, low, high = arrangement(doc_id, seed, n, any(marker in text for marker in MARKERS))
        spans = {PREFIX: (0, low), MIDDLE: (low, high), SUFFIX: (high, n)}
        parts = [(marker, *spans[marker]) for marker in FORMS[form]] if form in FORMS else [(b"", 0, n)]
        chars = (None, None)
        if form != "plain":
            start, end = units.offsets([low, high])
            chars = _n_chars(text[:start]), _n_chars(text[start:end])
        place = 0
        for marker, start, end in parts:
            at = units.offsets([*range(start, end, piece_units), end])
            for i, (a, b) in enumerate(zip(at, at[1:]) if end > start else [(0, 0)]):
                yield row, doc_id, n, form, *chars, place, (b"" if i else marker) + text[a:b]
                place += 1


def _take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Stream outputs in order: digest them, and give each piece its place in the original."""
    for document, pieces in groupby(_rows(batches), itemgetter(slice(6))):
        digest, part, form = hashlib.sha256(), 0, document[3]
        for *_, place, piece in pieces:
            digest.update(piece)
            if form != "plain" and piece[:3] in MARKERS:
                part, piece = MARKERS.index(piece[:3]), piece[3:]
            yield *document, None, part * _PART_PLACES + place, piece
        yield *document, digest.hexdigest(), -1, None


def _digest_originals(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Stream restored pieces in their original order and digest each document."""
    for document, pieces in groupby(_rows(batches), itemgetter(slice(6))):
        digest, of_output = hashlib.sha256(), None
        for *_, output_sha256, _, piece in pieces:
            of_output = output_sha256 or of_output
            digest.update(piece or b"")
        yield *document, of_output, digest.hexdigest()


def infilling_pieces(documents: DataFrame, seed: int = 1, piece_units: int = PIECE_UNITS) -> DataFrame:
    """Rearranged documents as ``piece``s of bytes, to be read by ``row`` and ``place``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  ``row``
    tells apart rows that share a ``doc_id`` or have none.  ``form`` is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: about a tenth of the
    documents, and all that are null, empty or hold a marker, stay as they are.
    Cuts lie between units, which are runs of the letters A-Z or single characters;
    ``n`` counts them.  The draw depends on ``doc_id`` and ``seed`` only.
    """
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    pieces = _streamed(texts, lambda batches: _cut(batches, seed, piece_units), PIECE_SCHEMA)
    return pieces.repartition("row").sortWithinPartitions("row", "place")


def joined_texts(pieces: DataFrame) -> DataFrame:
    """One row per document with its whole output: ``doc_id, form, text``."""
    in_order = F.array_sort(F.collect_list(F.struct("place", F.col("piece").cast("string").alias("piece"))))
    return pieces.groupBy("row", "doc_id", "form").agg(F.array_join(in_order["piece"], "").alias("text")).drop("row")


def infilling_digests(documents: DataFrame, **options: int) -> DataFrame:
    """SHA-256 of every output and of the text restored from it alone, without holding either whole."""
    apart = _streamed(infilling_pieces(documents, **options), _take_apart, _ORIGINAL_SCHEMA)
    # The pieces of a document are in one partition already, so this sorts without a shuffle.
    return _streamed(apart.sortWithinPartitions("row", "place"), _digest_originals, _DIGEST_SCHEMA).drop("row")


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all ``documents`` and show that the texts can be restored."""
    return infilling_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))

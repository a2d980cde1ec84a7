"""Remove passages of whole lines that repeat across documents.

Chunks of lines are defined by content alone: from every line, forwards and
backwards, a chunk runs until it has a minimum number of words.  Text inserted
before a passage shifts its lines but not its chunks, and a repeated passage of at
least that many words is covered by its chunks completely.  A rolling hash over
the hashes of the lines gives the hash of each chunk in constant time.

Of each chunk found in several documents, the copy with the smallest ``doc_id``
stays.  Hashes only nominate chunks: before lines are removed, a second,
independent hash of the chunk has to agree too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_WORDS = 50

# Odd, so that dividing by a power is possible among 64-bit integers.
_BASES = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
_INVERSES = np.array([pow(int(base), -1, 1 << 64) for base in _BASES], np.uint64)
_MASK = (1 << 64) - 1


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def line_chunks(text: bytes | None, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First lines, last lines (exclusive) and two independent hashes of a text's chunks."""
    lines = (text or b"").split(b"\n")
    n_words = np.fromiter((len(line.split()) for line in lines), np.int64, len(lines))
    before = np.concatenate([[0], np.cumsum(n_words)])
    if before[-1] < min_words:
        nothing = np.zeros(0, np.int64)
        return nothing, nothing, nothing.view(np.uint64), nothing.view(np.uint64)
    # Chunks begin and end with a line that has words.
    worded = np.flatnonzero(n_words)
    ends = np.searchsorted(before, before[worded] + min_words)
    forwards = np.stack([worded, ends])[:, ends <= len(lines)]
    starts = np.searchsorted(before, before[worded + 1] - min_words, side="right") - 1
    backwards = np.stack([starts, worded + 1])[:, before[worded + 1] >= min_words]
    first, last = np.unique(np.concatenate([forwards, backwards], axis=1), axis=1)

    digests = [xxhash.xxh3_128_intdigest(line) for line in lines]
    hashes = []
    for base, inverse, shift in zip(_BASES, _INVERSES, (0, 64)):
        of_line = np.array([(digest >> shift) & _MASK for digest in digests], np.uint64)
        rolling = np.concatenate([np.zeros(1, np.uint64), np.cumsum(of_line * _powers(base, len(lines)), dtype=np.uint64)])
        hashes.append((rolling[last] - rolling[first]) * _powers(inverse, len(lines))[first])
    return first, last, hashes[0], hashes[1]


def _list_chunks(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [line_chunks(text.as_py(), min_words) for text in batch.column("text")]
        first, last, chunk, check = (np.concatenate(parts) for parts in zip(*found)) if found else [np.zeros(0)] * 4
        owners = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(owners)),
                pa.array(first.astype(np.int32)),
                pa.array(last.astype(np.int32)),
                pa.array(chunk.view(np.int64)),
                pa.array(check.view(np.int64)),
            ],
            ["doc_id", "first_line", "last_line", "chunk", "check"],
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, chunks in zip(batch.column("text").to_pylist(), batch.column("chunks").to_pylist()):
            if text is None or not chunks:
                rows.append((text, 0, 0, 0))
                continue
            lines = text.split(b"\n")
            shared, removed = np.zeros(len(lines), bool), np.zeros(len(lines), bool)
            for chunk in chunks:
                shared[chunk["first_line"] : chunk["last_line"]] = True
                if chunk["later"]:
                    removed[chunk["first_line"] : chunk["last_line"]] = True
            gone = [line for line, out in zip(lines, removed) if out]
            left = b"\n".join([line for line, out in zip(lines, removed) if not out])
            rows.append((left, int(shared.sum()), len(gone), sum(len(line.split()) for line in gone)))
        text, shared, n_lines, n_words = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(text, pa.binary()),
                *[pa.array(column, pa.int64()) for column in (shared, n_lines, n_words)],
            ],
            ["doc_id", "text", "shared_lines", "removed_lines", "removed_words"],
        )


def remove_repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Cut passages that an earlier document holds as well.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, the remaining ``text``,
    ``shared_lines`` (lines in passages that other documents have too),
    ``removed_lines`` and ``removed_words``.  A later copy of a whole document is
    left with no text, or with its last short lines if those differ.  Repetition
    inside one document, texts shorter than ``min_words`` and null texts stay as
    they are, and so do rows without a ``doc_id``.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    chunks = texts.where("doc_id IS NOT NULL").mapInArrow(
        lambda batches: _list_chunks(batches, min_words),
        "doc_id long, first_line int, last_line int, chunk long, check long",
    )
    repeated = (
        chunks.groupBy("chunk")
        .agg(F.min(F.struct("doc_id", "check")).alias("kept"), F.max("doc_id").alias("last_doc_id"))
        .where("kept.doc_id < last_doc_id")
        .select("chunk", "kept")
    )
    of_document = (
        chunks.join(repeated, "chunk")
        .where("check = kept.check")
        .groupBy("doc_id")
        .agg(
            F.collect_list(
                F.struct("first_line", "last_line", (F.col("doc_id") > F.col("kept.doc_id")).alias("later"))
            ).alias("chunks")
        )
    )
    cut = texts.join(of_document, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, text binary, shared_lines long, removed_lines long, removed_words long"
    )
    return cut.withColumn("text", F.col("text").cast("string"))


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without the passages they repeat from earlier ones."""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Token ids in compressed files with direct access to single documents.

A token folder holds two Parquet tables.  ``dictionary`` has one row: a zstandard
dictionary trained on the serialized ids of a sample of short documents, and its
hash.  ``blocks`` holds the documents in ascending ``doc_id``: every row carries the
separately compressed ids of some neighbouring documents one after the other, with
their ids, token counts and byte offsets, so a reader can decompress one document
without touching the others.  Ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanctionlens.workspace import new_run_dir

END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
# The dictionary is trained on this many documents of at most so many characters, chosen by a hash of doc_id.
DICTIONARY_SAMPLE = 500
DICTIONARY_SAMPLE_CHARS = 4000
DICTIONARY_BYTES = 32 * 1024
BLOCK_BYTES = 1 << 20
TEXT_BYTES_AT_ONCE = 1 << 23

_BLOCK_SCHEMA = (
    "part int, tokens_before long, dictionary_hash string, doc_ids array<long>, n_tokens array<long>, "
    "offsets array<long>, payload binary"
)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces seen before.

    Byte-level vocabularies first cut a text into words.  One always ends where a
    letter is followed by ASCII white space or punctuation, and where ", " or ". "
    has its space.  Cutting there changes no id, and most pieces of a text have
    been encoded already.  When memory is full, the pieces that were not met
    since it was last half full are forgotten, so frequent ones stay.
    """

    # Bytes of all remembered pieces, with what Python takes for the objects that hold each.
    _MOST_KEPT = 128 << 20
    _PER_PIECE = 190
    _MARK = "\0"
    _LETTER_END = r"([A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}])([ !-/:-@\[-`{-~\n])"

    def __init__(self, path: str):
        self._tokenizer = tokenizers.Tokenizer.from_file(path)
        # Texts that hold one of these are encoded whole: the mark would be lost, special tokens torn.
        self._uncut = [self._MARK, *[t.content for t in self._tokenizer.get_added_tokens_decoder().values()]]
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._size = 0  # of the recent ones

    def _encode_new(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text of a string array without nulls."""
        cut = pc.replace_substring_regex(texts, self._LETTER_END, rf"\1{self._MARK}\2")
        for end in (", ", ". "):
            cut = pc.replace_substring(cut, end, end[0] + self._MARK + end[1])
        pieces = pc.split_pattern(cut, self._MARK)
        distinct = pieces.flatten().dictionary_encode()
        names = distinct.dictionary.to_pylist()
        added = [name for name in names if name not in self._recent]
        size = sum(map(len, added)) * 2 + len(added) * self._PER_PIECE
        if self._size + size > self._MOST_KEPT // 2:
            # Room is made before a batch is added, of which all pieces are needed.
            self._recent, self._older, self._size = {}, self._recent, 0
            added = names
            size = sum(map(len, added)) * 2 + len(added) * self._PER_PIECE
        new = [name for name in added if name not in self._older]
        self._recent.update((name, self._older[name]) for name in added if name in self._older)
        self._recent.update(zip(new, self._encode_new(new)))
        self._size += size

        # Put the ids of the distinct pieces in place of the pieces.
        of_piece = [self._recent[name] for name in names]
        ends = np.cumsum([0, *map(len, of_piece)]) // 4
        ids = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(of_piece), np.uint32))
        placed = ids.take(distinct.indices)
        starts = placed.offsets.to_numpy()[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
        encoded = np.split(placed.flatten().to_numpy(), starts[1:-1] - starts[0])

        whole = reduce(pc.or_, [pc.match_substring(texts, pattern) for pattern in self._uncut])
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            encoded[i] = np.frombuffer(self._encode_new([texts[int(i)].as_py()])[0], np.uint32)
        return encoded


_encoders: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """One encoder per worker process, so that its memory serves all its tasks."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def train_dictionary(documents: DataFrame, tokenizer_path: str) -> bytes:
    """A compression dictionary from a bounded sample; empty if there is too little text to train on."""
    # Draws are uniform below 1. The threshold leaves a few times as many as needed, however large the table is.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    share = 4.0 * DICTIONARY_SAMPLE / max(documents.count(), 1)
    short = documents.select("doc_id", "text", draw.alias("draw")).where(
        (F.col("draw") < share) & F.length("text").between(1, DICTIONARY_SAMPLE_CHARS)
    )
    sample = short.orderBy("draw", "doc_id", "text").limit(DICTIONARY_SAMPLE).collect()
    texts = pa.array([row["text"] for row in sample], pa.string())
    ids = [x.tobytes() for x in _encoder(tokenizer_path).encode(texts)] if sample else []
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:
        return b""


def _with_dictionary(dictionary: bytes) -> dict[str, zstandard.ZstdCompressionDict]:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def _slices(batch: pa.RecordBatch, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most so many bytes of text, or a single longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        to = max(int(np.searchsorted(ends, before + most_bytes, side="right")), at + 1)
        yield batch.slice(at, to - at)
        at = to


def _pack(
    batches: Iterator[pa.RecordBatch], tokenizer_path: str, dictionary: bytes, end_id: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    encoder, part = _encoder(tokenizer_path), TaskContext.get().partitionId()
    compressor = zstandard.ZstdCompressor(**_with_dictionary(dictionary))
    dictionary_hash, end = hashlib.sha256(dictionary).hexdigest(), np.array([end_id], "<u4").tobytes()
    written, doc_ids, counts, frames, size = 0, [], [], [], 0

    def block() -> pa.RecordBatch:
        offsets = np.cumsum([0, *map(len, frames)])
        row = [part, written, dictionary_hash, doc_ids, counts, offsets.tolist(), b"".join(frames)]
        kinds = [pa.int32(), pa.int64(), pa.string(), *[pa.list_(pa.int64())] * 3, pa.binary()]
        names = ["part", "tokens_before", "dictionary_hash", "doc_ids", "n_tokens", "offsets", "payload"]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

    for batch in batches:
        for texts in _slices(batch, TEXT_BYTES_AT_ONCE):
            encoded = encoder.encode(pc.fill_null(texts.column("text"), ""))
            for doc_id, own in zip(texts.column("doc_id").to_pylist(), encoded):
                frames.append(compressor.compress(own.tobytes() + end))
                doc_ids.append(doc_id)
                counts.append(len(own) + 1)
                size += len(frames[-1])
                if size >= block_bytes:
                    yield block()
                    written += sum(counts)
                    doc_ids, counts, frames, size = [], [], [], 0
    if frames:
        yield block()


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode every text and write a token folder at ``path``, which must not exist yet.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    and empty texts are written as the end id alone.  Rows without a ``doc_id``
    come first, and rows that share one lie next to each other.  Texts are
    ordinary input: nothing is cut off, however long they are.
    """
    spark = documents.sparkSession
    dictionary = train_dictionary(documents, tokenizer_path)
    known = [(hashlib.sha256(dictionary).hexdigest(), dictionary)]
    spark.createDataFrame(known, "hash string, dictionary binary").write.parquet(f"{path}/dictionary")
    in_order = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.mapInArrow(
        lambda batches: _pack(batches, tokenizer_path, dictionary, end_id, BLOCK_BYTES), _BLOCK_SCHEMA
    ).write.parquet(f"{path}/blocks")


def _unpack(batches: Iterator[pa.RecordBatch], dictionary: bytes) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(**_with_dictionary(dictionary))
    for batch in batches:
        for row in batch.to_pylist():
            payload, offsets = memoryview(row["payload"]), row["offsets"]
            ids = [decompressor.decompress(payload[a:b]) for a, b in zip(offsets, offsets[1:])]
            starts = row["tokens_before"] + np.cumsum([0, *row["n_tokens"][:-1]])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([row["part"]] * len(ids), pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "part", "start_in_part", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token folder: ``doc_id, start, ids`` per document.

    ``start`` counts the ids of all documents before it and ``ids`` holds its own,
    serialized.  Fails if the blocks were written with another dictionary.
    """
    known = spark.read.parquet(f"{path}/dictionary").first()
    dictionary = bytes(known["dictionary"])
    blocks = spark.read.parquet(f"{path}/blocks")
    total = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    # One row per task that wrote, so neither the window without a key nor the broadcast grows with the documents.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum(total).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")
    )
    matching = F.when(F.col("dictionary_hash") == known["hash"], F.col("payload")).otherwise(
        F.raise_error(F.lit("the block was written with another dictionary"))
    )
    documents = blocks.withColumn("payload", matching).mapInArrow(
        lambda batches: _unpack(batches, dictionary), "doc_id long, part int, start_in_part long, ids binary"
    )
    return documents.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "ids"
    )


def token_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write ``documents`` as a new token folder and describe what it holds.

    Returns ``doc_id, start, n_tokens`` (with the end id) and ``ids_crc32``, all
    taken from the files.  The folder lies in the shared working folder and stays.
    """
    path = new_run_dir(documents.sparkSession, "tokens")
    write_token_files(documents, path, tokenizer_path)
    return read_token_files(documents.sparkSession, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all ``documents`` with the tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_digests(documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))

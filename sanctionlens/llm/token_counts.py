"""Count tokens with a finite-state machine instead of encoding texts.

A byte-level vocabulary is compiled into a deterministic transducer over
characters.  Every transition carries the number of tokens that its character adds
to the text so far; it is negative where the character lets earlier tokens merge.
The sum along a text's path is its number of tokens.  Transitions are compiled with
the tokenizer when a text first takes them, so only the used part of the machine exists.

A state is the shortest end of the text read so far that still decides how later
characters are counted.  That makes chunks of a text independent: what a chunk does
to any state is described by the characters before its first certain word start, the
tokens it adds after that, and the state it ends in.  Such chunk maps can be composed
in any grouping, so the chunks of a very long text are counted by many tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from operator import attrgetter, getitem
from typing import NamedTuple

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
# Texts with more characters are cut into chunks of this size.
CHUNK_CHARS = 1 << 16
# Compiled states are dropped and built anew beyond this number, about 150 MB.
MOST_STATES = 300_000

# No token reaches from a visible character into a space after it.
_WORD_START = re.compile(r"(?<=\S) ")
# "'re", "'ve" and "'ll" are words of their own, but "'r" is not.
_OPEN_CONTRACTION = ("'", ("r", "v", "l"))


class State(dict):
    """Maps the next character to the next state, compiling the transition if it is new."""

    __slots__ = ("machine", "pending", "pending_tokens", "added")

    def __init__(self, machine: TokenCounter, pending: str, pending_tokens: int, added: int):
        self.machine, self.pending, self.pending_tokens, self.added = machine, pending, pending_tokens, added

    def __missing__(self, character: str) -> State:
        self[character] = following = self.machine.compile(self, character)
        return following


class ChunkMap(NamedTuple):
    """What a chunk does to any state: read ``head``, add ``n_tokens``, go on from ``tail``.

    A chunk without a certain word start is all head and has no tail.
    """

    head: str
    n_tokens: int
    tail: str | None


class TokenCounter:
    """Counts the tokens of texts as the tokenizer in the file ``path`` gives them.

    The tokenizer must use byte-level pairs with the usual word pattern and no
    normalizer.  Special strings inside texts count as one token each.
    """

    def __init__(self, path: str, most_states: int = MOST_STATES):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        tokenizer.no_truncation()
        if not isinstance(tokenizer.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel) or tokenizer.normalizer:
            raise ValueError(f"{path} is no plain byte-level tokenizer")
        self._tokenizer, self._most_states = tokenizer, most_states
        self._words, self._tokens = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        self._special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self._beginnings = {token[:i] for token in vocabulary for i in range(1, len(token))}
        self._reset()

    def _reset(self) -> None:
        self._states: dict[tuple[str, int], State] = {}
        self.start = self._state("", 0, 0)

    def _state(self, pending: str, pending_tokens: int, added: int) -> State:
        key = pending, added
        if key not in self._states:
            self._states[key] = State(self, pending, pending_tokens, added)
        return self._states[key]

    def compile(self, state: State, character: str) -> State:
        """The state after ``character``, with the number of tokens that it adds."""
        text = state.pending + character
        for special in self._special:
            if text.endswith(special):
                before = len(self._tokenizer.encode(text[: -len(special)], add_special_tokens=False).ids)
                return self._state("", 0, before + 1 - state.pending_tokens)
        words = self._words(text)
        sizes = [len(self._tokens(word)) for word, _ in words]
        kept = len(words) - 1
        if kept and words[-2][0] == _OPEN_CONTRACTION[0] and words[-1][0] in _OPEN_CONTRACTION[1]:
            kept -= 1
        special_from = self._open_special(text)
        if special_from < len(text):
            # A special string would end the blanks before it, of which a visible character takes the last one.
            special_from = len(text[:special_from].rstrip())
            while kept and words[kept][1][0] > special_from:
                kept -= 1
        pending, n_pending = text[words[kept][1][0] :], sum(sizes[kept:])
        if kept == len(words) - 1 and special_from == len(text):
            pending, n_pending = self._deciding_end(pending, words[-1][0], n_pending)
        return self._state(pending, n_pending, sum(sizes) - state.pending_tokens)

    def _open_special(self, text: str) -> int:
        """Where the end of ``text`` may be the start of a special string, or its length."""
        return min(
            (len(text) - n for s in self._special for n in range(1, len(s)) if text.endswith(s[:n])), default=len(text)
        )

    def _deciding_end(self, word: str, in_bytes: str, n_tokens: int) -> tuple[str, int]:
        """Drop the leading tokens of an unfinished word that no later character can change.

        A later token can only start where the rest of the word is the beginning of
        a known token.  Tokens that the encodings up to all such places have in common
        are final, and pairs merge the rest as if it stood alone.
        """
        if n_tokens < 2 or in_bytes in self._beginnings:
            return word, n_tokens
        # A visible character takes over the last blank of a run.
        last_blank = len(in_bytes) - len(word[-1].encode()) if word[-1].isspace() else 0
        open_at = [i for i in range(1, len(in_bytes)) if i == last_blank or in_bytes[i:] in self._beginnings]
        ends = list(accumulate(len(t.value) for t in self._tokens(in_bytes)))
        final = set(ends[:-1]).intersection(
            *(accumulate(len(t.value) for t in self._tokens(in_bytes[:i])) for i in open_at)
        )
        # States end with whole characters, and a mark must not turn into the start of a contraction.
        starts = accumulate((len(c.encode()) for c in word), initial=0)
        cuts = [(at, i) for i, at in enumerate(starts) if at in final and word[i:] != _OPEN_CONTRACTION[0]]
        if not cuts:
            return word, n_tokens
        at, i = cuts[-1]
        return word[i:], n_tokens - ends.index(at) - 1

    def _run(self, state: State, text: str) -> tuple[int, State]:
        """Tokens added by ``text`` from ``state`` on, and the state after it."""
        path = list(accumulate(text, getitem, initial=state))
        return sum(map(attrgetter("added"), path)) - state.added, path[-1]

    def _after(self, pending: str) -> State:
        return reduce(getitem, pending, self.start)

    def make_room(self) -> None:
        """Forget the compiled states if there are too many; call it between texts."""
        if len(self._states) > self._most_states:
            self._reset()

    def count(self, text: str) -> int:
        """Number of tokens of ``text``."""
        self.make_room()
        return sum(map(attrgetter("added"), accumulate(text, getitem, initial=self.start)))

    def chunk_map(self, chunk: str, first: bool) -> ChunkMap:
        """What ``chunk`` does to the state before it; the ``first`` one of a text has a certain start."""
        self.make_room()
        found = None if first else _WORD_START.search(chunk)
        if not first and found is None:
            return ChunkMap(chunk, 0, None)
        at = 0 if first else found.start()
        n_tokens, state = self._run(self.start, chunk[at:])
        return ChunkMap(chunk[:at], n_tokens, state.pending)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; grouping makes no difference."""
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.n_tokens, b.tail)
        self.make_room()
        n_tokens, state = self._run(self._after(a.tail), b.head)
        return ChunkMap(a.head, a.n_tokens + n_tokens + b.n_tokens, state.pending if b.tail is None else b.tail)

    def scan(self, maps: list[ChunkMap]) -> ChunkMap:
        """Compose neighbours pair by pair until one map is left."""
        while len(maps) > 1:
            pairs = [self.compose(*maps[i : i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[2 * len(pairs) :]
        return maps[0]


_counters: dict[str, TokenCounter] = {}


def _counter(path: str) -> TokenCounter:
    """One machine per worker process, so that its states serve all its tasks."""
    if path not in _counters:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _counters[path] = TokenCounter(path)
    return _counters[path]


def _count_texts(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    counter = _counter(path)
    for batch in batches:
        counts = [counter.count(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
        )


def _map_chunks(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    counter = _counter(path)
    for batch in batches:
        maps = [
            counter.chunk_map(text.as_py(), at.as_py() == 0) for text, at in zip(batch.column("text"), batch.column("at"))
        ]
        heads, counts, tails = zip(*maps) if maps else ((), (), ())
        columns = [pa.array(heads, pa.string()), pa.array(counts, pa.int64()), pa.array(tails, pa.string())]
        kept = ["row", "doc_id", "n_bytes", "at"]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(name) for name in kept], *columns], [*kept, "head", "n_tokens", "tail"]
        )


def _compose_chunks(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    counter = _counter(path)
    for batch in batches:
        counts = []
        for maps in batch.column("maps"):
            parts = [ChunkMap(m["head"], m["n_tokens"], m["tail"]) for m in maps.as_py()]
            counts.append(counter.scan(parts).n_tokens)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
        )


def count_tokens(
    documents: DataFrame, tokenizer_path: str, token_limit: int = TOKEN_LIMIT, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``documents``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    texts count as empty: no bytes and no tokens.  Repeated rows and rows without a
    ``doc_id`` are counted one by one.  Texts of up to ``chunk_chars`` characters are
    counted where they lie; only the chunks of longer ones are shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = "doc_id long, n_bytes long, n_tokens long"
    short = texts.where(F.length("text") <= chunk_chars).mapInArrow(
        lambda batches: _count_texts(batches, tokenizer_path), counted
    )
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars))
    chunks = (
        texts.where(F.length("text") > chunk_chars)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("at", F.explode(starts))
        .select("row", "doc_id", "n_bytes", "at", F.substring("text", F.col("at") + 1, F.lit(chunk_chars)).alias("text"))
        .repartition("row", "at")
    )
    mapped = chunks.mapInArrow(
        lambda batches: _map_chunks(batches, tokenizer_path),
        "row long, doc_id long, n_bytes long, at int, head string, n_tokens long, tail string",
    )
    long = (
        mapped.groupBy("row", "doc_id", "n_bytes")
        .agg(F.array_sort(F.collect_list(F.struct("at", "head", "n_tokens", "tail"))).alias("maps"))
        .select("doc_id", "n_bytes", "maps")
        .mapInArrow(lambda batches: _compose_chunks(batches, tokenizer_path), counted)
    )
    return short.unionByName(long).withColumn("over_limit", F.col("n_tokens") > token_limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of all ``documents`` with the tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))

"""Byte-level byte-pair encoding with vectorised pre-tokenisation.

A rank file of the ``tiktoken`` library holds the tokens, as bytes, in the order
in which they merge. Text is first cut into pieces by the rule

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

and every piece is merged by itself. The rule needs no regular expression here:
an array gives the class of each character, a small automaton says how a
character of some class continues the piece before it, and since chaining its
transition functions is associative, all places of a batch of texts are worked
out side by side: functions are chained inside blocks, then over the blocks.

The pieces are looked up in a bounded memo of merged pieces, which changes the
speed only. Every token keeps its place in the text's UTF-8 bytes, so decoding
copies all tokens at once.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import math
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"

# What a character is to the rule. Letters that can follow an apostrophe in a contraction, and white
# space before its last character, depend on the next character too.
LETTER, SHORT, PAIR, NUMBER, OTHER, APOSTROPHE, INNER_SPACE, LAST_SPACE, LAST_BREAK, END = range(10)
# What the piece before a character is: complete, a run of one class, white space, one space that takes
# what follows, an apostrophe that may begin a contraction, or the first letter of a two-letter one.
CLOSED, LETTERS, NUMBERS, OTHERS, SPACES, OPEN, QUOTE, HALF = range(8)
# The piece that a character begins, and the pieces before it that it continues instead, with what they become.
BEGINS = {
    LETTER: LETTERS, SHORT: LETTERS, PAIR: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, APOSTROPHE: QUOTE,
    INNER_SPACE: SPACES, LAST_SPACE: OPEN, LAST_BREAK: CLOSED, END: CLOSED,
}
CONTINUES = {
    LETTER: {LETTERS: LETTERS, OPEN: LETTERS, HALF: CLOSED},
    SHORT: {LETTERS: LETTERS, OPEN: LETTERS, HALF: CLOSED, QUOTE: CLOSED},
    PAIR: {LETTERS: LETTERS, OPEN: LETTERS, HALF: CLOSED, QUOTE: HALF},
    NUMBER: {NUMBERS: NUMBERS, OPEN: NUMBERS},
    OTHER: {OTHERS: OTHERS, OPEN: OTHERS, QUOTE: OTHERS},
    APOSTROPHE: {OTHERS: OTHERS, OPEN: OTHERS, QUOTE: OTHERS},
    INNER_SPACE: {SPACES: SPACES},
}


def rank_path(path: str | None = None) -> str:
    """The given rank file, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, INNER_SPACE or OTHER for every code point.

    Unicode versions differ in a few thousand characters, so the library says what it counts as what.
    """
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([b]): b for b in range(256)}
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", INNER_SPACE)):
        found = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)
        classes[np.frombuffer(bytes(found).decode().encode("utf-32-le"), np.uint32)] = kind
    return classes


@lru_cache(maxsize=1)
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tables of the rule: the transition function of each class, chains of two functions,
    the piece after a function for each piece before it, and whether a character begins a piece."""
    step = np.array([[CONTINUES.get(c, {}).get(s, BEGINS[c]) for s in range(8)] for c in range(10)])
    begins = np.array([[s not in CONTINUES.get(c, {}) for s in range(8)] for c in range(10)])
    functions = list(dict.fromkeys([tuple(range(8)), *map(tuple, step.tolist())]))
    number = {f: k for k, f in enumerate(functions)}
    for f in functions:  # grows until chains give nothing new
        for c in step.tolist():
            chained = tuple(c[s] for s in f)
            if chained not in number:
                number[chained] = len(functions)
                functions.append(chained)
    chain = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.int32)
    return np.array([number[tuple(c)] for c in step.tolist()], np.int32), chain, np.array(functions, np.uint8), begins


def piece_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces begin in the code points of several texts, each closed by one character at ``ends``."""
    kind = character_classes()[codes]
    space = kind == INNER_SPACE
    after = np.append(codes[1:], 0)
    last = np.append(~space[1:], False)
    last[ends[ends > 0] - 1] = False  # white space at the end of a text stays together
    two = ((codes == ord("r")) | (codes == ord("v"))) & (after == ord("e")) | (codes == ord("l")) & (after == ord("l"))
    kind[np.isin(codes, [ord(c) for c in "stmd"])] = SHORT
    kind[two] = PAIR
    kind[codes == ord("'")] = APOSTROPHE
    kind[space & last] = LAST_BREAK
    kind[(codes == ord(" ")) & last] = LAST_SPACE
    kind[ends] = END

    function, chain, result, begins = automaton()
    width = math.isqrt(len(codes)) + 1
    padded = np.zeros(width * width, np.int32)
    padded[: len(codes)] = function[kind]
    blocks = padded.reshape(width, width).T.copy()  # one block a column
    for k in range(1, width):
        blocks[k] = chain[blocks[k - 1], blocks[k]]
    before = np.zeros(width, np.uint8)
    for k in range(1, width):
        before[k] = result[blocks[-1, k - 1], before[k - 1]]
    pieces = np.append(np.uint8(CLOSED), result[blocks, before].T.ravel()[: len(codes) - 1])
    return np.flatnonzero(begins[kind, pieces])


class ByteEncoder:
    """Encodes texts to the ids that the ``tiktoken`` library gives for the same rank file."""

    def __init__(self, path: str, memo_characters: int = 10_000_000):
        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
        tokens = {r: t for t, r in self.ranks.items()}
        self.sizes = np.array([len(tokens.get(r, b"")) for r in range(max(tokens) + 1)], np.int64)
        self.places = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(tokens[r] for r in sorted(tokens)), np.uint8)
        self.memo: dict[str, bytes] = {}
        self.held, self.memo_characters = 0, memo_characters

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: the neighbours of the lowest rank merge first, the leftmost of equal ones before others."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        n = len(piece)
        stop, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank_of = self.ranks.get
        queue = [(r, k, k + 2) for k in range(n - 1) if (r := rank_of(piece[k : k + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, k, end = heapq.heappop(queue)
            middle = stop[k]
            if middle in (0, n) or stop[middle] != end:  # one of the two has merged since
                continue
            stop[k], stop[middle] = end, 0
            if end < n:
                before[end] = k
                if (r := rank_of(piece[k : stop[end]])) is not None:
                    heapq.heappush(queue, (r, k, stop[end]))
            if k and (r := rank_of(piece[before[k] : end])) is not None:
                heapq.heappush(queue, (r, before[k], end))
        return [self.ranks[piece[k:e]] for k, e in enumerate(stop) if e]

    def encode(self, texts: list[str | None], together: int = 1 << 21) -> Iterator[np.ndarray]:
        """The ids of each text, in order; null counts as empty. About ``together`` characters are cut at once."""
        waiting: list[str] = []
        size = 0
        for k, t in enumerate(texts):
            waiting.append(t or "")
            size += len(waiting[-1])
            if size >= together or k == len(texts) - 1:
                yield from self._encode_together(waiting)
                waiting, size = [], 0

    def _encode_together(self, texts: list[str]) -> Iterator[np.ndarray]:
        joined = "\n".join(texts) + "\n"
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), ends)
        cut = starts.tolist()
        pieces = [joined[a:b] for a, b in zip(cut, [*cut[1:], len(joined)])]
        if self.held > self.memo_characters:
            self.memo, self.held = {}, 0
        for p in set(pieces).difference(self.memo):
            self.memo[p] = np.array(self.merge(p.encode()), np.uint32).tobytes()
            self.held += len(p)
        at = 0
        for end in np.searchsorted(starts, ends).tolist():
            yield np.frombuffer(b"".join(map(self.memo.__getitem__, pieces[at:end])), np.uint32)
            at = end + 1  # the piece in between closes the text

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token begins in the UTF-8 bytes of its text."""
        sizes = self.sizes[ids]
        return np.cumsum(sizes) - sizes

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of neighbouring tokens, each copied to its own place."""
        if not len(ids):
            return b""
        sizes, places = self.sizes[ids], np.arange(offsets[0], offsets[-1] + self.sizes[ids[-1]])
        return self.letters[np.repeat(self.places[ids] - offsets, sizes) + places].tobytes()


@lru_cache(maxsize=1)
def encoder(path: str) -> ByteEncoder:
    """The encoder of this worker process for a rank file."""
    return ByteEncoder(path)


Columns = Callable[[ByteEncoder, list[np.ndarray]], list[pa.Array]]


def _per_text(docs: DataFrame, key: str, text: str, ranks: str | None, columns: Columns, schema: str) -> DataFrame:
    path = rank_path(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(path)
        for batch in batches:
            found = columns(enc, list(enc.encode(batch.column(1).to_pylist())))
            names = [part.split()[0] for part in schema.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], names=["key", *names])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, {schema}").withColumnRenamed("key", key)


def encode_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", ranks: str | None = None) -> DataFrame:
    """Token ids of each row and the place of each token in the text's UTF-8 bytes.

    Returns key, ids array<int> and offsets array<bigint>, one row per input
    row, repeated rows and null keys included. Null and empty text gives no ids.
    """

    def columns(enc: ByteEncoder, ids: list[np.ndarray]) -> list[pa.Array]:
        return [pa.array(ids, pa.list_(pa.int32())), pa.array([enc.offsets(i) for i in ids], pa.list_(pa.int64()))]

    return _per_text(docs, key, text, ranks, columns, "ids array<int>, offsets array<bigint>")


def decode_documents(encoded: DataFrame, key: str = "doc_id", ranks: str | None = None) -> DataFrame:
    """The text of each row of :func:`encode_documents`, or of a slice of its ids and offsets.

    Returns key and text. Bytes of a character that a slice cuts through become
    the replacement character; null ids give empty text.
    """
    path = rank_path(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(path)
        for batch in batches:
            pairs = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            texts = [enc.decode(np.array(i or [], np.int64), np.array(o or [], np.int64)).decode(errors="replace") for i, o in pairs]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["key", "text"])

    rows = encoded.select(F.col(key).alias("key"), "ids", "offsets")
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, text string").withColumnRenamed("key", key)


def encoding_digests(docs: DataFrame, key: str = "doc_id", text: str = "text", ranks: str | None = None) -> DataFrame:
    """Number of tokens and SHA-256 of ids and decoded bytes per row.

    The digests are taken where the tokens are made, so ids never travel. Rows
    are treated as in :func:`encode_documents`.
    """

    def columns(enc: ByteEncoder, ids: list[np.ndarray]) -> list[pa.Array]:
        of_ids = [hashlib.sha256(i.tobytes()).hexdigest() for i in ids]
        of_text = [hashlib.sha256(enc.decode(i, enc.offsets(i))).hexdigest() for i in ids]
        return [pa.array(list(map(len, ids)), pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]

    return _per_text(docs, key, text, ranks, columns, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the byte-level ids and the decoded text of every document."""
    return encoding_digests(read_table(spark, data_dir, "documents"))

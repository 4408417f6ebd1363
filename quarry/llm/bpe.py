"""Byte-pair encoding by speculation and verification.

A vocabulary file of the ``tokenizers`` library gives the merges, the
normaliser and the rule that cuts text into words. Encoding a word by its merges
one at a time is slow, so the encoder first guesses: greedy longest match
proposes tokens. The guess is right exactly when every two neighbouring tokens
are compatible, that is, when merging their joined text gives the same two
tokens again. Pairs of a whole batch are checked at once, each distinct pair is
worked out once, and only words with a failing pair are merged step by step.

White space never lies inside a token, so text is cut at white space and every
distinct run of characters is encoded once per worker while it stays in a
bounded memo. The memo changes the speed only.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
# White space that str.split() cuts at but the tokenizer keeps: the four information separators.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# The vocabulary's rule for cutting text into words, for lower-case ASCII.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
NEVER = np.iinfo(np.int64).max


def vocabulary_path(path: str | None = None) -> str:
    """The given vocabulary file, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (b for b in range(256) if b not in set(plain))
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts to the ids that the ``tokenizers`` library gives for the same vocabulary file."""

    def __init__(self, path: str, speculate: bool = True, memo_size: int = 500_000):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        library = Tokenizer.from_file(path)
        self.normalize, self.cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        vocab = model["model"]["vocab"]
        self.tokens = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.whole = {t[: -len(WORD_END)]: i for t, i in vocab.items() if t.endswith(WORD_END)}
        self.inner = {t: i for t, i in vocab.items() if not t.endswith(WORD_END)}
        self.longest = max(map(len, vocab))
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.reach: dict[str, int] = {}
        for t in self.inner:
            self.reach[t[:2]] = max(self.reach.get(t[:2], 1), len(t))
        ranked = sorted((a << 32 | b, rank) for (a, b), (rank, _) in self.merges.items())
        self.pairs, self.pair_ranks = np.array(ranked, np.int64).T.copy()
        self.merged = np.array([m for _, m in sorted(self.merges.values())], np.int64)
        self.inner_of, self.whole_of = (
            np.array([of.get(chr(c), -1) for c in range(512)], np.int64) for of in (self.inner, self.whole)
        )
        self.to_characters = byte_characters()
        self.memo: dict[str, bytes] = {}
        self.memo_size, self.speculate = memo_size, speculate
        self.fits: dict[int, bool] = {}

    # -- single words ------------------------------------------------------

    def propose(self, word: str) -> list[int]:
        """Greedy longest match; the last token is one that ends a word."""
        ids, at, n = [], 0, len(word)
        while True:
            if n - at <= self.longest and (end := self.whole.get(word[at:])) is not None:
                ids.append(end)
                return ids
            for stop in range(min(n - 1, at + self.reach.get(word[at : at + 2], 1)), at, -1):
                if (token := self.inner.get(word[at:stop])) is not None:
                    ids.append(token)
                    at = stop
                    break

    def merge(self, text: str, ends: bool = True) -> list[int]:
        """Exact encoding: merge the neighbours of the lowest rank, leftmost first, until none merge."""
        ids = [self.inner[c] for c in text]
        if ends:
            ids[-1] = self.whole[text[-1]]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = [(m[0], k, m[1], a, b) for k, (a, b) in enumerate(zip(ids, ids[1:])) if (m := self.merges.get((a, b)))]
        heapq.heapify(queue)
        while queue:
            _, k, merged, a, b = heapq.heappop(queue)
            nxt = after[k]
            if ids[k] != a or nxt < 0 or ids[nxt] != b:
                continue
            ids[k], ids[nxt], after[k] = merged, -1, after[nxt]
            if after[k] >= 0:
                before[after[k]] = k
                if m := self.merges.get((merged, ids[after[k]])):
                    heapq.heappush(queue, (m[0], k, m[1], merged, ids[after[k]]))
            if before[k] >= 0 and (m := self.merges.get((ids[before[k]], merged))):
                heapq.heappush(queue, (m[0], before[k], m[1], ids[before[k]], merged))
        return [i for i in ids if i >= 0]

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging each pair of tokens; NEVER where they don't merge."""
        pairs = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], NEVER)

    def merge_all(self, words: list[str]) -> list[bytes]:
        """Exact encoding of many words, those of one length side by side, one merge in each at a time."""
        out = [b""] * len(words)
        by_length = defaultdict(list)
        for k, w in enumerate(words):
            by_length[len(w)].append(k)
        for n, where in by_length.items():
            if n > 40 or len(where) < 8:
                for k in where:
                    out[k] = np.array(self.merge(words[k]), np.uint32).tobytes()
                continue
            codes = np.frombuffer("".join([words[k] for k in where]).encode("utf-32-le"), np.uint32).reshape(-1, n)
            ids = self.inner_of[codes]
            ids[:, -1] = self.whole_of[codes[:, -1]]
            ranks, rows = self.ranks_of(ids[:, :-1], ids[:, 1:]), np.array(where)
            while len(rows):
                width = ids.shape[1]
                best = ranks.argmin(1) if width > 1 else np.zeros(len(rows), np.int64)
                lowest = ranks[np.arange(len(rows)), best] if width > 1 else np.full(len(rows), NEVER)
                done = lowest == NEVER
                if done.any():
                    found = ids[done].astype(np.uint32).tobytes()
                    for at, k in enumerate(rows[done].tolist()):
                        out[k] = found[at * 4 * width : (at + 1) * 4 * width]
                    ids, ranks, rows, best, lowest = ids[~done], ranks[~done], rows[~done], best[~done], lowest[~done]
                    if not len(rows):
                        break
                every = np.arange(len(rows))
                ids[every, best] = self.merged[lowest]
                keep = np.ones(ids.shape, bool)
                keep[every, best + 1] = False
                ids = ids[keep].reshape(len(rows), width - 1)
                keep = np.ones(ranks.shape, bool)
                keep[every, best] = False
                ranks = ranks[keep].reshape(len(rows), width - 2)
                for at in (best - 1, best):
                    in_row = np.flatnonzero((at >= 0) & (at < width - 2))
                    place = at[in_row]
                    ranks[in_row, place] = self.ranks_of(ids[in_row, place], ids[in_row, place + 1])
        return out

    def compatible(self, pair: int) -> bool:
        """Whether two neighbours (or, with no left one, a single token) come out of their own text again."""
        left, right = (pair >> 32) - 1, pair & 0xFFFFFFFF
        text = (self.tokens[left] if left >= 0 else "") + self.tokens[right]
        ends = text.endswith(WORD_END)
        return self.merge(text.removesuffix(WORD_END), ends) == ([left] if left >= 0 else []) + [right]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as 32-bit numbers: guess all, check all neighbours at once, merge only the words that fail."""
        if not words or not self.speculate:
            return self.merge_all(words)
        guesses = [self.propose(w) for w in words]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        right = np.fromiter(chain.from_iterable(guesses), np.int64, int(sizes.sum()))
        left = np.concatenate([[-1], right[:-1]])
        starts = np.cumsum(sizes) - sizes
        left[starts] = -1
        pairs, where = np.unique(((left + 1) << 32) | right, return_inverse=True)
        if len(self.fits) > 4 * self.memo_size:
            self.fits.clear()
        for p in pairs.tolist():
            if p not in self.fits:
                self.fits[p] = self.compatible(p)
        good = np.fromiter(map(self.fits.__getitem__, pairs.tolist()), bool, len(pairs))[where]
        failing = np.flatnonzero(~np.logical_and.reduceat(good, starts)).tolist()
        found, ends = right.astype(np.uint32).tobytes(), (starts + sizes).tolist()
        out = [found[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends)]
        for k, ids in zip(failing, self.merge_all([words[k] for k in failing])):
            out[k] = ids
        return out

    # -- texts ---------------------------------------------------------------

    def _words(self, run: str) -> list[str]:
        """A normalised run without white space, cut into words of byte characters."""
        if run.isascii() and run.isprintable():
            return [run] if run.isalpha() else ASCII_WORDS.findall(run)
        if run.isalpha():
            return ["".join(map(self.to_characters.__getitem__, run.encode()))]
        return [w for w, _ in self.cut(run)]

    def learn(self, runs: Iterable[str]) -> None:
        """Encode distinct runs of characters without white space into the memo."""
        plain = []
        for run in runs:
            if "<|" in run and self.special_pattern.search(run):
                parts = [p for p in self.special_pattern.split(run) if p]
                self.learn({p for p in parts if p not in self.special})
                self.memo[run] = b"".join(
                    np.uint32(self.special[p]).tobytes() if p in self.special else self.memo[p] for p in parts
                )
            else:
                plain.append(run)
        normal = self.normalize(" ".join(plain)).split(" ") if plain else []
        if len(normal) != len(plain):
            normal = [self.normalize(r) for r in plain]
        cut = [self._words(n) for n in normal]
        words = list(set(chain.from_iterable(cut)))
        known = dict(zip(words, self.encode_words(words)))
        for run, ws in zip(plain, cut):
            self.memo[run] = known[ws[0]] if len(ws) == 1 else b"".join(map(known.__getitem__, ws))

    def encode(self, texts: list[str | None], together: int = 1 << 22) -> Iterator[np.ndarray]:
        """The ids of each text, in order; null counts as empty. About ``together`` characters are looked up at once."""
        waiting: list[list[str]] = []
        size = 0
        for k, t in enumerate(texts):
            t = t or ""
            waiting.append([r for r in WHITE_SPACE.split(t) if r] if any(c in t for c in SEPARATORS) else t.split())
            size += len(t)
            if size >= together or k == len(texts) - 1:
                distinct = set().union(*waiting)
                new = distinct.difference(self.memo)
                if len(self.memo) + len(new) > self.memo_size:
                    self.memo, old = {}, self.memo
                    self.memo.update((r, old[r]) for r in distinct if r in old)
                    del old
                self.learn(new)
                for r in waiting:
                    yield np.frombuffer(b"".join(map(self.memo.__getitem__, r)), np.uint32)
                waiting, size = [], 0

    def decode(self, ids: np.ndarray) -> str:
        """The library's own decoding of ids for a vocabulary without a decoder: tokens joined by one space."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def encoder(path: str, speculate: bool = True) -> WordEncoder:
    """The encoder of this worker process for a vocabulary file."""
    return WordEncoder(path, speculate)


def encode_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Token ids and decoded text of each row.

    Returns key, ids array<int> and decoded string, one row per input row,
    repeated rows and null keys included. Null and blank text gives no ids and
    an empty string.
    """
    path = vocabulary_path(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(path)
        for batch in batches:
            ids = list(enc.encode(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array([enc.decode(i) for i in ids], pa.string())],
                names=["key", "ids", "decoded"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)


def encoding_digests(
    docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None
) -> DataFrame:
    """Number of tokens and SHA-256 of ids and decoded text per row.

    The digests are taken where the tokens are made, so ids never travel. Rows
    are treated as in :func:`encode_documents`.
    """
    path = vocabulary_path(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(path)
        numbers = {i: str(i) for i in enc.tokens}
        for batch in batches:
            sizes, of_ids, of_text = [], [], []
            for ids in enc.encode(batch.column(1).to_pylist()):
                sizes.append(len(ids))
                of_ids.append(hashlib.sha256(" ".join(map(numbers.__getitem__, ids.tolist())).encode()).hexdigest())
                of_text.append(hashlib.sha256(enc.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                names=["key", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def document_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    return encoding_digests(read_table(spark, data_dir, "documents"))

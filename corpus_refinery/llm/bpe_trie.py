"""Byte-level BPE encoding over a trie of distinct words, and decoding.

The encoding of a string's prefix is the same whatever follows, up to its last token. So the last
token of every prefix is enough to encode a word, and words with a common beginning share it. Each
worker sorts the words it has not met before, which visits them in the depth-first order of their
trie, and works out last tokens only for bytes below the branch. A candidate fits behind a token
when merging both from single bytes gives just these two.

Texts are cut into words as byte-level tokenizers do: runs of letters, numbers or other signs with
at most one space before them, English contractions and white space.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_refinery.llm.batches import SpanNumbers, bound_batches, text_slices

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Kinds of characters; STOP stands between texts and around special tokens.
LETTER, NUMBER, SPACE, SIGN, STOP, UNKNOWN = range(6)
END, SPECIAL = 0x110000, 0x110001
# Bounds of what a worker process keeps, about 50 MB each.
MAX_WORDS = 250_000
MAX_PAIRS = 500_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in such vocabularies, with its byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TrieEncoder:
    """Token ids of words, worked out along the trie of all words given at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]) -> None:
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        self.ids = {raw(token): number for token, number in vocabulary.items()}
        self.ranks = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(merges)}
        sizes: dict[bytes, set[int]] = {}
        for token in self.ids:
            sizes.setdefault(token[-2:], set()).add(len(token))
        # Lengths of the tokens that end in given two bytes (or are one byte), longest first.
        self.sizes = {end: sorted(found | {1}, reverse=True) for end, found in sizes.items()}
        self.tokens = {number: token for token, number in self.ids.items()}
        self.start = len(self.tokens)  # stands for the start of a word
        self.tokens[self.start] = b""
        self.pairs: dict[int, bool] = {}

    def merged(self, data: bytes) -> list[bytes]:
        """Merge a short string from single bytes: always the leftmost pair of the lowest rank."""
        parts = [data[k : k + 1] for k in range(len(data))]
        while len(parts) > 1:
            rank, k = min((self.ranks.get(pair, 1 << 60), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def fits(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before``; kept for the next time."""
        if len(self.pairs) >= MAX_PAIRS:
            self.pairs.clear()
        parts = [x for x in (self.tokens[before], self.tokens[token]) if x]
        known = self.pairs[before << 32 | token] = self.merged(b"".join(parts)) == parts
        return known

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each of the words, in their order."""
        out: list[list[int]] = [[]] * len(words)
        # Last token, and its size, of the prefix of each length of the word in hand.
        last, sizes = [self.start], [0]
        find, known, endings, single = self.ids.get, self.pairs.get, self.sizes.get, (1,)
        previous = b""
        for place in sorted(range(len(words)), key=words.__getitem__):
            word = words[place]
            shared, common = 0, min(len(word), len(previous))
            while shared < common and word[shared] == previous[shared]:
                shared += 1
            del last[shared + 1 :], sizes[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for size in endings(word[end - 2 : end] if end > 1 else word[:1], single):
                    if size <= end and (token := find(word[end - size : end])) is not None:
                        before = last[end - size]
                        fits = known(before << 32 | token)
                        if fits or fits is None and self.fits(before, token):
                            last.append(token)
                            sizes.append(size)
                            break
                else:
                    raise ValueError(f"the vocabulary cannot encode {word[:end]!r}")
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end -= sizes[end]
            out[place] = tokens[::-1]
            previous = word
        return out


class TextEncoder:
    """Cuts texts into words and keeps the ids of those it has met."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        added = parsed["added_tokens"]
        if len(added) > 1 or any(x["lstrip"] or x["rstrip"] or x["single_word"] for x in added) or parsed["normalizer"] or parsed["pre_tokenizer"]["type"] != "ByteLevel" or parsed["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("not a plain byte-level tokenizer with at most one special token")
        self.special = (added[0]["content"], added[0]["id"]) if added else (None, -1)
        self.trie = TrieEncoder(parsed["model"]["vocab"], parsed["model"]["merges"])
        self.kinds = np.full(SPECIAL + 1, UNKNOWN, np.uint8)
        self.kinds[END:] = STOP
        self.clear()

    def clear(self) -> None:
        self.numbers, self.sizes, self.ids = SpanNumbers(), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _kinds_of(self, points: np.ndarray) -> np.ndarray:
        """The kind of every character, asked of the tokenizer when met first."""
        kinds = self.kinds[points]
        if (kinds == UNKNOWN).any():
            together = lambda text: len(self.tokenizer.pre_tokenizer.pre_tokenize_str(text)) == 1
            for point in np.unique(points[kinds == UNKNOWN]).tolist():
                character = chr(point)
                self.kinds[point] = next((kind for kind, sample in ((LETTER, "a"), (NUMBER, "1"), (SIGN, "!")) if together(sample + character)), SPACE)
            kinds = self.kinds[points]
        return kinds

    def _points(self, texts: list[bytes]) -> np.ndarray:
        """All characters of the texts with END behind each text and SPECIAL for a special token."""
        end, special = np.array([END], np.uint32), np.array([SPECIAL], np.uint32)
        marker = self.special[0] and self.special[0].encode()
        out = []
        for text in texts:
            parts = text.split(marker) if marker and marker in text else [text]
            for k, part in enumerate(parts):
                out += [special] * (k > 0) + [np.frombuffer(part.decode().encode("utf-32-le"), np.uint32)]
            out.append(end)
        return np.concatenate(out)

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All characters of the texts, and where each word starts. Stops are words of their own."""
        points = self._points(texts)
        kinds = self._kinds_of(points)
        first = np.ones(points.size, bool)
        first[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == STOP)
        # Before a word, the last white space stands alone, or joins it if it is a plain space.
        meets = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] < STOP) & (kinds[1:] != SPACE))
        first[meets] = True
        first[meets[points[meets] == 32] + 1] = False
        # A contraction needs an apostrophe that starts a word, so it has no space before it.
        quotes = np.flatnonzero((points == 39) & first)
        for text in CONTRACTIONS:
            size = len(text)
            at = quotes[quotes + size < points.size]
            for k in range(1, size):
                at = at[points[at + k] == ord(text[k])]
            first[at + 1] = False
            first[at + size] |= kinds[at + size] == LETTER
        return points, np.flatnonzero(first)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        if self.sizes.size > MAX_WORDS:
            self.clear()
        points, starts = self.words(texts)
        numbers, fresh = self.numbers.encode(points.view(np.uint8), starts * 4)
        if len(fresh):
            spans = [np.frombuffer(x, np.uint32) for x in fresh.to_pylist()]
            ids = self.trie.encode([b"" if x[0] >= END else x.tobytes().decode("utf-32-le").encode() for x in spans])
            ids = [[self.special[1]] if x[0] == SPECIAL else y for x, y in zip(spans, ids, strict=True)]
            self.sizes = np.concatenate([self.sizes, [len(x) for x in ids]]).astype(np.int64)
            self.ids = np.concatenate([self.ids, np.array([y for x in ids for y in x], np.uint32)])
        ends = np.cumsum(self.sizes)
        sizes = self.sizes[numbers]
        after = np.cumsum(sizes)
        found = self.ids[np.repeat(ends[numbers] - after, sizes) + np.arange(sizes.sum())]
        return np.split(found, after[points[starts] == END])[:-1]


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """One for each worker process, which so keeps its words from task to task."""
    return TextEncoder(definition)


@lru_cache(maxsize=1)
def token_bytes(definition: str) -> list[bytes]:
    """The bytes of every id; ids that the vocabulary lacks have none."""
    parsed, letters = json.loads(definition), byte_letters()
    out = {number: bytes(letters[c] for c in token) for token, number in parsed["model"]["vocab"].items()}
    out |= {x["id"]: x["content"].encode() for x in parsed["added_tokens"]}
    return [out.get(k, b"") for k in range(max(out) + 1)]


def decode_ids(ids: np.ndarray, tokens: list[bytes]) -> str:
    """The text of the ids; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(tokens.__getitem__, ids.tolist())).decode(errors="replace")


def encode(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` with the text replaced by ``ids`` (little-endian uint32) and ``n_tokens``.

    ``definition`` is the JSON of a byte-level tokenizer. The text of a special token becomes that
    token. A NULL or empty text has no ids. All rows stay, repeated ones and NULL ids too, with their
    other columns; columns named ids or n_tokens are replaced.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    others = [c for c in docs.columns if c not in (text, "ids", "n_tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        for rows, texts in text_slices(batches, text, 2 << 20):
            found = encoder.encode(texts)
            columns = [rows[c] for c in others] + [pa.array([x.astype("<u4").tobytes() for x in found], pa.binary()), pa.array([x.size for x in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*others, "ids", "n_tokens"])

    read = docs.select(*others, text)
    schema = read.drop(text).withColumns({"ids": F.lit(b""), "n_tokens": F.lit(0).cast("long")}).schema
    return read.mapInArrow(run, schema)


def decode(encoded: DataFrame, definition: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the exact text for ids that ``encode`` made.

    NULL ids give a NULL text; a column named decoded is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(definition)
    read = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(shared.value)
        for batch in batches:
            texts = [x if x is None else decode_ids(np.frombuffer(x, "<u4"), tokens) for x in batch[ids].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return read.mapInArrow(run, read.withColumn("decoded", F.lit("")).schema)

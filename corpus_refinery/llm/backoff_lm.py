"""Language-model scores from a backoff automaton whose counts cover the whole training corpus.

The model is an automaton over words. Its states are the words that end a history, and the start
state. A state has an arc for each word that followed it in training, weighted with the log
probability of that word there, and a failure arc to the state without history, weighted with the
log of the probability left for other words. One pass over a text from left to right carries the
state and adds up the weights.

With c for training counts, N for all training tokens and V for distinct ones,

    p(w)     = (1 - s) * c(w) / N + s / (V + 1)              s: share of tokens seen once
    p(w | h) = (1 - b(c(h))) * c(h w) / c(h) + b(c(h)) * p(w)

b(n) is the chance that a word drawn from the corpus differs from n earlier draws, which follows
from how many words have which count. All probabilities after a history sum to one, with one
class for unknown words.

The automaton of a large corpus fits in no single process. Texts are therefore stored in numbered
chunks; each chunk asks for the counts of the words and word pairs that its texts can visit, the
pairs are counted over the whole corpus in shards, and every chunk gets back exactly its part.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_refinery.llm.batches import Numbering, staged, text_slices

CHUNK_BYTES = 8 << 20
SHARD_KEYS = 2_000_000
END = b"\n"  # no word holds white space

CHUNK_SCHEMA = "chunk string, ids binary, held binary, lengths binary, words binary, tokens binary, n_words long, n_pairs long"


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """64-bit keys of word pairs from the words' own keys (a multiply-xor mix, wrapping)."""
    x = first * np.uint64(0x9E3779B97F4A7C15) ^ (second + np.uint64(0xD6E8FEB86659FD93))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _pairs(tokens: np.ndarray, lengths: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's state (the word before it; ``n_words`` at a text's start) and its arc number."""
    before = np.concatenate([[n_words], tokens[:-1]]).astype(np.int64)
    before[np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)] = n_words
    return before, before * (n_words + 1) + tokens


def _word_keys(words: np.ndarray) -> np.ndarray:
    """Word keys with the key of the start state behind them."""
    return np.concatenate([words, np.zeros(1, np.uint64)])


def _by_shard(keys: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, positions of its keys in ascending order) for every shard that has keys."""
    shard = (keys % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    numbers, starts = np.unique(shard[order], return_index=True)
    yield from zip(numbers.tolist(), np.split(order, starts[1:]), strict=True)


def read_chunks(docs: DataFrame, doc_id: str, text: str, held_out: Column) -> DataFrame:
    """Lower-case and number the words of all texts; one row for each chunk of whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text", CHUNK_BYTES):
            numbers = Numbering()
            encoded = [numbers.encode([*x.lower().split(), END]) for x in texts]
            tokens, lengths = np.concatenate(encoded), np.array([x.size for x in encoded], np.int64)
            words = np.array([xxhash.xxh64_intdigest(x) for x in numbers], np.uint64)
            n_pairs = np.unique(_pairs(tokens, lengths, words.size)[1]).size
            columns = [uuid.uuid4().hex, rows.column(0).to_numpy().tobytes(), rows.column(1).to_numpy(zero_copy_only=False).tobytes(), lengths.tobytes(), words.tobytes(), tokens.tobytes(), words.size, n_pairs]
            yield pa.RecordBatch.from_pydict(dict(zip(names, [[x] for x in columns], strict=True)))

    names = [x.split()[0] for x in CHUNK_SCHEMA.split(", ")]
    ready = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held"), F.col(text).alias("text"))
    return ready.mapInArrow(run, CHUNK_SCHEMA)


class Chunk:
    """A stored chunk: numbered tokens of whole texts, and the arcs that they can visit."""

    def __init__(self, row: dict) -> None:
        self.ids, self.held = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["held"], bool)
        self.lengths, self.words = np.frombuffer(row["lengths"], np.int64), np.frombuffer(row["words"], np.uint64)
        self.tokens = np.frombuffer(row["tokens"], np.int32)
        self.before, arcs = _pairs(self.tokens, self.lengths, self.words.size)
        self.arcs, self.arc_of = np.unique(arcs, return_inverse=True)

    def requests(self) -> list[tuple[str, np.ndarray, np.ndarray]]:
        """(kind, keys, training counts in this chunk) of its words and word pairs."""
        trains = np.repeat(~self.held, self.lengths)
        keys, n = _word_keys(self.words), self.words.size + 1
        return [
            ("word", self.words, np.bincount(self.tokens[trains], minlength=self.words.size)),
            ("pair", _pair_keys(keys[self.arcs // n], keys[self.arcs % n]), np.bincount(self.arc_of[trains], minlength=self.arcs.size)),
        ]


def corpus_counts(chunks: DataFrame, shards: dict[str, int]) -> DataFrame:
    """Count every chunk's words and pairs over the whole corpus.

    Rows (chunk, kind, shard, counts) answer a chunk in the order of its request; rows without a
    chunk hold, for each shard of words, how many words have which training count.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for kind, keys, counts in Chunk(row).requests():
                    for s, mine in _by_shard(keys, shards[kind]):
                        data = [row["chunk"], kind, s, keys[mine].tobytes(), zlib.compress(counts[mine].astype(np.int64).tobytes(), 1)]
                        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in data], ["chunk", "kind", "shard", "keys", "counts"])

    def total(key: tuple, table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
        counts = np.concatenate([np.frombuffer(zlib.decompress(x), np.int64) for x in table["counts"].to_pylist()])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.zeros(place.max(initial=-1) + 1, np.int64)
        np.add.at(totals, place, counts)
        answers = [zlib.compress(x.tobytes(), 1) for x in np.split(totals[place], np.cumsum([x.size for x in keys])[:-1])]
        chunks, kind, shard = table["chunk"].to_pylist(), key[0].as_py(), key[1].as_py()
        if kind == "word":
            chunks, answers = [*chunks, None], [*answers, np.stack(np.unique(totals, return_counts=True)).tobytes()]
        return pa.table({"chunk": pa.array(chunks, pa.string()), "kind": [kind] * len(chunks), "shard": pa.array([shard] * len(chunks), pa.int32()), "counts": answers})

    asked = chunks.mapInArrow(ask, "chunk string, kind string, shard long, keys binary, counts binary")
    return asked.groupBy("kind", "shard").applyInArrow(total, "chunk string, kind string, shard int, counts binary")


class Smoothing:
    """Corpus-wide figures of the model, from how many words have which training count."""

    def __init__(self, spectrum: dict[int, int]) -> None:
        counts = np.array([x for x in spectrum if x > 0], np.float64)
        words = np.array([spectrum[int(x)] for x in counts], np.float64)
        self.tokens, self.types = int((counts * words).sum()), int(words.sum())
        self.once = spectrum.get(1, 0) / self.tokens if self.tokens else 1.0
        self.shares, self.weights = counts / max(1, self.tokens), words

    def base(self, c: np.ndarray) -> np.ndarray:
        """log10 of the additive estimate (c + 0.1) / (N + 0.1 * (V + 1))."""
        return np.log10((c + 0.1) / (self.tokens + 0.1 * (self.types + 1)))

    def word(self, c: np.ndarray) -> np.ndarray:
        return (1 - self.once) * c / max(1, self.tokens) + self.once / (self.types + 1)

    def novelty(self, n: np.ndarray) -> np.ndarray:
        """Chance that a drawn word differs from ``n`` earlier draws; 1 for none."""
        values, place = np.unique(n, return_inverse=True)
        with np.errstate(divide="ignore"):
            left = np.log1p(-np.minimum(self.shares, 1))
        chances = [float((self.weights * self.shares * np.exp(x * left)).sum()) if x and self.tokens else 1.0 for x in values.tolist()]
        return np.clip(chances, 1e-6, 1.0)[place]


def traverse(tokens: list[int], arcs: dict[int, float], failure: list[float], words: list[float]) -> float:
    """Log probability of a text: one pass that carries the state, the word read last."""
    states, total = len(words) + 1, 0.0
    state = len(words)
    for word in tokens:
        weight = arcs.get(state * states + word)
        total += failure[state] + words[word] if weight is None else weight
        state = word
    return total


def score_chunk(chunk: Chunk, word_counts: np.ndarray, pair_counts: np.ndarray, model: Smoothing) -> dict[str, np.ndarray]:
    """Build the part of the automaton that a chunk can visit, and run its texts through it."""
    n = word_counts.size
    ends = np.cumsum(chunk.lengths)
    sums = lambda x: np.add.reduceat(x, np.concatenate([[0], ends[:-1]]))
    # A text starts where another one ended, so the start state has the end token's count.
    last = word_counts[chunk.tokens[ends[0] - 1]]
    histories = np.append(word_counts, last)
    left = model.novelty(histories)
    plain = model.word(word_counts)
    seen = np.flatnonzero(pair_counts)
    state, word = chunk.arcs[seen] // (n + 1), chunk.arcs[seen] % (n + 1)
    weights = np.log10((1 - left[state]) * pair_counts[seen] / histories[state] + left[state] * plain[word])
    arcs = dict(zip(chunk.arcs[seen].tolist(), weights.tolist(), strict=True))
    failure, words, tokens = np.log10(left).tolist(), np.log10(plain).tolist(), chunk.tokens
    scores = [traverse(tokens[b - k : b].tolist(), arcs, failure, words) for b, k in zip(ends.tolist(), chunk.lengths.tolist(), strict=True)]
    known = word_counts > 0
    return {
        "doc_id": chunk.ids,
        "held_out": chunk.held,
        "n_tokens": chunk.lengths,
        "n_known": sums(known[tokens].astype(np.int64)),
        "train_tokens": np.full(ends.size, model.tokens),
        "base_score": sums(model.base(word_counts)[tokens]),
        "score": np.array(scores, np.float64),
    }


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model trained on the texts where ``held_out`` is not true.

    Words are runs between ASCII white space, with A-Z lower-cased, and every text ends with one
    end token. Returns doc_id, held_out, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (additive unigram estimate) and score, both log10 probabilities.
    NULL and empty texts are scored as the end token alone; repeated rows are scored, and count in
    training, as often as they occur; rows without an id are left out. Without training texts every word is unknown.
    """
    chunks = staged(read_chunks(docs, doc_id, text, held_out), "lm-chunks")
    sizes = chunks.agg(F.sum("n_words").alias("word"), F.sum("n_pairs").alias("pair")).first()
    shards = {kind: max(1, -(-(sizes[kind] or 0) // SHARD_KEYS)) for kind in ("word", "pair")}
    counts = staged(corpus_counts(chunks, shards), "lm-counts")
    spectrum: dict[int, int] = {}
    for row in counts.where("chunk IS NULL").select("counts").toLocalIterator():
        for c, words in np.frombuffer(row["counts"], np.int64).reshape(2, -1).T.tolist():
            spectrum[c] = spectrum.get(c, 0) + words
    model = chunks.sparkSession.sparkContext.broadcast(Smoothing(spectrum))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk = Chunk(left.to_pylist()[0])
        answers = {(x["kind"], x["shard"]): np.frombuffer(zlib.decompress(x["counts"]), np.int64) for x in right.to_pylist()}
        totals = []
        for kind, keys, _ in chunk.requests():
            totals.append(np.zeros(keys.size, np.int64))
            for s, mine in _by_shard(keys, shards[kind]):
                totals[-1][mine] = answers[kind, s]
        return pa.table(score_chunk(chunk, *totals, model.value))

    answers = counts.where("chunk IS NOT NULL")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, schema)

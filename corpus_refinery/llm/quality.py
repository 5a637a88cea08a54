"""Document quality scores from random-indexing word vectors and a small neural network.

Every word has a fixed sparse index vector of a few +1 and -1 entries, given by a hash. A word's
meaning vector is the sum of the index vectors of its neighbours over all documents. Words share a
fixed number of slots, so the vectors have a bounded size whatever the corpus. A document is the
mean and the spread of its words' vectors; a two-layer network, trained on labelled documents with
numpy, turns that into a probability, and a temperature fitted on labels set aside calibrates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_refinery.llm.batches import Numbering, text_slices

SLOTS = 1 << 15
WIDTH = 32
REACH = 2
SLICE_BYTES = 2 << 20
MAX_LABELLED = 20_000
# A token is a run of letters and digits, non-ASCII ones included, or a run of other signs.
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")


def token_slots(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all tokens, text after text, and the number of tokens of each text."""
    numbers = Numbering()
    encoded = [numbers.encode(TOKEN.findall(x)) for x in texts]
    slots = np.array([xxhash.xxh32_intdigest(x) % SLOTS for x in numbers], np.int64)
    tokens = np.concatenate(encoded) if encoded else np.zeros(0, np.int32)
    return slots[tokens] if slots.size else tokens.astype(np.int64), np.array([x.size for x in encoded], np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Each slot's place of +1 and place of -1; fixed, so that every task makes the same."""
    places = np.random.default_rng(7).integers(0, WIDTH, (2, SLOTS))
    return places[0], places[1]


def neighbour_sums(slots: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum for each slot the index vectors of tokens up to ``REACH`` places away in the same text."""
    plus, minus = index_vectors()
    owner = np.repeat(np.arange(lengths.size), lengths)
    total = np.zeros(SLOTS * WIDTH)
    for step in range(1, REACH + 1):
        same = owner[step:] == owner[:-step]
        a, b = slots[:-step][same], slots[step:][same]
        for word, other in ((a, b), (b, a)):
            total += np.bincount(word * WIDTH + plus[other], minlength=total.size)
            total -= np.bincount(word * WIDTH + minus[other], minlength=total.size)
    return total.reshape(SLOTS, WIDTH)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit-length vectors of all slots, learned from the words of every document."""
    rows_each = 1024

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SLOTS, WIDTH))
        for _, texts in text_slices(batches, "text", SLICE_BYTES):
            total += neighbour_sums(*token_slots(texts))
        parts = [x.astype("<i8").tobytes() for x in np.split(total, SLOTS // rows_each)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "sums"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(rows_each * WIDTH, np.int64)
        for batch in batches:
            for x in batch["sums"]:
                total += np.frombuffer(x.as_buffer(), "<i8")
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["part", "sums"])

    sums = docs.select(F.col(text).alias("text")).mapInArrow(run, "part int, sums binary").groupBy("part").applyInArrow(add, "part int, sums binary")
    total = np.zeros((SLOTS, WIDTH), np.float32)
    for row in sums.toLocalIterator():
        total[row["part"] * rows_each :][:rows_each] = np.frombuffer(row["sums"], "<i8").reshape(-1, WIDTH)
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def pool(slots: np.ndarray, lengths: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text; zeros for a text without words."""
    pooled = np.zeros((lengths.size, 2 * WIDTH))
    full = np.flatnonzero(lengths)
    if full.size:
        starts = (np.cumsum(lengths) - lengths)[full]
        found, n = vectors[slots], lengths[full, None]
        mean = np.add.reduceat(found, starts, axis=0, dtype=np.float64) / n
        square = np.add.reduceat(found * found, starts, axis=0, dtype=np.float64) / n
        pooled[full] = np.concatenate([mean, np.sqrt(np.maximum(square - mean * mean, 0))], axis=1)
    return pooled


class Network:
    """Two layers over standardized inputs, with a temperature on the last one."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 600, rate: float = 0.01) -> None:
        """Fit with Adam on four fifths of the rows, and the temperature on the rest."""
        rng = np.random.default_rng(11)
        order = rng.permutation(len(y))
        fit, rest = order[len(y) // 5 :], order[: len(y) // 5]
        self.mean, self.scale, self.temperature = x.mean(axis=0), x.std(axis=0) + 1e-6, 1.0
        self.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.layers]
        inputs, target = (x[fit] - self.mean) / self.scale, y[fit]
        for step in range(1, steps + 1):
            inner = np.tanh(inputs @ self.layers[0] + self.layers[1])
            error = (_sigmoid(inner @ self.layers[2] + self.layers[3]) - target) / len(target)
            back = error[:, None] * self.layers[2] * (1 - inner**2)
            slopes = [inputs.T @ back + 1e-4 * self.layers[0], back.sum(axis=0), inner.T @ error + 1e-4 * self.layers[2], error.sum(keepdims=True)]
            for w, g, (m, v) in zip(self.layers, slopes, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if rest.size:
            logits = self.logits(x[rest])
            losses = {t: np.logaddexp(0, np.where(y[rest] > 0, -logits, logits) / t).mean() for t in np.geomspace(0.25, 8, 41)}
            self.temperature = min(losses, key=losses.get)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.layers[0] + self.layers[1]) @ self.layers[2] + self.layers[3]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label_id: str = "doc_id", label: str = "quality", max_labelled: int = MAX_LABELLED) -> DataFrame:
    """(doc_id, score, predicted) for every row: the calibrated chance of label 1, and 1 from 0.5 on.

    Word vectors come from all texts. The network is fitted on the documents of at most
    ``max_labelled`` rows of ``labels``, chosen by a hash of their id; labels that are not 0 or 1
    are left out. NULL and empty texts pool to zeros and get that input's score. Without any usable
    label every score is 0.5. Repeated rows are scored each; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    vectors = spark.sparkContext.broadcast(word_vectors(rows))

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text", SLICE_BYTES):
            x = pool(*token_slots(texts), vectors.value).astype("<f8")
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array([r.tobytes() for r in x], pa.binary())], ["label", "pooled"])

    usable = labels.where(F.col(label).isin(0, 1)).select(F.col(label_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
    # At most max_labelled short rows, so every task can hold them.
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    known = rows.join(F.broadcast(chosen), "doc_id").select("label", "text").mapInArrow(pooled, "label int, pooled binary").collect()
    known.sort()
    model = None
    if known:
        x = np.stack([np.frombuffer(r["pooled"], "<f8") for r in known])
        model = Network(x, np.array([r["label"] for r in known], np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text", SLICE_BYTES):
            x = pool(*token_slots(texts), vectors.value)
            p = model.probability(x) if model else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(p), pa.array((p >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return rows.mapInArrow(score, f"doc_id {dict(rows.dtypes)['doc_id']}, score double, predicted int")

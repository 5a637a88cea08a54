"""Sampled segmentations of text into the pieces of a SentencePiece model, and lossless decoding.

A text's lattice has an arc for every piece that matches at a position. A segmentation is drawn in
proportion to the product of its pieces' weights: a forward pass sums the weights of all paths to
each position, and a backward pass draws pieces from the end by those sums. No piece of the
supported models joins Latin letters with other signs or goes on after white space, so the lattice falls
apart into short segments, whose sums are worked out once for each distinct one and then kept. Long
segments, as in writing without spaces, are cut again at each character that no piece crosses.

The random numbers come from a hash of the row's key, the seed, the segment's place in the text
and the step, so a row gets the same pieces wherever and whenever it is encoded.
"""

from __future__ import annotations

import json
from base64 import b64encode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from corpus_refinery.llm.batches import SpanNumbers, bound_batches, text_slices

# Kinds of bytes: spaces, Latin letters (up to U+027F), new lines and all other signs.
BLANK, LETTER, LINE, SIGN = range(4)
KINDS = np.full(256, SIGN, np.uint8)
KINDS[ord(" ")], KINDS[ord("\n")] = BLANK, LINE
KINDS[[x for x in range(128) if chr(x).isalpha()]] = KINDS[0xC3:0xCA] = LETTER
SPACE = "▁"
SLICE_BYTES = 2 << 20
LATTICE_BYTES = 1 << 17
MAX_ARCS = 12_000_000
LONG_SEGMENT = 64


def segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts end to end, where each segment starts, and the number of segments of each text.

    A segment is a run of Latin letters or of other signs, with the spaces before it, or a new line.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    kinds = KINDS[data]
    kinds[np.flatnonzero((data >= 0xC3) & (kinds == LETTER)) + 1] = LETTER
    first = kinds == LINE
    first[1:] |= (kinds[:-1] == LINE) | ((kinds[1:] != kinds[:-1]) & (kinds[:-1] != BLANK))
    sizes = np.array([len(x) for x in texts], np.int64)
    ends = np.cumsum(sizes)
    first[(ends - sizes)[sizes > 0]] = True
    return data, np.flatnonzero(first), np.diff(np.append(0, np.cumsum(first))[ends], prepend=0)


class PieceModel:
    """The pieces of a model file with identity normalization and byte fallback.

    BPE models rank their pieces but give no probabilities. By Zipf's law the weight of the n-th
    piece is taken as 1 / n, to the power of ``sharpness``. Characters that are no piece are
    written as their bytes, at a low weight.
    """

    def __init__(self, model_file: str | None, sharpness: float = 1.0, definition: bytes | None = None) -> None:
        model = SentencePieceProcessor(model_file=model_file, model_proto=definition)
        size = model.get_piece_size()
        self.text: list[bytes] = [b""] * size
        self.weights, self.byte_ids, self.ids = np.zeros(size), np.zeros(256, np.int32), {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:-1], 16)
                self.byte_ids[value], self.text[i], self.weights[i] = i, bytes([value]), 1e-6
            elif not model.is_control(i) and not model.is_unknown(i):
                plain = piece.replace(SPACE, " ")
                if segments([plain.encode()])[1].size != 1:
                    raise ValueError(f"piece {piece!r} spans two segments")
                self.text[i], self.weights[i] = plain.encode(), (1.0 + i) ** -sharpness
                self.ids[self.text[i]] = i
        self.lengths = np.array(sorted({1, 2, 3, 4} | set(map(len, self.ids))))
        # Pieces are found by hash: sum of a random number for each byte, times a power of STEP.
        keys = np.array([int((SIGNS[np.frombuffer(x, np.uint8)] * _powers(STEP, len(x))).sum()) for x in self.ids], np.uint64)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array(list(self.ids.values()), np.int32)[order]
        self.present = np.zeros(1 << 20, bool)
        self.present[keys >> np.uint64(44)] = True
        self.sizes = np.array([len(x) for x in self.text])
        self.lattices = Lattices()

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece of each hash, 0 for none."""
        found = np.zeros(hashes.size, np.int32)
        maybe = np.flatnonzero(self.present[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.keys, hashes[maybe]), self.keys.size - 1)
        found[maybe] = np.where(self.keys[place] == hashes[maybe], self.key_ids[place], 0)
        return found

    def split_long(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The segments' starts, and more inside segments over LONG_SEGMENT bytes: each character's start that no piece crosses.

        All paths meet there, so both sides can be drawn by themselves. In writing without spaces,
        nearly every character is such a place.
        """
        sizes = np.diff(np.append(starts, data.size))
        long = sizes > LONG_SEGMENT
        if not long.any():
            return starts
        # The long segments end to end, each after a sign that no piece has.
        sizes = sizes[long] + 1
        firsts = np.cumsum(sizes) - sizes
        source = np.arange(sizes.sum()) + np.repeat(starts[long] - 1 - firsts, sizes)
        signs = data[source]
        signs[firsts] = 0xFF
        sums = np.append(np.uint64(0), np.cumsum(SIGNS[signs] * _powers(STEP, signs.size)))
        shrink = _powers(pow(STEP, -1, 2**64), signs.size)
        crossing = np.zeros(signs.size + 1, np.int32)
        for n in self.lengths[(self.lengths > 1) & (self.lengths < signs.size)].tolist():
            heads = np.flatnonzero(self.find((sums[n:] - sums[:-n]) * shrink[: 1 - n]))
            crossing[heads + 1] += 1
            crossing[heads + n] -= 1
        free = (np.cumsum(crossing[:-1]) == 0) & (signs & 0xC0 != 0x80) & (signs != 0xFF)
        return np.union1d(starts, source[free])


# An odd number, so that it has an inverse among 64-bit numbers, and one random number a byte.
STEP = 0x9E3779B97F4A7C15
SIGNS = np.random.default_rng(23).integers(0, 2**64, 256, np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1, wrapping at 64 bits."""
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Lattice:
    """Forward sums over the lattices of many segments at once.

    Node i stands after byte i of the segments laid end to end; a sign that UTF-8 never uses goes
    before each segment and stands for its first node. All arcs lie in one list by their last
    node, from ``arcs[node]`` on: ``limits`` holds the summed share of the node's arcs so far.
    """

    def __init__(self, model: PieceModel, spans: list[bytes]) -> None:
        data = np.frombuffer(b"\xff".join([b"", *spans]), np.uint8)
        starts = np.flatnonzero(data == 0xFF)
        self.ends = np.append(starts[1:], data.size) - 1
        offset = np.arange(data.size) - np.repeat(starts, self.ends - starts + 1)
        pieces = self._pieces(model, data, offset)
        shares = self._forward(model, offset, pieces)
        node, column = np.nonzero(shares)
        self.limits, self.pieces = shares[node, column].astype(np.float32), pieces[node, column]
        self.limits[np.append(node[1:] != node[:-1], True)[: node.size]] = 1
        # The first node of a segment has no arcs.
        self.arcs = np.where(offset > 0, np.searchsorted(node, np.arange(data.size)), -1).astype(np.int32)

    @staticmethod
    def _pieces(model: PieceModel, data: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """For each node and piece length, the piece that ends there, or 0."""
        sums = np.cumsum(SIGNS[data] * _powers(STEP, data.size))
        shrink = _powers(pow(STEP, -1, 2**64), data.size)
        pieces = np.zeros((data.size, model.lengths.size), np.int32)
        for column, n in enumerate(model.lengths.tolist()):
            nodes = np.flatnonzero(offset >= n)
            pieces[nodes, column] = model.find((sums[nodes] - sums[nodes - n]) * shrink[nodes - n + 1])
        size = 1 + (data >= 0xC0) + (data >= 0xE0) + (data >= 0xF0)
        heads = np.flatnonzero((data & 0xC0 != 0x80) & (data != 0xFF))
        unknown = heads[pieces[heads + size[heads] - 1, size[heads] - 1] == 0]
        for k in range(4):
            nodes = unknown[size[unknown] > k] + k
            pieces[nodes, 0] = model.byte_ids[data[nodes]]
        return pieces

    @staticmethod
    def _forward(model: PieceModel, offset: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Summed shares of the paths that reach each node by each arc; 0 where there is no arc."""
        shares, sums = np.zeros(pieces.shape), (offset == 0).astype(np.float64)
        order = np.argsort(offset, kind="stable")
        bounds = np.cumsum(np.bincount(offset))
        for step in range(1, bounds.size):
            nodes = order[bounds[step - 1] : bounds[step]]
            lengths = model.lengths[: np.searchsorted(model.lengths, step, side="right")]
            arcs = sums[nodes[:, None] - lengths] * model.weights[pieces[nodes, : lengths.size]]
            total = arcs.sum(axis=1)
            sums[nodes] = total
            shares[nodes, : lengths.size] = np.where(arcs > 0, np.cumsum(arcs, axis=1) / np.where(total > 0, total, 1)[:, None], 0)
            if step % 16 == 0:  # only ratios matter, so keep the sums of long segments in range
                recent = nodes[:, None] - np.arange(min(step, int(model.lengths[-1])) + 1)
                sums[recent] /= np.maximum(sums[recent].max(axis=1, keepdims=True), 1e-300)
        return shares


class Lattices:
    """The lattices of all segments met so far, laid end to end."""

    def __init__(self) -> None:
        self.numbers = SpanNumbers()
        self.ends, self.arcs, self.pieces = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.limits = np.zeros(0, np.float32)

    def add(self, model: PieceModel, spans: pa.BinaryArray) -> None:
        group = np.cumsum(pc.binary_length(spans).to_numpy(zero_copy_only=False), dtype=np.int64) // LATTICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(spans)]
        new = [Lattice(model, spans[a:b].to_pylist()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        nodes = np.cumsum([self.arcs.size, *[x.arcs.size for x in new]])
        arcs = np.cumsum([self.limits.size, *[x.limits.size for x in new]])
        self.ends = np.concatenate([self.ends, *[x.ends + n for x, n in zip(new, nodes[:-1], strict=True)]])
        self.arcs = np.concatenate([self.arcs, *[np.where(x.arcs < 0, -1, x.arcs + n).astype(np.int32) for x, n in zip(new, arcs[:-1], strict=True)]])
        self.limits = np.concatenate([self.limits, *[x.limits for x in new]])
        self.pieces = np.concatenate([self.pieces, *[x.pieces for x in new]])


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64's output step, wrapping."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sample(model: PieceModel, texts: list[bytes], keys: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The drawn pieces of all texts, one after the other, and the number of pieces of each text."""
    data, starts, sizes = segments(texts)
    if not starts.size:
        return np.zeros(0, np.int32), sizes
    starts = model.split_long(data, starts)
    sizes = np.diff(np.searchsorted(starts, np.cumsum([0, *map(len, texts)])))
    if model.lattices.limits.size > MAX_ARCS:
        model.lattices = Lattices()
    lattices = model.lattices
    numbers, fresh = lattices.numbers.encode(data, starts)
    if len(fresh):
        lattices.add(model, fresh)
    node = lattices.ends[numbers]
    place = np.arange(node.size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    state = _mix(np.repeat(_mix(keys.view(np.uint64) ^ np.uint64(seed)), sizes) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    counts, live, steps = np.zeros(node.size, np.int64), np.arange(node.size), []
    arc = lattices.arcs[node]
    while live.size:
        draw = (_mix(state + np.uint64(len(steps) + 1)) >> np.uint64(40)).astype(np.float32) * np.float32(2.0**-24)
        behind = np.flatnonzero(lattices.limits[arc] <= draw)
        while behind.size:
            arc[behind] += 1
            behind = behind[lattices.limits[arc[behind]] <= draw[behind]]
        drawn = lattices.pieces[arc]
        steps.append((live, drawn))
        counts[live] += 1
        node = node - model.sizes[drawn]
        arc = lattices.arcs[node]
        inner = arc >= 0
        live, node, state, arc = live[inner], node[inner], state[inner], arc[inner]
    ends = np.cumsum(counts)
    out = np.zeros(int(ends[-1]), np.int32)
    for k, (which, drawn) in enumerate(steps):
        out[ends[which] - 1 - k] = drawn
    before = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
    return out, np.diff(before)


@lru_cache(maxsize=1)
def piece_model(definition: bytes, sharpness: float) -> PieceModel:
    """One for each worker process, which so keeps the lattices it has built from task to task."""
    return PieceModel(None, sharpness, definition)


def encode(docs: DataFrame, model_file: str, seed: int = 0, key: str = "doc_id", text: str = "text", pieces: str = "pieces", sharpness: float = 1.0) -> DataFrame:
    """``docs`` with the column ``pieces``: the ids of a segmentation drawn for each row's key.

    NULL and empty texts get an empty list. Rows that repeat both key and text get the same pieces;
    a NULL key counts as 0. An existing column named ``pieces`` is replaced.
    """
    bound_batches(docs.sparkSession)
    with open(model_file, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = docs.drop(pieces)
    ready = kept.select("*", F.coalesce(F.col(key).cast("long") if dict(docs.dtypes)[key] in ("bigint", "int") else F.xxhash64(key), F.lit(0)).alias("_key"))

    names = [*kept.columns, pieces]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(definition.value, sharpness)
        for rows, texts in text_slices(batches, text, SLICE_BYTES):
            found, counts = sample(model, texts, rows["_key"].to_numpy(), seed)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(found))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], lists], names)

    return ready.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(pieces, T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, model_file: str, pieces: str = "pieces", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the column ``decoded``: the exact text that the pieces were drawn from.

    A NULL list counts as empty. An existing column named ``decoded`` is replaced. Spark's own functions
    look the pieces up and join them. A second Python worker in the tasks that encode would leave its
    results unread while the first one works, and such a connection can stall for good.
    """
    listed = json.dumps([b64encode(x).decode() for x in PieceModel(model_file).text])
    piece_text = F.from_json(F.lit(listed), "array<binary>").cast("array<string>")
    text = F.array_join(F.transform(pieces, lambda piece: piece_text[piece]), "")
    return encoded.drop(decoded).withColumn(decoded, F.coalesce(text, F.lit("")))

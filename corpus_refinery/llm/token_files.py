"""Token files: ids in canonical, length-limited Huffman code, in blocks that decode on their own.

A token table is a folder of Parquet files whose rows are blocks. A block holds whole documents in
ascending order: their ids and lengths, the coded bits, and the bit offset of every
``CHECKPOINT``-th token. Decoding looks up the next ``MAX_BITS`` bits in a table that gives token
and code length, and does so for all checkpoints of a block at once. The code follows from the
code lengths alone, which lie beside the blocks in the folder ``code``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_refinery.llm.batches import Numbering, bound_batches, distinct_spans, text_slices

MAX_BITS = 20
CHECKPOINT = 512
BLOCK_TOKENS = 1 << 18
BLOCK_SCHEMA = "part int, start_in_part long, n_tokens long, doc_ids binary, lengths binary, bits binary, checkpoints binary"


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Code length of every id with a count; 0 for the rest. Optimal within ``max_bits`` bits.

    Package-merge: coins of each denomination are paired and merged with the next one.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(counts.size, np.int64)
    if used.size < 2:
        lengths[used] = 1
        return lengths
    if used.size > 2**max_bits:
        raise ValueError(f"{used.size} ids need codes of more than {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights, merged, kinds = counts[used].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(max_bits):
        values = np.concatenate([weights, merged])
        order = np.argsort(values, kind="stable")
        kinds.append(order < used.size)
        values = values[order]
        merged = values[: values.size // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * (used.size - 1)
    for leaves in reversed(kinds):
        own = int(leaves[:take].sum())
        lengths[used[:own]] += 1
        take = 2 * (take - own)
    return lengths


class Code:
    """The canonical code of given code lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        spans = np.left_shift(1, MAX_BITS - lengths[ids])
        # Each code at the upper end of 64 bits.
        self.codes = np.zeros(lengths.size, np.uint64)
        self.codes[ids] = (np.cumsum(spans) - spans).astype(np.uint64) << np.uint64(64 - MAX_BITS)
        self.table = np.resize(np.repeat(ids, spans).astype(np.int32), 1 << MAX_BITS) if ids.size else np.zeros(1 << MAX_BITS, np.int32)

    def encode(self, tokens: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded bits, and the bit offset of every ``CHECKPOINT``-th token."""
        sizes = self.lengths[tokens]
        offsets = np.cumsum(sizes) - sizes
        words = np.zeros(int(offsets[-1] + sizes[-1]) // 32 + 3 if tokens.size else 3, np.uint64)
        # Each code lies in one 64-bit window that starts at a 32-bit word; codes never overlap.
        window = self.codes[tokens] >> (offsets & 31).view(np.uint64)
        if tokens.size:
            at = offsets >> 5
            starts = np.flatnonzero(np.diff(at, prepend=-1))
            first, joined = at[starts], np.bitwise_or.reduceat(window, starts)
            words[first] |= joined >> np.uint64(32)
            words[first + 1] |= joined & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes(), offsets[::CHECKPOINT]

    def decode(self, bits: bytes, checkpoints: np.ndarray, n_tokens: int) -> np.ndarray:
        words = np.frombuffer(bits, ">u4").astype(np.uint64)
        out = np.zeros((CHECKPOINT, checkpoints.size), np.int32)
        at = checkpoints.copy()
        for step in range(min(CHECKPOINT, n_tokens)):
            if step == n_tokens - (checkpoints.size - 1) * CHECKPOINT:
                at = at[:-1]  # the last stretch is shorter than the others
            k = at >> 5
            window = (words[k] << np.uint64(32)) | words[k + 1]
            found = self.table[(window >> (64 - MAX_BITS - (at & 31)).astype(np.uint64)) & np.uint64((1 << MAX_BITS) - 1)]
            out[step, : at.size] = found
            at = at + self.lengths[found]
        return out.T.reshape(-1)[:n_tokens]


# Kinds of bytes. White space separates words. The tokenizer cuts plain words into runs of letters,
# single digits and runs of other signs; words with an odd byte are left to it as they are.
WHITE, LETTER, DIGIT, SIGN, ODD = range(5)
KINDS = np.full(256, SIGN, np.uint8)
KINDS[list(b" \t\n\v\f\r")] = WHITE
KINDS[list(b"0123456789")] = DIGIT
KINDS[[x for x in range(128) if chr(x).isalpha()]] = LETTER
# UTF-8 bytes of Latin letters, U+00C0 to U+023F, apart from those below.
KINDS[0x80:0xC0] = KINDS[0xC3:0xC9] = LETTER
# An apostrophe may start a part such as 's, and < a special token; the rest are other scripts.
KINDS[list(b"'<\x01")] = KINDS[0xC0:0xC3] = KINDS[0xC9:] = ODD
# Two signs among those letters, and one that becomes a letter and a dot in lower case.
ODD_PAIRS = [int.from_bytes(x.encode(), "big") for x in "×÷İ"]
KIND_OF = KINDS.tobytes()
BREAK = b"\x01"
# What a worker keeps of the parts it has met: their number, and the bytes of their ids.
MAX_PARTS = 1_000_000
MAX_ID_BYTES = 64 << 20


def word_parts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts without white space, where each part starts, and the number of parts of each text."""
    joined = b"\n".join([*texts, b""])
    data = np.frombuffer(joined, np.uint8)
    kinds = np.frombuffer(bytearray(joined.translate(KIND_OF)), np.uint8)
    leads = np.flatnonzero((data == 0xC3) | (data == 0xC4))
    kinds[leads[np.isin(data[leads].astype(np.int64) << 8 | data[leads + 1], ODD_PAIRS)]] = ODD
    solid = kinds != WHITE
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    cut = solid[1:] & ((kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT))
    lower = np.frombuffer(joined.lower(), np.uint8)
    odd = np.flatnonzero(kinds == ODD)
    if odd.size:
        words = np.flatnonzero(first)
        plain = np.ones(words.size, bool)
        plain[np.searchsorted(words, odd, side="right") - 1] = False
        # White space counts to the word before it; what precedes the first word has no part.
        plain = np.repeat(np.append(True, plain), np.diff(words, prepend=0, append=data.size))
        cut &= plain[1:]
        lower = np.where(plain, lower, data)
    first[1:] |= cut
    ends = np.cumsum([len(x) + 1 for x in texts])
    counts = np.diff(np.searchsorted(np.flatnonzero(first), ends), prepend=0)
    return lower[solid], np.flatnonzero(first[solid]), counts


def packed(ids: np.ndarray, sizes: np.ndarray | list[int]) -> pa.BinaryArray:
    """Runs of ids of the given sizes, each as little-endian uint32."""
    offsets = np.append(0, 4 * np.cumsum(sizes, dtype=np.int64)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])


class WordTokens:
    """Token ids of the parts of words, each worked out once.

    For tokenizers whose tokens span neither white space nor the parts that ``word_parts`` gives, and
    that hand lower-case ASCII letters and digits to their model as they are.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.break_id = self.tokenizer.encode(BREAK.decode(), add_special_tokens=False).ids[0]
        self.numbers, self.ids = Numbering(), pa.array([], pa.binary())

    def trim(self) -> None:
        """Forget the later half of the parts: frequent ones are mostly met early."""
        kept = len(self.ids) // 2
        self.numbers = Numbering(islice(self.numbers.items(), kept))
        self.ids = self.ids[:kept]

    def _add(self, parts: list[bytes]) -> None:
        """Tokenize new parts: letters and digits by the model alone, the others with all steps before it."""
        single = [i for i, x in enumerate(parts) if x.isalnum() or BREAK in x]
        ids = [[x.id for x in self.model.tokenize(parts[i].decode())] if parts[i].isalnum() else self.tokenizer.encode(parts[i].decode(), add_special_tokens=False).ids for i in single]
        added = [packed(np.fromiter(chain.from_iterable(ids), np.uint32), [len(x) for x in ids])]
        others = [i for i, x in enumerate(parts) if not (x.isalnum() or BREAK in x)]
        for k in range(0, len(others), 8192):
            # Many in one string, with a break behind each.
            lines = [b" \x01 ".join([*[parts[i] for i in others[j : j + 128]], b""]).decode() for j in range(k, min(k + 8192, len(others)), 128)]
            found = np.concatenate([np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
            breaks = found == self.break_id
            added.append(packed(found[~breaks], np.diff(np.flatnonzero(breaks), prepend=-1) - 1))
        self.ids = pa.concat_arrays([self.ids, pa.concat_arrays(added).take(pa.array(np.argsort(single + others)))])

    def encode(self, texts: list[bytes], end_id: int) -> pa.BinaryArray:
        """The ids of each text and ``end_id`` behind them, as little-endian uint32."""
        if len(self.ids) > MAX_PARTS or self.ids.nbytes > MAX_ID_BYTES:
            self.trim()
        data, starts, counts = word_parts(texts)
        spans = distinct_spans(data, starts)
        distinct = spans.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = self.numbers.encode(distinct)
        fresh = np.flatnonzero(numbers >= len(self.ids))
        if fresh.size:
            self._add([distinct[i] for i in fresh.tolist()])
        ends = np.cumsum(counts + 1)
        order = np.full(starts.size + len(texts), len(self.ids), np.int32)
        inner = np.ones(order.size, bool)
        inner[ends - 1] = False
        order[inner] = numbers[spans.indices.to_numpy()]
        found = pa.concat_arrays([self.ids, pa.array([np.uint32(end_id).tobytes()], pa.binary())]).take(pa.array(order))
        _, offsets, ids = found.buffers()
        stops = np.frombuffer(offsets, np.int32)[np.append(0, ends)]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(stops), ids])


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """One for each worker process, which so keeps the parts it has met from task to task."""
    # Tasks already keep every core busy; threads of the tokenizer's own would only wait for each other.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokens(definition)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids as little-endian uint32) with ``end_id`` behind each text; NULL reads as empty.

    ``tokenizer_file`` defines a tokenizer that ``WordTokens`` supports. Rows without an id are left out.
    """
    bound_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(definition.value)
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0), words.encode(texts, end_id)], ["doc_id", "ids"])

    return docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, "doc_id long, ids binary")


def id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; one number for each id of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), "<u4"), minlength=total.size)
            found[: total.size] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def write_token_table(tokens: DataFrame, path: str) -> None:
    """Write (doc_id, ids) in ascending doc_id order as a token table in the new folder ``path``."""
    spark = tokens.sparkSession
    bound_batches(spark)
    lengths = code_lengths(id_counts(tokens))
    code = spark.sparkContext.broadcast(Code(lengths))
    spark.createDataFrame([(lengths.astype("<i8").tobytes(),)], "lengths binary").write.parquet(f"{path}/code")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, size, ids, docs = 0, 0, [], []

        def block() -> pa.RecordBatch:
            flat = np.concatenate(docs)
            bits, checkpoints = code.value.encode(flat)
            data = [TaskContext.get().partitionId(), start, flat.size, np.array(ids, "<i8").tobytes(), np.array([x.size for x in docs], "<i8").tobytes(), bits, checkpoints.astype("<i8").tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([data[0]], pa.int32()), *[pa.array([x]) for x in data[1:]]], names)

        for batch in batches:
            for doc_id, x in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                ids.append(doc_id)
                docs.append(np.frombuffer(x, "<u4"))
                size += docs[-1].size
                if size >= BLOCK_TOKENS:
                    yield block()
                    start, size, ids, docs = start + size, 0, [], []
        if docs:
            yield block()

    names = [x.split()[0] for x in BLOCK_SCHEMA.split(", ")]
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token table: (doc_id, start, ids), ``start`` being the number of ids before it."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    code = spark.sparkContext.broadcast(Code(np.frombuffer(spark.read.parquet(f"{path}/code").first()["lengths"], "<i8")))
    # One row for each write task.
    sizes = dict(blocks.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect())
    before = dict(zip(sizes, np.cumsum([0, *sizes.values()]).tolist(), strict=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = code.value.decode(row["bits"], np.frombuffer(row["checkpoints"], "<i8"), row["n_tokens"])
                sizes = np.frombuffer(row["lengths"], "<i8")
                starts = np.cumsum(sizes) - sizes + row["start_in_part"] + before[row["part"]]
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["doc_ids"], "<i8")), pa.array(starts), packed(ids, sizes)], ["doc_id", "start", "ids"])

    return blocks.mapInArrow(run, "doc_id long, start long, ids binary")

"""Shared helpers: bounded batches of text inside tasks, word numbering, and staged tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_refinery.session import new_run_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later reads then depend on files every executor can reach, not on the plan that made them.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches by bytes: long texts would otherwise fill much of a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def id_bucket(doc_id: Column | str, buckets: int) -> Column:
    """crc32 of the id's decimal text, modulo ``buckets``: a repeatable split of documents."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id) % buckets


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text", max_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield slices of the batches with about ``max_bytes`` of text each, and their texts as bytes.

    Texts are never cut: a longer text gets a slice of its own. NULL reads as empty.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.binary())
        sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start), pc.fill_null(column.slice(start, stop - start), b"").to_pylist()
            start = stop


class Numbering(dict):
    """Numbers words from 0 in order of first use; ``numbering[word]`` adds a new word."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def encode(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def distinct_spans(data: np.ndarray, starts: np.ndarray) -> pa.DictionaryArray:
    """The spans of ``data``, from each start to the next one, as places in a list of the distinct ones."""
    offsets = np.append(starts, data.size).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), starts.size, [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()


class SpanNumbers:
    """Numbers byte strings from 0 in order of first use, many at once."""

    def __init__(self) -> None:
        self.known = pa.array([], pa.binary())

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.BinaryArray]:
        """The number of each span of ``data``, from its start to the next one's, and the new spans."""
        spans = distinct_spans(data, starts)
        found = pc.index_in(spans.dictionary, value_set=self.known)
        fresh = spans.dictionary.filter(pc.is_null(found))
        numbers = pc.fill_null(found, -1).to_numpy(zero_copy_only=False).copy()
        numbers[numbers < 0] = np.arange(len(self.known), len(self.known) + len(fresh))
        self.known = pa.concat_arrays([self.known, fresh])
        return numbers[spans.indices.to_numpy()], fresh

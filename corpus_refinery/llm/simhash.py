"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Texts are lower-cased (A-Z), split on ASCII white space and cut into word shingles. Each of the 64
fingerprint bits is the majority vote of the shingles' XXH64 values. Two documents are linked when
their fingerprints differ in at most ``radius`` bits, and linked documents form groups.

All pairs of distinct fingerprints are covered. Fingerprints whose numbers of set bits differ by
more than the radius cannot be within it, so tiles hold fingerprints of one such number and only
tiles at most ``radius`` apart are compared. The comparisons that remain still grow with the square
of the distinct fingerprints, at about a nanosecond each, spread evenly over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_refinery.llm.batches import staged, text_slices
from corpus_refinery.llm.components import component_labels

SHINGLE_WORDS = 4
RADIUS = 4
TILE_ROWS = 16384
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """The 8 fingerprint bytes of a UTF-8 text; zero when it has no words."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    count = max(1, len(words) - shingle_words + 1)
    starts, ends = (ends - lengths)[:count].tolist(), ends[-count:].tolist()
    votes = np.zeros(64, np.int64)
    for k in range(0, count, 1 << 16):
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(starts[k : k + (1 << 16)], ends[k : k + (1 << 16)], strict=True)])
        votes += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * votes > count).tobytes()


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row (doc_id, fingerprint as a signed long) per row with an id; NULL texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            prints = np.frombuffer(b"".join([fingerprint(x, shingle_words) for x in texts]), ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    return docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, "doc_id long, fingerprint long")


def near(rows: np.ndarray, columns: np.ndarray, radius: int) -> np.ndarray:
    """Matrix telling which pairs of fingerprints differ in at most ``radius`` bits."""
    return np.bitwise_count(rows[:, None] ^ columns[None, :]) <= radius


def tile_links(tile: np.ndarray, other: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``radius`` in a tile, or between two tiles.

    Returns a spanning forest (root, member), so a group of near copies yields one link per
    member and not one per pair. All fingerprints must be distinct.
    """
    columns = tile if other is None else other
    step = max(1, (1 << 20) // max(1, columns.size))
    in_rows, in_columns = np.zeros(tile.size, bool), np.zeros(columns.size, bool)
    for k in range(0, tile.size, step):
        hits = near(tile[k : k + step], columns, radius)
        in_rows[k : k + step] = hits.sum(axis=1) > (other is None)
        if other is not None:
            in_columns |= hits.any(axis=0)
    left = np.concatenate([tile[in_rows], columns[in_columns]])
    roots, members = [left[:0]], [left[:0]]
    while left.size:
        root, frontier, left = left[0], left[:1], left[1:]
        while frontier.size and left.size:
            part, frontier = frontier[:64], frontier[64:]
            hit = near(part, left, radius).any(axis=0)
            found, left = left[hit], left[~hit]
            frontier = np.concatenate([frontier, found])
            roots.append(np.full(found.size, root))
            members.append(found)
    return np.concatenate(roots), np.concatenate(members)


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``prints.fingerprint`` within ``radius`` bits."""
    sized = prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    # At most 65 rows, one for each possible number of set bits.
    parts = {r["ones"]: -(-r["n"] // tile_rows) for r in sized.groupBy("ones").agg(F.count("*").alias("n")).collect()}
    split = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair]) if parts else F.create_map(F.lit(0), F.lit(1))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        mine = (key[0].as_py(), key[1].as_py())
        tiles = [(ones, part) for ones in range(mine[0] - radius, mine[0] + radius + 1) for part in range(parts.get(ones, 0))]
        pairs = ["{}.{}-{}.{}".format(*min(mine, x), *max(mine, x)) for x in tiles]
        values = np.sort(table["fingerprint"].to_numpy()).tobytes()
        return pa.table({"pair": pairs, "tile": pa.array([values] * len(pairs), pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        tiles = [np.frombuffer(x, np.uint64) for x in table["tile"].to_pylist()]
        roots, members = tile_links(tiles[0], tiles[1] if len(tiles) > 1 else None, radius)
        return pa.table({"a": roots.view(np.int64), "b": members.view(np.int64)})

    tiled = sized.withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.element_at(split, F.col("ones"))).cast("int"))
    packed = tiled.groupBy("ones", "part").applyInArrow(pack, "pair string, tile binary")
    return packed.groupBy("pair").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per input row with an id: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id reachable over links, the document itself included.
    NULL, empty and white-space texts have fingerprint zero and are linked like any other.
    Repeated rows and ids give repeated result rows. Other columns of ``docs`` are ignored.
    """
    prints = staged(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    groups = component_labels(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    smallest = groups.join(distinct, "fingerprint").groupBy("component").agg(F.min("first_id").alias("group_id"))
    grouped = groups.join(smallest, "component").select("fingerprint", "group_id")
    labels = distinct.join(grouped, "fingerprint", "left").select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` without the documents that have a near duplicate with a smaller id; all columns stay."""
    repeats = near_duplicates(docs, doc_id, text, shingle_words, radius).where("doc_id <> component_id").select(F.col("doc_id").alias("_repeat_id"))
    return docs.join(repeats, docs[doc_id] == repeats["_repeat_id"], "left_anti")

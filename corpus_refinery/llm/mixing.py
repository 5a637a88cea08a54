"""Sampling a corpus so that its tokens match target shares of several attributes at once.

Iterative proportional fitting scales the token mass of every combination of attribute values
until each attribute's totals match its targets. The scaling factors, divided by the largest, are
the probabilities with which documents are kept. Every value counts on its own, however many there
are: up to ``MAX_LOCAL_CELLS`` combinations are fitted in memory, more of them as tables.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_refinery.llm.batches import staged

REST = "*"
MAX_LOCAL_CELLS = 1 << 18
ROUNDS = 1000
TOLERANCE = 1e-9


def value_of(column: str) -> Column:
    """The attribute's value as text; ``*`` for NULL."""
    return F.coalesce(F.col(column).cast("string"), F.lit(REST))


def tempered_targets(docs: DataFrame, column: str, tokens: Column, power: float = 0.7) -> DataFrame:
    """Target shares in proportion to the present ones raised to ``power``, which lifts small values.

    One row (value, share) for every value that has tokens; NULL counts as ``*``.
    """
    sums = docs.groupBy(value_of(column).alias("value")).agg(F.sum(tokens).cast("double").alias("tokens")).where("tokens > 0")
    scaled = staged(sums.select("value", F.pow("tokens", F.lit(power)).alias("share")), "targets")
    # Decimals add up to the same total in any order.
    total = float(scaled.agg(F.sum(F.col("share").cast("decimal(38,12)"))).first()[0] or 1)
    return scaled.withColumn("share", F.col("share") / total)


def rake(mass: np.ndarray, members: list[np.ndarray], targets: list[np.ndarray], rounds: int = ROUNDS, tolerance: float = TOLERANCE) -> np.ndarray:
    """Factor for each cell so that every attribute's masses match its target shares.

    ``members`` holds each cell's value number for each attribute. Targets of values without mass
    are spread over the others. Targets that contradict each other end in the last round's fit.
    """
    factors = np.ones(mass.size)
    shares = mass / max(mass.sum(), 1e-300)
    for _ in range(rounds):
        worst = 0.0
        for member, target in zip(members, targets, strict=True):
            now = np.bincount(member, weights=shares * factors, minlength=target.size)
            wanted = np.where(now > 0, target, 0)
            change = np.where(now > 0, wanted / max(wanted.sum(), 1e-300) / np.where(now > 0, now, 1), 1)
            factors *= change[member]
            worst = max(worst, float(np.abs(change - 1).max(initial=0)))
        if worst < tolerance:
            break
    return factors


def _fit_in_memory(cells: DataFrame, names: list[str]) -> DataFrame:
    """``names``, tokens and factor of each cell, fitted by ``rake``."""
    rows = cells.orderBy(*names).toArrow()
    members, shares = [], []
    for i in range(len(names)):
        values = rows[f"_value{i}"].combine_chunks().dictionary_encode()
        members.append(values.indices.to_numpy().astype(np.int64))
        shares.append(np.zeros(len(values.dictionary)))
        shares[i][members[i]] = rows[f"_share{i}"].to_numpy()
    factors = rake(rows["tokens"].to_numpy(), members, shares)
    return cells.sparkSession.createDataFrame(rows.select([*names, "tokens"]).append_column("factor", pa.array(factors)))


def _fit_as_tables(cells: DataFrame, names: list[str], rounds: int = ROUNDS, tolerance: float = TOLERANCE) -> DataFrame:
    """The same as ``_fit_in_memory`` for any number of cells.

    A cell's factor is the product of one scale for each of its values. Each step sums the cells by
    the values of one attribute and writes these values' new scales to the shared folder.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1.0
    scales = [cells.select(f"_value{i}").distinct().withColumn(f"_scale{i}", F.lit(1.0)) for i in range(len(names))]

    def scaled() -> DataFrame:
        joined = cells
        for i, scale in enumerate(scales):
            joined = joined.join(scale, f"_value{i}")
        return joined.withColumn("factor", math.prod((F.col(f"_scale{i}") for i in range(len(names))), start=F.lit(1.0)))

    for _ in range(rounds):
        worst = 0.0
        for i in range(len(names)):
            mass = F.sum(F.col("tokens") / total * F.col("factor")).alias("now")
            sums = staged(scaled().groupBy(f"_value{i}").agg(F.first(f"_share{i}").alias("share"), F.first(f"_scale{i}").alias("scale"), mass), "scales")
            ratio = F.col("share") / F.col("now")
            wanted, least, most = sums.where("now > 0").agg(F.sum("share"), F.min(ratio), F.max(ratio)).first()
            wanted = max(wanted or 0.0, 1e-300)
            worst = max([worst, *[abs(x / wanted - 1) for x in (least, most) if x is not None]])
            change = F.when(F.col("now") > 0, ratio / wanted).otherwise(1.0)
            scales[i] = sums.select(f"_value{i}", (F.col("scale") * change).alias(f"_scale{i}"))
        if worst < tolerance:
            break
    return scaled().select(*names, "tokens", "factor")


def sampling_probabilities(docs: DataFrame, targets: Mapping[str, Mapping[str, float] | DataFrame], tokens: Column) -> DataFrame:
    """One row for each combination of values (one column per attribute), its tokens and probability."""
    names = list(targets)
    cells = docs.groupBy(*[value_of(c).alias(c) for c in names]).agg(F.coalesce(F.sum(tokens), F.lit(0)).cast("double").alias("tokens"))
    for i, c in enumerate(names):
        shares = targets[c]
        if not isinstance(shares, DataFrame):
            shares = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in shares.items()], "value string, share double")
        rest = shares.where(F.col("value") == REST).select("share").first()
        named = shares.select(F.col("value").alias(f"_value{i}"), F.col("share").alias(f"_share{i}"))
        cells = cells.join(named, F.col(c) == F.col(f"_value{i}"), "left").fillna({f"_value{i}": REST, f"_share{i}": rest[0] if rest else 0.0})
    cells = staged(cells, "cells")
    fitted = staged((_fit_in_memory if cells.count() <= MAX_LOCAL_CELLS else _fit_as_tables)(cells, names), "factors")
    largest = max(fitted.agg(F.max("factor")).first()[0] or 0.0, 1e-300)
    return fitted.select(*names, "tokens", (F.col("factor") / largest).alias("probability"))


def sample_to_targets(docs: DataFrame, targets: Mapping[str, Mapping[str, float] | DataFrame], tokens: Column, doc_id: str = "doc_id", seed: int = 0, probabilities: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``probability`` and ``sampled``: keep the sampled rows to match the targets.

    ``targets`` maps attribute columns to shares by value, as a mapping or a table (value, share);
    ``*`` stands for all values not named, NULL included, and missing shares are 0. A document is sampled when a hash of its id and the
    seed falls below its probability, so repeated rows share one fate and a rerun samples the same.
    Existing columns of the two names are replaced. Empty texts follow their combination.
    """
    cells = sampling_probabilities(docs, targets, tokens) if probabilities is None else probabilities
    renamed = cells.select(*[F.col(c).alias(f"_cell_{c}") for c in targets], "probability")
    match = [F.col(f"_cell_{c}") == value_of(c) for c in targets]
    draw = F.shiftrightunsigned(F.xxhash64(F.col(doc_id).cast("string"), F.lit(seed)), 11) * F.lit(2.0**-53)
    joined = docs.drop("probability", "sampled").join(renamed, match, "left").drop(*[f"_cell_{c}" for c in targets])
    return joined.withColumn("sampled", draw < F.col("probability"))


def n_words(text: str = "text") -> Column:
    """Words of a text, as a measure of its tokens; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0))


def topic_of(text: str = "text") -> Column:
    """A coarse topic from telltale signs: legal notices, contact pages, catalogues, or articles."""
    return (
        F.when(F.col(text).rlike(r"(?i)licen[cs]e|copyright|all rights reserved"), "legal")
        .when(F.col(text).rlike(r"[\w.]+@[\w.]+\.[a-z]{2,}"), "contact")
        .when(F.regexp_count(F.col(text), F.lit(r"\s\|\s")) >= 5, "catalogue")
        .otherwise("article")
    )

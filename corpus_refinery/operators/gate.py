"""Normalization and the quality gate: one evaluation feeds silver, the dead-letter table and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_refinery.functions.rules import Rule, default_rules, failed_rules, verdict
from corpus_refinery.functions.text import char_length, clean_text
from corpus_refinery.schema import REJECTION_REASON, SILVER_COLUMNS


def computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated exactly once per row.

    A filter on a projected column is pushed below the projection with the column's expression
    inlined, so an expensive expression used by both a filter and the output runs twice. A
    one-element generator is a boundary: conditions on input columns still move below it (and
    into the scan), but conditions on the generated column stay above and reuse its value.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def normalize(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add cleaned_text and its code-point length, cleaned_length; keep every input column."""
    return computed_once(df, "cleaned_text", clean_text(text_col)).withColumn(
        "cleaned_length", char_length("cleaned_text")
    )


def evaluate(df: DataFrame, rules: list[Rule] | None = None, with_failed_rules: bool = False) -> DataFrame:
    """Add the three-valued ``verdict`` (and optionally ``failed_rules``) to a normalized frame."""
    rules = rules if rules is not None else default_rules(length_col=None)
    cols = {"verdict": verdict(rules)}
    if with_failed_rules:
        cols["failed_rules"] = failed_rules(rules)
    return df.withColumns(cols)


def is_accepted(verdict_col: str = "verdict") -> Column:
    """Only a TRUE verdict is accepted."""
    return F.coalesce(F.col(verdict_col), F.lit(False))


def refine(df: DataFrame, rules: list[Rule] | None = None, with_failed_rules: bool = False) -> DataFrame:
    """Normalize and evaluate in one projection chain; adds an ``accepted`` boolean."""
    out = evaluate(normalize(df), rules, with_failed_rules)
    return out.withColumn("accepted", is_accepted())


def silver_rows(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The accepted rows of a bronze frame: its columns plus cleaned_text, repeats kept."""
    cols = [c for c in df.columns if c not in ("cleaned_text",)] + ["cleaned_text"]
    return refine(df, rules).filter(F.col("verdict")).select(*cols)


def silver_with_length(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Accepted rows with cleaned_text and cleaned_length, for profiles that use the length.

    The filter tests the verdict itself (a NULL verdict drops the row, as rejection does), so its
    conjuncts on raw columns reach the Parquet scan as pushed filters.
    """
    return refine(df, rules).filter(F.col("verdict")).drop("verdict", "accepted")


def rejected_rows(
    refined: DataFrame,
    on_unknown: str = "reject",
    rejected_at: Column | None = None,
    reason: str = REJECTION_REASON,
) -> DataFrame:
    """Dead-letter rows of a refined frame with reason, failed rules and one rejection instant.

    ``on_unknown="reject"`` sends a NULL verdict to the dead-letter table so that accepted plus
    rejected equals the input; ``"drop"`` keeps only FALSE verdicts and loses NULL ones.
    """
    if on_unknown == "reject":
        keep = ~F.col("accepted")
    elif on_unknown == "drop":
        keep = ~F.col("verdict")
    else:
        raise ValueError(f"on_unknown must be 'reject' or 'drop', not {on_unknown!r}")
    base = [c for c in refined.columns if c not in _GATE_COLUMNS]
    return refined.filter(keep).select(
        *base,
        "cleaned_text",
        F.lit(reason).alias("rejection_reason"),
        "failed_rules",
        (rejected_at if rejected_at is not None else F.current_timestamp()).alias("rejected_at"),
    )


_GATE_COLUMNS = {"cleaned_text", "cleaned_length", "verdict", "accepted", "failed_rules"}


def gate_counts(refined: DataFrame) -> DataFrame:
    """One row: accepted and rejected rows (NULL verdicts counted as rejected) and unknown verdicts."""
    return refined.agg(
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_if(F.col("verdict").isNull()).alias("unknown"),
    )


def silver_columns(df: DataFrame) -> list[str]:
    """Silver's column order for a frame that carries the bronze columns plus cleaned_text."""
    extra = [c for c in df.columns if c not in SILVER_COLUMNS and c not in _GATE_COLUMNS]
    return [c for c in SILVER_COLUMNS if c in df.columns] + extra

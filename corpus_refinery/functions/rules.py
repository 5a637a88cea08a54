"""Quality rules and their three-valued verdict."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpus_refinery.functions.text import longer_than
from corpus_refinery.schema import MIN_LENGTH, RULE_NAMES, SCORE_MAX, SCORE_MIN


@dataclass(frozen=True)
class Rule:
    """A named row condition. It may be NULL, which the verdict treats as 'not passed'."""

    name: str
    condition: Column


def default_rules(
    min_length: int = MIN_LENGTH,
    score_min: int = SCORE_MIN,
    score_max: int = SCORE_MAX,
    id_col: str = "id",
    text_col: str = "text",
    cleaned_col: str = "cleaned_text",
    length_col: str | None = "cleaned_length",
    score_col: str = "int_score",
) -> list[Rule]:
    """The gate's four rules in their reporting order.

    ``length_col`` names an already computed code-point length of the cleaned text; pass None to
    test the cleaned text itself, whose code points are then counted only where it is short.
    Cleaned text is NULL exactly when the raw text is, so that rule tests the raw column and a
    pushed-down filter does not evaluate the regex for it.
    """
    long_enough = F.col(length_col) > F.lit(min_length) if length_col else longer_than(cleaned_col, min_length)
    conditions = [
        F.col(id_col).isNotNull(),
        F.col(text_col).isNotNull() if text_col else F.col(cleaned_col).isNotNull(),
        long_enough,
        F.col(score_col).between(score_min, score_max),
    ]
    return [Rule(name, cond) for name, cond in zip(RULE_NAMES, conditions, strict=True)]


def verdict(rules: list[Rule]) -> Column:
    """Three-valued AND: FALSE if any rule is FALSE, else NULL if any is NULL, else TRUE."""
    return reduce(lambda a, b: a & b, [r.condition for r in rules])


def accepted(rules: list[Rule]) -> Column:
    """TRUE exactly when the verdict is TRUE; a NULL verdict counts as a rejection."""
    return F.coalesce(verdict(rules), F.lit(False))


def failed_rules(rules: list[Rule]) -> Column:
    """Names of the rules that are not TRUE, in rule order; empty when all pass."""
    return F.array_compact(F.array(*[F.when(r.condition, F.lit(None)).otherwise(F.lit(r.name)) for r in rules]))

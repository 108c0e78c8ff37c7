"""Rule-based classification of calls into exposure categories."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One exposure category: a label and the condition a call must meet."""

    label: str
    condition: Column


def matches_any(rules: Sequence[Rule]) -> Column:
    """True when at least one rule holds; an unknown result counts as no match."""
    return functools.reduce(operator.or_, [F.coalesce(r.condition, F.lit(False)) for r in rules])


def classify(df: DataFrame, rules: Sequence[Rule], label_col: str = "category") -> DataFrame:
    """One output row per input row and matching rule; rows matching none disappear.

    Rules are independent, so a row can land in several categories.  The rows are
    filtered on the disjunction first, so that the filter runs right after the scan
    and only matching rows are exploded.
    """
    # A plain array keeps the explode inside generated code; empty slots are dropped after.
    labels = F.array(*[F.when(r.condition, F.lit(r.label)) for r in rules])
    return (df.filter(matches_any(rules)).withColumn(label_col, F.explode(labels))
            .filter(F.col(label_col).isNotNull()))

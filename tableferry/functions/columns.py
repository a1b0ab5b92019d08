"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def backticked(name: str) -> str:
    """Quote an identifier with backticks for Spark SQL or MySQL."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    """Resolve a column by its exact name, even if it contains dots or backticks. A Column is returned unchanged."""
    return F.col(backticked(value)) if isinstance(value, str) else value


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced, even inside another lambda."""
    return F.transform(F.array(value), func)[0]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are no conditions."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are no conditions."""
    return reduce(operator.or_, conditions, F.lit(False))


def labels(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one column per condition, containing its label when the condition is true and null otherwise."""
    return [F.when(condition, label) for label, condition in conditions.items()]


def first_label(conditions: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first matching condition, or ``default`` if none match."""
    return F.coalesce(*labels(conditions), F.lit(default))


def explode_labels(
    df: DataFrame, name: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, prepending the condition's label as column ``name``."""
    return df.select(F.explode(F.array(*labels(conditions))).alias(name), "*").filter(
        F.isnotnull(name)
    )

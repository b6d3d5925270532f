"""Column expressions for labelling, bucketing and mapping values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none matches."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr


def bucketize(value: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``value`` by inclusive upper bounds. Values above the last bound get the last label."""
    if len(labels) != len(bounds) + 1 or not bounds:
        raise ValueError(
            "bucketize needs at least one bound, and one label more than bounds"
        )
    conditions = {label: value <= bound for label, bound in zip(labels, bounds)}
    return first_matching_label({**conditions, labels[-1]: value > bounds[-1]})


def map_values(value: Column, mapping: Mapping) -> Column:
    """Look up a value in a small dictionary of literals or columns. Missing keys map to null."""
    return coalesce(
        *(when(value == key, lit(mapped)) for key, mapped in mapping.items())
    )

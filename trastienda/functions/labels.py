"""Expressions that map codes and conditions to labels."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(column: Column | str, mapping: Mapping, default: object = None) -> Column:
    """Look up `column` in `mapping`, returning `default` for null or unmapped values."""
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.coalesce(F.try_element_at(lookup_map, column), F.lit(default))


def first_match(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, treating null as false."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR; return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the given columns is null."""
    return any_of(map(F.isnull, columns))

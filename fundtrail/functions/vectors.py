"""Vector arithmetic on arrays of doubles."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def sparse_dot(
    indices: Column | str, values: Column | str, weights: Iterable[float]
) -> Column:
    """Compute the dot product of a sparse vector and `weights`, embedded in the query plan as a single literal."""
    dense_weights = F.from_json(
        F.lit(json.dumps(list(map(float, weights)))), "array<double>"
    )
    return array_sum(
        F.zip_with(indices, values, lambda index, value: dense_weights[index] * value)
    )


def distance(left: Column | str, right: Column | str) -> Column:
    return F.sqrt(array_sum(F.zip_with(left, right, lambda x, y: (x - y) * (x - y))))

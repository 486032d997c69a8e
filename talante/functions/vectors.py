"""Column expressions for sparse vectors and numeric arrays."""

import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def buckets(sparse_vector: Column) -> Column:
    """Return the indices of a sparse MLlib vector in ascending order."""
    return F.unwrap_udt(sparse_vector)["indices"]


def sparse_values(sparse_vector: Column) -> Column:
    """Return the values of a sparse MLlib vector, in the same order as `buckets`."""
    return F.unwrap_udt(sparse_vector)["values"]


def entries(sparse_vector: Column) -> Column:
    """Convert a sparse MLlib vector to structs of `bucket` and `amount` without densifying it."""
    return F.arrays_zip(
        buckets(sparse_vector).alias("bucket"),
        sparse_values(sparse_vector).alias("amount"),
    )


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of per element in an array lambda."""
    return F.transform(F.array(value), func)[0]


def array_literal(values: np.ndarray) -> Column:
    """Convert a NumPy array to a nested array literal. `F.lit` would call the JVM per element."""
    data_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.tolist())), data_type)


def sum_columns(columns: Sequence[Column]) -> Column:
    """Sum one or more columns pairwise to keep the expression tree shallow."""
    mid = len(columns) // 2
    return (
        sum_columns(columns[:mid]) + sum_columns(columns[mid:]) if mid else columns[0]
    )

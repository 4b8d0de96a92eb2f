"""Vectors of a table as exact whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, **kept: str) -> DataFrame:
    """(id, vector) of the rows whose vector is whole, and further columns under the names given in ``kept``.

    Left out are null vectors and those that hold a null or non-finite component.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                        *(F.col(source).alias(name) for name, source in kept.items()))
    return rows.filter("forall(vector, x -> x is not null and abs(x) < double('infinity'))")


def whole_numbers(vectors: pa.Array, scale: int, limit: int) -> np.ndarray:
    """floor(``scale`` * x) of every component, one row per vector; beyond ``limit`` it is an error."""
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    numbers = np.floor(flat * scale)
    if len(numbers) and np.abs(numbers).max() > limit:
        raise ValueError(f"a vector component is larger than {limit / scale:g}")
    return numbers.astype(np.int64).reshape(len(vectors), len(flat) // max(len(vectors), 1))

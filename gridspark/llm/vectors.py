"""Shared helpers for embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.operators.latest import top_n_per_key


def is_valid_vector(vector: Column) -> Column:
    """Return whether the vector is non-null, non-zero and has only finite components."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(all_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def deduplicate_by_id(vectors: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `vec_id` and `columns`, keeping the row that sorts highest for each non-null id."""
    non_null_df = vectors.select(F.col("vec_id").cast("long"), *columns).filter(
        "vec_id IS NOT NULL"
    )
    return top_n_per_key(non_null_df, ["vec_id"], non_null_df.columns[1:])


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def random_rotation(dimensions: int, rng: np.random.Generator) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    q, r = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))

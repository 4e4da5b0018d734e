"""Int8 quantisation of vector directions, with a bound on the angular error."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from halfstar.llm.batches import to_padded_matrix

MAX_QUANTISATION_LEVEL = 127


def encode_vector(vector: Column | str) -> Column:
    """Quantise a column of finite, non-zero vectors to binary codes."""
    return arrow_udf(encode, "binary")(vector)


def encode(vectors: pa.Array) -> pa.Array:
    """Scale each vector to the int8 range, round it and strip trailing zeros."""
    dim = pc.max(pc.list_value_length(vectors)).as_py() or 1
    values = to_padded_matrix(vectors, dim).astype(float)
    quantised = np.rint(
        values / np.abs(values).max(axis=1, keepdims=True) * MAX_QUANTISATION_LEVEL
    )
    return pa.array(
        quantised.astype(np.int8).view(f"S{dim}").ravel().tolist(), pa.binary()
    )


def decode(codes: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Decode binary codes into float32 unit vectors."""
    padded = np.array(codes.to_numpy(zero_copy_only=False), f"S{dim}")
    quantised = padded.view(np.int8).reshape(-1, dim).astype(np.float32)
    return quantised / np.linalg.norm(quantised, axis=1, keepdims=True)


def max_angular_error(unit_vectors: np.ndarray) -> float:
    """Return an upper bound on the angle between any of these decoded vectors and its original.

    Rounding changes each component by at most half a quantisation step.
    """
    step = float(np.abs(unit_vectors).max()) / MAX_QUANTISATION_LEVEL
    return math.asin(min(step / 2 * math.sqrt(unit_vectors.shape[1]), 1))

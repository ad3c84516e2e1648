"""Vector columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for a vector that has components, all of them finite numbers."""
    values = F.col(vector)
    return F.coalesce((F.size(values) > 0) & ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))),
                      F.lit(False))


def matrix(blobs: pd.Series, dtype: str = "<f8") -> np.ndarray:
    """One row per binary value; all must have the same length."""
    return np.frombuffer(b"".join(blobs), dtype).reshape(len(blobs), -1)

"""Pick the labelled documents that a model is fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a model is fitted on.
SAMPLE_ROWS = 20_000


def sample_labels(labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, quality`` of at most ``sample_rows`` rows labelled 0 or 1, picked by a hash of their id."""
    return (labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

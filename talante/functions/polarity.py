"""Positive and negative labels used by reports. The classifier itself is label-agnostic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positivo"
NEGATIVE = "negativo"


def predicted(label: str) -> Column:
    """Check whether `predicted_label` exactly matches `label`."""
    return F.col("predicted_label") == label

"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_ROWS = 50


def labelled_sample(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, rows: int, sizes: dict | None = None) -> DataFrame:
    """text and label of about ``rows`` random documents with a label, or of all if there
    are fewer. Labels are sampled before they are joined, so no text is shuffled. Documents
    without an id cannot have a label. With ``sizes``, the number of labelled rows by label, every
    label gets an equal part of the rows, and LEAST_ROWS at least if it has them."""
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("__labelled"), F.col(label_column).alias("label")
    )
    if sizes:
        part = max(LEAST_ROWS, rows / len(sizes))
        picked = known.sampleBy("label", {label: min(1.0, part / n) for label, n in sizes.items()}, seed=1)
    else:
        picked = known.sample(min(1.0, rows / max(1, known.count())), seed=1)
    texts = docs.select(F.col(id_column).alias("__id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), F.col("__id") == F.col("__labelled")).select("text", "label")


def binary(labels: DataFrame, label_column: str) -> DataFrame:
    """The rows whose label is 0 or 1."""
    return labels.where(F.col(label_column).isin(0, 1))

"""Choosing labelled rows and fitting logistic models on them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rcflow.llm.staging import staged


def third_of_ids(id_col: str | Column) -> Column:
    """0, 1 or 2 by the CRC-32 of the id's digits; a null id has 0."""
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 3, F.lit(0))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """``rows``, or about ``most`` of them chosen by the hash of ``key`` if there are more.

    Only ``key`` and what chose the rows so far is read to count them.
    """
    share = min(1.0, most / max(1, rows.select(key).count()))
    return rows if share == 1 else rows.where(F.xxhash64(F.lit(11), key) / 2.0**64 + 0.5 < share)


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with their 0 or 1 from ``labels``: all labelled ones or, if there are more, about ``most`` of them.

    An id with several labels has the greatest. As the ids chosen are so few,
    they are sent to the documents, and the result is written once.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(id_col).agg(F.max(label_col).alias(label_col))
    chosen = staged(bounded_sample(known, id_col, most), "labels")
    docs = docs.drop(label_col) if label_col in docs.columns else docs
    return staged(docs.join(F.broadcast(chosen), id_col), "labelled")


def fit_logistic(rows: DataFrame, features: str | Column, label: str, penalty: float = 1e-4,
                 iterations: int = 50, least: Sequence[float] | None = None) -> tuple[float, np.ndarray] | None:
    """(intercept, weights) for the chance that ``label`` is 1; None unless both labels occur.

    ``features`` is a column of vectors or of arrays of doubles. No weight is
    below its number in ``least``, if that is given.
    """
    features = F.col(features) if isinstance(features, str) else features
    table = rows.select(features.alias("features"), F.col(label).cast("double").alias("label")).where("label in (0, 1)")
    if dict(table.dtypes)["features"] != "vector":
        table = table.withColumn("features", array_to_vector("features"))
    table = table.cache()
    try:
        if table.select("label").distinct().count() < 2:
            return None
        fit = LogisticRegression(regParam=penalty, maxIter=iterations, standardization=False)
        if least is not None:
            fit.setLowerBoundsOnCoefficients(Matrices.dense(1, len(least), list(least)))
        model = fit.fit(table)
        weights = model.coefficients.toArray()
        # The weight of a feature that never varies is 0, whatever its bound.
        return float(model.intercept), weights if least is None else np.maximum(weights, least)
    finally:
        table.unpersist()

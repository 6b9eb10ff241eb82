"""Labelled documents for fitting the text classifiers.

A classifier is fitted on the driver, in numpy, on a sample whose size is a
parameter; every document is then scored on the executors. The sample is drawn
by a hash of the id, so a rerun fits the same model.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on, at most.
FIT_DOCUMENTS = 8_000
#: Longer documents are left out of the fit (never out of the scoring).
FIT_CHARACTERS = 50_000


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number from the id's text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def fit_sample(docs: DataFrame, labels: DataFrame, label: str, use: Column,
               size: int = FIT_DOCUMENTS, most_characters: int = FIT_CHARACTERS) -> pd.DataFrame:
    """Up to ``size`` rows (text, label) whose id passes ``use`` and whose
    label and text are not null. Ids are drawn first, from the narrow label
    table, so texts outside the sample are never moved."""
    labels = labels.select(F.col("doc_id").alias("_id"), F.col(label).alias("label"))
    drawn = (labels.where(use & F.col("label").isNotNull()).dropDuplicates(["_id"])
             .orderBy(F.xxhash64("_id"), "_id").limit(size))
    texts = docs.select("doc_id", "text").where(F.length("text") <= most_characters)
    sample = texts.join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).select("_id", "text", "label").toPandas()
    return sample.sort_values("_id", kind="stable", ignore_index=True)[["text", "label"]]

"""From raw documents to packed training windows.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes
what a stage returns as Parquet under the session's shared checkpoint folder and
reads it back for the next, so a lost executor repeats one stage at most. All
stages but the last keep the columns of ``documents``.

Defined results for odd input: null and empty texts are documents like others, and
end as a window piece that holds only the end mark if their quality score keeps them;
stages that choose among documents do so by id, so documents without an id are left
out there, and rows that share an id are kept or dropped together; empty tables give
an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearframe.llm.decontamination import find_benchmark_passages, is_contaminated
from wearframe.llm.near_duplicates import near_duplicate_components
from wearframe.llm.packing import pack_documents
from wearframe.llm.personal_data import mask_personal_data
from wearframe.llm.quality import fit_quality_model
from wearframe.llm.toxicity import score_texts
from wearframe.sources.sinks import checkpoint
from wearframe.sources.tables import read_table

#: Documents that score less are rejected.
LEAST_QUALITY = 0.3


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = score_texts(docs, fit_quality_model(docs, read_table(spark, data_dir, "labels")))
    return _keep(docs, scores.where(F.col("score") >= LEAST_QUALITY))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return _keep(docs, near_duplicate_components(docs).where("doc_id = component_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold too much benchmark text."""
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return _keep(docs, found.where(~is_contaminated(F.col("n_hit"), F.col("n_words"))))


def mask_people(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data in the texts that are left."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in windows of 2,048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("personal_data", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, data_dir))
    return docs

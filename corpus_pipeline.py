"""From raw documents to packed training sequences.

``run`` applies the stages of ``STAGES`` to the documents table in order.  Each
stage gets what the one before kept, read back from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import decontamination, exact_duplicates, near_duplicates, packing, quality
from feedline.llm.jobs import ACCEPTED_SCORE
from feedline.llm.tables import documents_table
from feedline.llm.tokens import read_tokenizer
from feedline.session import read_table
from feedline.sinks.tables import save_table


def accepted_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    described = quality.describe_texts(docs)
    model = quality.fit_on_labels(described, read_table(spark, tables_dir, "labels"))
    scored = quality.score_texts(described, model, id_col="_rejected")
    return docs.join(scored.where(F.col("score") < ACCEPTED_SCORE).select("_rejected"), docs["doc_id"] == F.col("_rejected"), "left_anti")


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_duplicates.drop_exact_duplicates(docs)


def one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids in sequences of at most 2048."""
    return packing.pack_documents(docs, read_tokenizer(), capacity=2048, end_id=1)


STAGES = [
    ("quality", accepted_quality),
    ("exact_duplicates", one_of_each_text),
    ("near_duplicates", one_of_each_class),
    ("decontamination", without_benchmark_texts),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents_table(spark, tables_dir)
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, tables_dir), name)
    return docs

"""From raw documents to training sequences, stage by stage.

Every stage is a function of ``(spark, docs, data_dir)``. Its result is written
as Parquet and read again as the documents of the next stage, so a stage can be
run again by itself and no lost executor costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm.attention import above_quality, fit_quality
from pricelab.llm.common import staged
from pricelab.llm.packing import packed_pieces
from pricelab.llm.phrases import texts_without_repeats
from pricelab.llm.rules import without_failing
from pricelab.llm.simhash import one_of_each_group
from pricelab.sources.tables import read_table


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier scores below one half."""
    return above_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the current policy."""
    return without_failing(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(spark, docs, shingle=3, max_bits=2)


def repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 256 bytes that occur more than once from the texts; a
    passage of 50 words is longer."""
    cut = texts_without_repeats(spark, docs, length=256)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into training sequences of one document each."""
    return packed_pieces(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated text", repeated_text),
    ("sequences", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(spark, stage(spark, docs, data_dir), "pipeline")
    return STAGES[-1][1](spark, docs, data_dir)

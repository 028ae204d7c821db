"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of exported tables. Its
output is written as Parquet to the shared scratch space and read back by the next stage, so losing
an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from assayline.llm import (
    decontamination,
    near_duplicates,
    packing,
    quality,
    queries,
    repeats,
)
from assayline.session import Scratch, materialize


def keep_clean_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rates more likely junk or toxic than clean."""
    return quality.filter_by_quality(
        docs, queries.train_quality_model(spark, sf_dir), queries.CLEAN
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more, keeping the first occurrence."""
    return repeats.remove_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return decontamination.decontaminate(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks, with their IDs, into sequences."""
    limits = queries.SEQUENCE_LIMITS
    return packing.pack_examples(docs, queries.TOKENIZER_FILE, queries.END_ID, limits)


STAGES = [
    ("quality_classifier", keep_clean_prose),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (final_name, final_stage) = STAGES
    with Scratch(spark, "stages") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)

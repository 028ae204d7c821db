"""Queries that run each corpus operator with production settings on a directory of exported tables.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm import (
    decontamination,
    language_model,
    near_duplicates,
    packing,
    quality,
    repeats,
    sharding,
    url_filter,
    vector_search,
    warc,
)
from assayline.llm.columns import fingerprint, text_or_empty, remove_byte_spans
from assayline.session import new_scratch_path
from assayline.sources.export import get_table_path

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

# Training data quality grades, from worst to best. TOXIC must be the lowest: as a middle grade,
# texts with many toxic terms would overshoot it, forcing each term's weight to be small.
TOXIC, JUNK, CLEAN = range(3)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LIMITS = packing.SequenceLimits(
    tokens=2048, segments=128, loss_tokens=2048, padding=8
)
SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Grade each document by its worst label.

    The grade is null if either label is null and neither marks the document as toxic or junk.
    """
    grade = (
        F.when(F.col("toxic") == 1, TOXIC)
        .when(F.col("quality") == 0, JUNK)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.OrdinalModel:
    """Train the three-grade quality model on the labelled documents."""
    ratings = labels_to_grades(read_table(spark, data_dir, "labels"))
    return quality.fit_ordinal_model(read_table(spark, data_dir, "documents"), ratings)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its own URL rule, falling back to block rules on its aliases."""
    rules = url_filter.create_rules_df(spark, URL_RULES)
    return url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for every 100th vector."""
    vectors = vector_search.quantise(
        read_table(spark, data_dir, "embeddings"), scale=1024
    )
    query_vectors = vectors.filter(F.col("vec_id") % 100 == 0)
    return vector_search.search_top_k(
        vector_search.build_index(vectors), query_vectors, k=10
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and ``keep`` flag."""
    docs = read_table(spark, data_dir, "documents")
    graded = quality.grade_documents(docs, train_quality_model(spark, data_dir), CLEAN)
    return graded.select("doc_id", "expected_grade", "tail_probability", "keep")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(
        docs, benchmark, window=13, percent=5
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_examples(docs, TOKENIZER_FILE, END_ID, SEQUENCE_LIMITS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, identified by its lowest id."""
    return near_duplicates.find_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on an 80% split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), held_out
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, colocating identical texts."""
    text = text_or_empty()
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        fingerprint(text).alias("content"),
    )
    return sharding.assign_shards(docs, "content", "size", SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``folder`` and read them back, dropping the payload."""
    folder = folder or new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), folder, revisit_bytes=1000
    )
    return warc.extract_pages(warc.read_archives(spark, folder)).drop("payload")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal counts and a checksum."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", text_or_empty().alias("text")
    )
    docs_with_spans = repeats.find_repeats(docs, length=100)
    docs_with_spans = docs_with_spans.withColumn(
        "kept", remove_byte_spans(F.col("text"), F.col("spans"))
    )
    num_bytes = F.octet_length("text").cast("long")
    return docs_with_spans.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

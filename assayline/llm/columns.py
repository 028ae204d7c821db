"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.texts import iter_row_slices

# Half-open ranges of zero-based UTF-8 byte offsets: sorted, non-overlapping and non-adjacent.
SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def fingerprint(text: Column) -> Column:
    """Return the binary SHA-256 digest of a text, for exact matching."""
    return F.unhex(F.sha2(text, 256))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def positional_column_names(df: DataFrame, *preserved_cols: str) -> list[str]:
    """Name all columns except ``preserved_cols`` by position to avoid collisions with outputs."""
    return [
        name if name in preserved_cols else f"_{i}" for i, name in enumerate(df.columns)
    ]


def flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def batched_arrow_udf(
    func: Callable[..., pa.Array], schema: str, max_bytes: int, max_rows: int = 2**20
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on bounded batches, sized by the first argument."""

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        slices = iter_row_slices(columns[0], max_bytes, max_rows)
        return pa.concat_arrays(
            [func(*[column[rows] for column in columns]) for rows in slices]
        )

    # Mark as nondeterministic so that Spark doesn't inline the UDF into a filter and run it twice.
    return F.arrow_udf(apply_in_batches, schema).asNondeterministic()


def remove_byte_spans(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes outside ``spans``; ``whole_characters`` keeps partly covered characters."""

    def remove_spans(data: Column) -> Column:
        span_starts = spans["start"]
        span_stops = spans["stop"]
        if whole_characters:
            span_starts = F.transform(
                span_starts, lambda pos: _align_to_char_boundary(data, pos, 1)
            )
            span_stops = F.transform(
                span_stops, lambda pos: _align_to_char_boundary(data, pos, -1)
            )
            span_stops = F.zip_with(
                span_starts, span_stops, lambda a, b: F.greatest(a, b)
            )
        starts = F.array_prepend(span_stops, F.lit(0).cast("long"))
        stops = F.array_append(span_starts, F.length(data).cast("long"))
        segments = F.zip_with(
            starts, stops, lambda a, b: F.substring(data, a + 1, b - a)
        )
        return F.array_join(segments.cast("array<string>"), "").cast("binary")

    # Bind the bytes to a lambda argument so they are copied once instead of once per span.
    return F.transform(F.array(text.cast("binary")), remove_spans)[0]


def remove_document_spans(docs_df: DataFrame, spans: Column) -> DataFrame:
    """Remove ``spans`` from each ``text`` and update ``n_chars`` if that column exists.

    Partially covered characters are preserved. Documents whose entire text is removed are
    dropped. Documents without spans are unchanged, even if their text is null or empty.
    """
    cleaned_text = remove_byte_spans(F.col("text"), spans, whole_characters=True).cast(
        "string"
    )
    num_bytes = F.octet_length("text")
    is_fully_covered = F.exists(
        spans, lambda span: span["stop"] - span["start"] == num_bytes
    )
    docs_df = docs_df.filter(~is_fully_covered).withColumn(
        "text", F.when(F.size(spans) > 0, cleaned_text).otherwise(F.col("text"))
    )
    if "n_chars" not in docs_df.columns:
        return docs_df
    num_chars = F.length("text").cast(docs_df.schema["n_chars"].dataType)
    return docs_df.withColumn(
        "n_chars", F.when(F.size(spans) > 0, num_chars).otherwise(F.col("n_chars"))
    )


def _align_to_char_boundary(data: Column, position: Column, step: int) -> Column:
    """Align a byte offset by skipping up to three UTF-8 continuation bytes (0x80 to 0xBF)."""
    aligned = position + 3 * step
    for candidate in (position + 2 * step, position + step, position):
        is_continuation = F.substring(data, candidate + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        aligned = F.when(is_continuation, aligned).otherwise(candidate)
    return aligned

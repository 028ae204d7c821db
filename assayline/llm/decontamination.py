"""Detect benchmark contamination in training documents, using one FM-index per shard.

Each task splits its documents into shards, indexes each shard's words, and searches the index for
the benchmark's n-grams. The corpus is read once and never shuffled.
"""

from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import sum_or_zero
from assayline.llm.arrays import (
    build_list_array,
    merge_spans_per_list,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    mark_run_starts,
    build_struct_array,
    sum_by,
)
from assayline.llm.columns import (
    SPANS_SCHEMA,
    remove_document_spans,
    positional_column_names,
    batched_arrow_udf,
    unique_column_name,
    flatten_struct,
)
from assayline.llm.fm_index import FMIndex
from assayline.llm.texts import ALPHANUMERIC_SPLIT_TABLE, WordSpans, split_words
from assayline.session import materialize

_CONTAMINATION_SCHEMA = (
    f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: {SPANS_SCHEMA},"
    " contaminated: boolean>"
)
_DOCUMENT_END, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    shard_bytes: int = 2 * 2**20,
    benchmark_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``window`` consecutive words of an item, or all words of a shorter item. The added columns are
    ``n_words``; ``n_hit``, the number of words covered by a matching n-gram; ``item_ids``, the
    matched item ids as sorted strings; ``spans``, the byte range of each run of matched words; and
    ``contaminated``, true if at least one word and at least ``percent`` percent of all words match.

    The benchmark's size is computed first, and it is broadcast in chunks of about
    ``benchmark_bytes``. Each additional chunk costs another pass over the corpus. Neither
    ``shard_bytes`` nor ``benchmark_bytes`` affects the result.

    Null texts have no words. Each row is evaluated independently, regardless of its id. Duplicate
    item ids are reported once; an item with a null id still matches but is omitted from
    ``item_ids``. Input columns are preserved unless an added column has the same name.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    total_bytes = items.agg(
        sum_or_zero(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_chunks = max(ceil(total_bytes / benchmark_bytes), 1)

    result_col = unique_column_name(docs, "found")
    docs = docs.withColumn(
        result_col,
        F.from_json(F.lit('{"item_ids": [], "spans": []}'), _CONTAMINATION_SCHEMA),
    )
    for chunk in range(num_chunks):
        if chunk:
            docs = materialize(docs, "contamination")
        chunk_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_chunks) == chunk
        )
        phrases = _Phrases.of(chunk_items.toArrow(), window)
        broadcast_phrases = docs.sparkSession.sparkContext.broadcast(tuple(phrases))
        search_udf = batched_arrow_udf(
            partial(_search_shard, broadcast_phrases, percent),
            _CONTAMINATION_SCHEMA,
            shard_bytes,
        )
        docs = docs.withColumn(
            result_col,
            search_udf("text", f"{result_col}.spans", f"{result_col}.item_ids"),
        )
    return flatten_struct(docs, F.col(result_col)).drop(result_col)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, cut_other_spans: bool = False, **options: int
) -> DataFrame:
    """Drop contaminated documents. ``options`` are passed to :func:`find_contamination`.

    The remaining documents are returned unchanged, unless ``cut_other_spans`` is set. In that case
    their matched spans, which fell below the contamination threshold, are removed from the text.
    """
    column_names = positional_column_names(docs, "text", "n_chars")
    clean_docs = find_contamination(
        docs.toDF(*column_names), benchmark, **options
    ).filter("NOT contaminated")
    if cut_other_spans:
        clean_docs = remove_document_spans(clean_docs, F.col("spans"))
    return clean_docs.select(*column_names).toDF(*docs.columns)


class _Phrases(NamedTuple):
    """The n-grams of a set of benchmark items, stored as ranges over the items' words."""

    ids: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    stops: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words = split_words(items["text"], ALPHANUMERIC_SPLIT_TABLE)
        lengths = np.minimum(words.counts, window)
        ngram_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_indices = lengths_to_parent_indices(ngram_counts)
        starts = ranges(lengths_to_offsets(words.counts)[:-1], ngram_counts)
        columns = (
            column.astype(np.int32)
            for column in (starts, starts + lengths[item_indices], item_indices)
        )
        return cls(*words.numbered(), *columns, items["item_id"].combine_chunks())


def _search_shard(
    shared: Broadcast,
    percent: int,
    texts: pa.Array,
    known_spans: pa.Array,
    known_items: pa.Array,
) -> pa.StructArray:
    """Search one shard and merge the matches with those from earlier benchmark chunks."""
    words = split_words(texts, ALPHANUMERIC_SPLIT_TABLE)
    starts, stops, matches = _find_occurrences(words, _Phrases(*shared.value))

    text_starts = words.text_offsets[pc.list_parent_indices(known_spans).to_numpy()]
    known_starts, known_stops = (
        field.to_numpy() for field in known_spans.flatten().flatten()
    )
    starts = np.append(
        starts, np.searchsorted(words.starts, text_starts + known_starts)
    )
    stops = np.append(stops, np.searchsorted(words.starts, text_starts + known_stops))
    doc_indices, starts, stops = merge_spans_per_list(
        lengths_to_offsets(words.counts), starts, stops
    )
    hit_counts = sum_by(doc_indices, stops - starts, len(texts)).astype(np.int64)
    spans = build_struct_array(
        start=words.starts[starts] - words.text_offsets[doc_indices],
        stop=words.stops[stops - 1] - words.text_offsets[doc_indices],
    )

    known_matches = pa.table(
        [pc.list_parent_indices(known_items), known_items.flatten()], matches.schema
    )
    matches = pa.concat_tables([matches, known_matches]).group_by(
        matches.column_names, use_threads=False
    )
    matches = matches.aggregate([]).sort_by(
        [("document", "ascending"), ("item", "ascending")]
    )
    item_ids = build_list_array(
        matches["document"].to_numpy(), matches["item"].combine_chunks(), len(texts)
    )
    return build_struct_array(
        n_words=words.counts,
        n_hit=hit_counts,
        item_ids=item_ids,
        spans=build_list_array(doc_indices, spans, len(texts)),
        contaminated=(hit_counts > 0) & (100 * hit_counts >= percent * words.counts),
    )


def _find_occurrences(
    words: WordSpans, phrases: _Phrases
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Return the word ranges of phrase matches in a shard, and the matched (document, item) pairs."""
    doc_ends = lengths_to_offsets(words.counts)[1:]
    word_ids, vocabulary = words.numbered()
    index = FMIndex(np.insert(word_ids + _FIRST_WORD, doc_ends, _DOCUMENT_END))

    symbol_lookup = np.full(len(phrases.vocabulary) + 1, -1)
    benchmark_word_ids = (
        pc.index_in(vocabulary, phrases.vocabulary).fill_null(-1).to_numpy()
    )
    symbol_lookup[benchmark_word_ids] = np.arange(len(benchmark_word_ids)) + _FIRST_WORD
    symbols = symbol_lookup[phrases.ids]
    oov_prefix_sum = lengths_to_offsets(symbols < 0)
    candidates = np.flatnonzero(
        oov_prefix_sum[phrases.starts] == oov_prefix_sum[phrases.stops]
    )
    low, high = index.search(
        symbols, phrases.starts[candidates], phrases.stops[candidates]
    )
    matched, low, high = candidates[low < high], low[low < high], high[low < high]

    # Deduplicate phrases by index row and length so that each is located only once.
    lengths = phrases.stops[matched] - phrases.starts[matched]
    _, unique_indices, phrase_ids = np.unique(
        low << 32 | lengths, return_index=True, return_inverse=True
    )
    counts = (high - low)[unique_indices]
    positions = index.locate(ranges(low[unique_indices], counts))
    hit_phrase_ids = lengths_to_parent_indices(counts)
    hit_doc_indices = np.searchsorted(doc_ends + np.arange(len(doc_ends)), positions)
    starts = positions - hit_doc_indices

    item_phrase_ids, phrase_items = _distinct_pairs(phrase_ids, phrases.items[matched])
    doc_indices, doc_phrase_ids = _distinct_pairs(hit_doc_indices, hit_phrase_ids)
    fan_out = np.bincount(item_phrase_ids, minlength=len(unique_indices))
    item_indices = phrase_items[
        ranges(lengths_to_offsets(fan_out)[doc_phrase_ids], fan_out[doc_phrase_ids])
    ]
    doc_indices, item_indices = _distinct_pairs(
        np.repeat(doc_indices, fan_out[doc_phrase_ids]), item_indices
    )
    doc_item_pairs = pa.table(
        {"document": doc_indices, "item": phrases.item_ids.take(item_indices)}
    ).drop_null()
    return starts, starts + lengths[unique_indices][hit_phrase_ids], doc_item_pairs


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    pairs = pairs[mark_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF

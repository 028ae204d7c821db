"""Filter documents by quality using ordinal regression.

The model is a cumulative-link regression (McCullagh, 1980). A single weight vector over hashed text
features gives a score s, and ordered thresholds t give P(grade >= g) = sigmoid(s - t[g]). Unlike
one classifier per grade, its probabilities are always consistent across grades, and unlike least
squares, it doesn't assume that grades are evenly spaced.

The features are word presence, the relative frequency of each word shape (such as ``Aaa,`` or
``AAA!!``), and lexical diversity.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.arrays import (
    build_list_array,
    mix_hash,
    lengths_to_parent_indices,
    mark_run_starts,
    build_struct_array,
    sum_by,
)
from assayline.llm.columns import batched_arrow_udf, flatten_struct
from assayline.llm.texts import ALPHANUMERIC_SPLIT_TABLE, split_words
from assayline.operators.skew import join_lookup
from assayline.session import Scratch

_HASH_BITS = 22
_SLICE_BYTES = 2**20
_FEATURES_SCHEMA = "slots array<int>, values array<float>"
_MODEL_SCHEMA = "grades array<double>, thresholds array<double>, slots array<long>, weights array<double>"

_LEARNING_RATE = 1.5
_MIN_EFFECT_SIZE = 0.15
_MIN_Z_SCORE = 2.5


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal regression model.

    ``grades`` is sorted ascending, with one threshold between each adjacent pair. ``slots`` holds
    the hashed feature indices for ``weights``; all other features have zero weight.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array, grade: float) -> pa.StructArray:
        """Return each text's expected grade and its probability of ``grade`` or higher."""
        rows, slots, values = _extract_features(texts)
        weights = np.append(self.weights, 0)[pd.Index(self.slots).get_indexer(slots)]
        scores = sum_by(rows, weights * values, len(texts))
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])[
            : len(self.grades) + 1
        ]
        probabilities = -np.diff(_sigmoid(scores[:, None] - cutpoints))
        null_mask = np.full(len(texts), not len(self.grades))
        return build_struct_array(
            expected_grade=pa.array(probabilities @ self.grades, mask=null_mask),
            tail_probability=pa.array(
                probabilities @ (self.grades >= grade), mask=null_mask
            ),
        )


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 20_000,
    max_values: int = 6_000_000,
    sparsity: float = 0.5,
    steps: int = 150,
) -> OrdinalModel:
    """Fit a model on the documents labelled in ``ratings`` (``doc_id``, numeric ``grade``).

    Training runs in a single task on a sample selected by id hash: at most ``max_rows`` whole
    documents with at most ``max_values`` feature values in total. ``sparsity`` is the L1 penalty.
    Ratings with a null id or a null or non-finite grade are ignored. Each distinct grade for a
    document is a separate training example.
    """
    grade = F.col("grade").cast("double")
    sample_order = [F.xxhash64("doc_id"), "doc_id", "grade"]
    valid_ratings = ratings.where(
        F.col("doc_id").isNotNull() & (F.abs(grade) < float("inf"))
    )
    valid_ratings = (
        valid_ratings.select("doc_id", grade)
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    features_udf = batched_arrow_udf(
        _extract_feature_lists, _FEATURES_SCHEMA, _SLICE_BYTES
    )
    with Scratch(docs.sparkSession, "ratings") as scratch:
        sampled_ratings = scratch.store(
            valid_ratings.orderBy(*sample_order).limit(max_rows)
        )
        sample = join_lookup(docs.select("doc_id", "text"), sampled_ratings, ["doc_id"])
        sample = scratch.store(
            flatten_struct(sample, features_udf("text")).drop("text")
        )
        sizes = sample.groupBy("doc_id", "grade").agg(
            F.sum(F.size("slots") + 1).alias("size")
        )
        sizes = sizes.orderBy(*sample_order).limit(max_rows)
        cumulative_sizes = sizes.withColumn(
            "used", F.sum("size").over(Window.orderBy(*sample_order))
        )
        sample = join_lookup(
            sample,
            cumulative_sizes.where(F.col("used") <= max_values),
            ["doc_id", "grade"],
        )
        examples = sample.repartition(1).sortWithinPartitions("used", "slots")
        model_rows = examples.mapInArrow(
            partial(_fit_partition, sparsity, steps), _MODEL_SCHEMA
        ).collect()
    return OrdinalModel(
        *map(np.array, model_rows[0] if model_rows else ([], [], [], []))
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, grade: float, confidence: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``grade`` or higher) and ``keep`` columns.

    ``keep`` is true if that probability is at least ``confidence``. Null text is scored as empty,
    and rows are scored independently, regardless of id. A model fitted on no examples returns null
    predictions and keeps every row. Existing columns are preserved unless a new one has the same
    name.
    """
    graded = flatten_struct(docs, _predict_grade(model, grade))
    return graded.withColumn(
        "keep", _meets_confidence(F.col("tail_probability"), confidence)
    )


def filter_by_quality(
    docs: DataFrame, model: OrdinalModel, grade: float, confidence: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`grade_documents` marks ``keep``, with the schema unchanged."""
    return docs.where(
        _meets_confidence(_predict_grade(model, grade)["tail_probability"], confidence)
    )


def _predict_grade(model: OrdinalModel, grade: float) -> Column:
    schema = "expected_grade double, tail_probability double"
    return batched_arrow_udf(
        lambda texts: model.predict(texts, grade), schema, _SLICE_BYTES
    )("text")


def _meets_confidence(probability: Column, confidence: float) -> Column:
    return F.coalesce(probability >= confidence, F.lit(True))


class _SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format."""

    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray


def _char_shape(byte: int) -> int:
    character = bytes([byte])
    if byte > 127 or character.islower():
        return ord("a")
    if character.isalnum():
        return ord("A" if character.isupper() else "0")
    return ord(" ") if character.isspace() else byte


_CHAR_SHAPE_TABLE = bytes(map(_char_shape, range(256)))


def _extract_features(texts: pa.Array) -> _SparseFeatures:
    words = split_words(texts, ALPHANUMERIC_SPLIT_TABLE)
    word_rows, word_slots, term_counts = _count_hashed_features(
        words.counts, words.hashes()
    )

    shapes = split_words(texts, _CHAR_SHAPE_TABLE)
    shape_ids, vocabulary = shapes.numbered()
    short_shapes = pc.replace_substring_regex(
        vocabulary, r"(a)a+|(AA)A+|(0)0+", r"\1\2\3"
    )
    shape_hashes = mix_hash(split_words(short_shapes, _CHAR_SHAPE_TABLE).hashes())[
        shape_ids
    ]
    shape_rows, shape_slots, shape_counts = _count_hashed_features(
        shapes.counts, shape_hashes
    )

    # Simpson index: the probability that two words in a text match, bucketed on a log2 scale.
    simpson_index = sum_by(word_rows, term_counts * (term_counts - 1.0), len(texts)) / (
        words.counts**2 + 1.0
    )
    diversity_slots = np.round(
        -np.log2(simpson_index + 1 / (words.counts**2 + 1.0))
    ).astype(np.int64)
    return _SparseFeatures(
        np.concatenate([word_rows, shape_rows, np.arange(len(texts))]),
        np.concatenate([word_slots, shape_slots, diversity_slots]).astype(np.int32),
        np.concatenate(
            [
                np.ones(len(term_counts)),
                np.sqrt(shape_counts / shapes.counts[shape_rows]),
                np.ones(len(texts)),
            ],
            dtype=np.float32,
        ),
    )


def _count_hashed_features(lengths: np.ndarray, hashes: np.ndarray) -> _SparseFeatures:
    """Count the hashes in each feature slot, per text."""
    slots = (hashes >> 64 - _HASH_BITS).view(np.int64)
    keys = np.sort(lengths_to_parent_indices(lengths) << _HASH_BITS | slots)
    run_starts = np.flatnonzero(mark_run_starts(keys))
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts]
    return _SparseFeatures(keys >> _HASH_BITS, keys & 2**_HASH_BITS - 1, counts)


def _extract_feature_lists(texts: pa.Array) -> pa.StructArray:
    rows, slots, values = _extract_features(texts)
    order = np.argsort(rows, kind="stable")
    return build_struct_array(
        slots=build_list_array(rows, slots[order], len(texts)),
        values=build_list_array(rows, values[order], len(texts)),
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _fit_partition(
    sparsity: float, steps: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = []
    for batch in batches:
        slots, values = batch["slots"], batch["values"]
        chunks.append(
            (batch["grade"], slots.value_lengths(), slots.flatten(), values.flatten())
        )
    ratings, lengths, slots, values = map(np.concatenate, zip(*chunks, strict=True))
    chunks.clear()
    rows = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    model = _fit(_SparseFeatures(rows, slots, values), ratings, sparsity, steps)
    yield pa.record_batch({name: [array] for name, array in vars(model).items()})


def _fit(
    features: _SparseFeatures, ratings: np.ndarray, sparsity: float, steps: int
) -> OrdinalModel:
    """Maximize the L1-penalized likelihood using proximal gradient updates with Adam step sizes."""
    grades, levels = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.empty(0), np.empty(0, np.int64), np.empty(0))
    slots, penalties = _screen_features(features, levels)
    slot_to_column = np.full(2**_HASH_BITS, -1, np.int32)
    slot_to_column[slots] = np.arange(len(slots))
    is_selected = slot_to_column[features.slots] >= 0
    rows = features.rows[is_selected]
    columns = slot_to_column[features.slots[is_selected]]
    values = features.values[is_selected]
    compute_scores = _build_sparse_matvec(rows, columns, values, len(levels))
    compute_weight_grad = _build_sparse_matvec(columns, rows, values, len(slots))

    # Parameterize the thresholds as the first threshold plus log gaps, so they stay ordered.
    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    parameters = np.concatenate(
        [
            np.zeros(len(slots)),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    weights, spacing = np.split(parameters, [len(slots)])
    penalties = np.append(sparsity * penalties, np.zeros(len(spacing)))
    first_moment = second_moment = np.zeros(len(parameters))
    for step in range(1, steps + 1):
        score_grad, threshold_grad = _compute_loss_gradients(
            compute_scores(weights), levels, _spacing_to_thresholds(spacing)
        )
        spacing_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(spacing[1:])
        )
        grad = np.append(compute_weight_grad(score_grad), spacing_grad)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            / np.sqrt(second_moment / (1 - 0.99**step) + 1e-9)
        )
        parameters -= step_size * first_moment
        parameters -= np.clip(parameters, -step_size * penalties, step_size * penalties)
    return OrdinalModel(
        grades,
        _spacing_to_thresholds(spacing),
        slots[weights != 0],
        weights[weights != 0],
    )


def _screen_features(
    features: _SparseFeatures, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots that clearly discriminate at some threshold, and an L1 penalty for each.

    As in the adaptive lasso, features with a weak marginal effect are penalized more. This stops
    the many common words in a long document from dominating its score.
    """

    def sum_by_slot(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(2**_HASH_BITS, np.float32)
        np.add.at(sums, features.slots, values)
        return sums

    sum_squares = sum_by_slot(features.values**2) + 1
    association = np.float32(0)
    for level in range(levels.max()):
        is_above = (levels > level).astype(np.float32)
        standardized = ((is_above - is_above.mean()) / is_above.std())[features.rows]
        association = np.maximum(
            association, np.abs(sum_by_slot(standardized * features.values))
        )
    effect_size = association / sum_squares
    slots = np.flatnonzero(
        (effect_size > _MIN_EFFECT_SIZE)
        & (effect_size * np.sqrt(sum_squares) > _MIN_Z_SCORE)
    )
    return slots, effect_size[slots] ** -2


def _build_sparse_matvec(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, num_rows: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that multiplies the given COO matrix by a vector."""
    order = np.argsort(rows, kind="stable")
    rows, columns, values = rows[order], columns[order].astype(np.intp), values[order]
    row_starts = np.flatnonzero(mark_run_starts(rows))

    def multiply(vector: np.ndarray) -> np.ndarray:
        product = np.zeros(num_rows)
        terms = vector.astype(np.float32).take(columns)
        product[rows[row_starts]] = np.add.reduceat(
            np.multiply(terms, values, out=terms), row_starts
        )
        return product

    return multiply


def _spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))


def _compute_loss_gradients(
    scores: np.ndarray, levels: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    prob_below = _sigmoid(cutpoints[levels] - scores)
    prob_above = _sigmoid(scores - cutpoints[levels + 1])
    gap_term = (1 / np.expm1(np.minimum(np.diff(cutpoints), 500)))[levels]
    cutpoint_grad = sum_by(levels, prob_below + gap_term, len(cutpoints))
    cutpoint_grad -= sum_by(levels + 1, prob_above + gap_term, len(cutpoints))
    return prob_above - prob_below, cutpoint_grad[1:-1]

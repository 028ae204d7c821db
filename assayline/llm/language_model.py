"""Score documents with a backoff n-gram model of the corpus, evaluated as a weighted automaton.

Every history seen in training is a state. Each observed n-gram is an arc from its history, and each
state has a failure arc to its next shorter history (Allauzen, Mohri and Roark, 2003). N-grams are
not pruned, so the full automaton is too large for one machine. Each block of documents therefore
builds only the part reachable from its own texts, using corpus-wide counts.

Smoothing interpolates with the shorter history h' of h:

    P(w | h) = (c(h w) + a(h) P(w | h')) / (c(h) + a(h)),    a(h) = prior * c(h) ** 0.7

As in Witten-Bell smoothing, a(h) grows with the number of distinct words that follow h. That number
is estimated with Heaps' law rather than counted, which saves a pass. The unigram probability is
(c(w) + 0.5) / (N + 0.5 (V + 1)), where all unknown words share one extra vocabulary entry.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.arrays import (
    combine_hashes,
    factorize_hashes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    sum_by,
)
from assayline.llm.blocks import (
    Blocks,
    decode_messages,
    encode_count_requests,
    decode_count_requests,
    aggregate_counts,
)
from assayline.llm.texts import WHITESPACE_SPLIT_TABLE, split_words

SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)

_HEAPS_EXPONENT = 0.7
_END_HASH = np.uint64(1)
_ROOT_STATE = 0
_LANES = 8192


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    prior: float = 8.0,
    key_bits: int = 42,
    block_bytes: int = 5 * 2**20,
) -> DataFrame:
    """Train on the documents for which ``held_out`` is not true, then score all documents.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Returns one
    ``SCORES_SCHEMA`` row per document: ``score`` is the log10 probability of its tokens under the
    model, ``base_score`` is the same under the unigram model, and ``n_known`` counts the tokens
    seen in training. Compare scores only among held-out documents, as the rest are training data.

    Words are counted by 64-bit hash. Longer n-grams are identified by ``key_bits`` bits within a
    bucket of about a million, so by default one in several million collides and shares a count.

    A null text is treated as empty and has only the end token. Rows with null or duplicate ids are
    trained on and scored as usual. Without training rows, every score is 0. Other columns are dropped.
    """
    if order < 1 or prior <= 0:
        raise ValueError("order must be at least 1 and prior must be positive")
    labelled_docs = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    blocks = Blocks.of(labelled_docs, block_bytes)
    spare_bits = max(0, 64 - key_bits - blocks.count.bit_length())
    requests = blocks.ask(
        partial(_request_ngram_counts, order, spare_bits, blocks.count)
    )
    bucket_sizes = requests.groupBy("target", "kind").applyInArrow(
        _compute_corpus_size, "n bigint, v bigint"
    )
    corpus_size = bucket_sizes.agg(
        F.struct(F.sum("n").alias("n"), F.sum("v").alias("v"))
    ).scalar()
    responses = aggregate_counts(requests, blocks.count).withColumn(
        "corpus", corpus_size
    )
    return blocks.receive(
        responses, partial(_score_block, order, spare_bits, prior), SCORES_SCHEMA
    )


class _Tokens(NamedTuple):
    """A block's documents as one token stream. The end token also serves as the start token."""

    ids: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> "_Tokens":
        words = split_words(docs["text"], WHITESPACE_SPLIT_TABLE)
        stream = np.insert(
            words.hashes(), lengths_to_offsets(words.counts)[1:], _END_HASH
        )
        hashes, ids = factorize_hashes(stream)
        return cls(ids, hashes, words.counts + 1)

    def ngrams(
        self, order: int, spare_bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct keys and the per-token key indices for each n-gram length.

        Each index identifies the n-gram that ends at that token, or is -1 if there is none.
        """
        yield self.hashes, self.ids
        position_in_doc = ranges(0, self.lengths)
        keys = token_hashes = self.hashes[self.ids]
        for length in range(2, order + 1):
            keys = combine_hashes(np.roll(keys, 1), token_hashes)
            has_full_history = position_in_doc >= length - 2
            ngram_ids = np.full(len(keys), -1, np.int32)
            distinct_keys, ngram_ids[has_full_history] = factorize_hashes(
                keys[has_full_history] >> spare_bits << spare_bits
            )
            yield distinct_keys, ngram_ids


class _NgramAutomaton:
    """The states and arcs reachable from one block. State ``i + 1`` is the block's n-gram ``i``."""

    def __init__(
        self,
        labels: np.ndarray,
        counts: np.ndarray,
        unigram_probs: np.ndarray,
        prior: float,
    ):
        self._labels = labels
        self._prior = prior
        self._end = labels[-1]
        word_ids = np.arange(len(unigram_probs))
        self._order = 1
        # The last entry of each list holds the highest-order arcs so far, which can be extended.
        self._arc_keys = [word_ids]
        self._probabilities = [unigram_probs]
        self._targets = [np.full(len(unigram_probs), _ROOT_STATE, np.int32)]
        self._failure_targets = [np.array([_ROOT_STATE], np.int32)]
        self._failure_shares = [np.ones(1)]
        self._index = labels
        self._counts = counts
        self._last_words = word_ids

    def extend(self, ngram_ids: np.ndarray, counts: np.ndarray) -> None:
        """Convert the highest-order n-grams into states and add arcs for the next order."""
        first_state = sum(map(len, self._failure_targets))
        states = first_state + np.arange(len(self._counts), dtype=np.int32)
        pseudocounts = self._prior * np.maximum(self._counts, 1) ** _HEAPS_EXPONENT
        totals = self._counts + pseudocounts
        self._failure_targets.append(self._targets[-1])
        self._failure_shares.append(pseudocounts / totals)
        # A history never extends back past the previous document's end token.
        is_history = (self._counts > 0) & (
            (self._last_words != self._end) | (self._order == 1)
        )
        self._targets[-1] = np.where(is_history, states, self._targets[-1])

        ngram_positions = np.empty(len(counts), np.int64)
        ngram_positions[ngram_ids[ngram_ids >= 0]] = np.flatnonzero(ngram_ids >= 0)
        history_ids = self._index[ngram_positions - 1]
        backoff_ids = self._index[ngram_positions]
        word_ids = self._labels[ngram_positions]
        smoothed_counts = (
            counts + pseudocounts[history_ids] * self._probabilities[-1][backoff_ids]
        )
        self._arc_keys.append(
            np.where(counts > 0, _arc_key(states[history_ids], word_ids), -1)
        )
        self._probabilities.append(smoothed_counts / totals[history_ids])
        self._targets.append(self._targets[-1][backoff_ids])
        self._index, self._counts, self._last_words = ngram_ids, counts, word_ids
        self._order += 1

    def traverse(self) -> np.ndarray:
        """Scan the block from left to right and return each token's log10 probability.

        The stream is split into lanes that are processed in lockstep. A state depends only on the
        last ``order - 1`` tokens, so each lane warms up its state by starting that many tokens early.
        """
        keys = np.concatenate(self._arc_keys)
        is_observed = keys >= 0
        arc_index = pd.Index(keys[is_observed])
        arc_weights = np.log10(np.concatenate(self._probabilities)[is_observed])
        arc_targets = np.concatenate(self._targets)[is_observed]
        failure_weights = np.log10(np.concatenate(self._failure_shares))
        failure_targets = np.concatenate(self._failure_targets)

        lane_length = max(-(-len(self._labels) // _LANES), 8 * self._order)
        lane_starts = np.arange(0, len(self._labels), lane_length)
        states = np.full(len(lane_starts), _ROOT_STATE, np.int32)
        log_probs = np.zeros((lane_length + self._order - 1, len(lane_starts)))
        for step, step_log_probs in enumerate(log_probs, 1 - self._order):
            word_ids = self._labels[(lane_starts + step) % len(self._labels)]
            lanes = np.arange(len(lane_starts))
            while len(lanes):
                arc_ids = arc_index.get_indexer(
                    _arc_key(states[lanes], word_ids[lanes])
                )
                matched, arc_ids, lanes = (
                    lanes[arc_ids >= 0],
                    arc_ids[arc_ids >= 0],
                    lanes[arc_ids < 0],
                )
                step_log_probs[matched] += arc_weights[arc_ids]
                states[matched] = arc_targets[arc_ids]
                step_log_probs[lanes] += failure_weights[states[lanes]]
                states[lanes] = failure_targets[states[lanes]]
        return log_probs[self._order - 1 :].T.ravel()[: len(self._labels)]


def _arc_key(states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | word_ids


def _request_ngram_counts(
    order: int, spare_bits: int, buckets: int, block: int, docs: pa.Table
) -> pa.Table:
    tokens = _Tokens.of(docs)
    is_training = np.repeat(~docs["held_out"].to_numpy(), tokens.lengths)
    requests = []
    for length, (keys, ngram_ids) in enumerate(tokens.ngrams(order, spare_bits), 1):
        counts = np.bincount(
            ngram_ids[is_training & (ngram_ids >= 0)], minlength=len(keys)
        )
        requests.append(
            encode_count_requests(keys, counts, block, buckets, kind=length)
        )
    return pa.concat_tables(requests)


def _compute_corpus_size(cells: pa.Table) -> pa.Table:
    """Return one bucket's training token count (``n``) and vocabulary size (``v``)."""
    word_hashes, counts, _ = decode_count_requests(cells, kind=1)
    return pa.table(
        {"n": [int(counts.sum())], "v": [len(pd.unique(word_hashes[counts > 0]))]}
    )


def _score_block(
    order: int,
    spare_bits: int,
    prior: float,
    block: int,
    docs: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    tokens = _Tokens.of(docs)
    corpus_size = answers["corpus"][0].as_py()
    word_counts, _ = decode_messages(answers, np.int64, kind=1)
    unigram_probs = (word_counts + 0.5) / (
        corpus_size["n"] + 0.5 * (corpus_size["v"] + 1)
    )
    automaton = _NgramAutomaton(tokens.ids, word_counts, unigram_probs, prior)
    for length, (_, ngram_ids) in enumerate(tokens.ngrams(order, spare_bits), 1):
        if length > 1:
            automaton.extend(
                ngram_ids, decode_messages(answers, np.int64, kind=length)[0]
            )

    sum_per_document = partial(
        sum_by, lengths_to_parent_indices(tokens.lengths), count=len(docs)
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "held_out": docs["held_out"],
            "n_tokens": tokens.lengths,
            "n_known": sum_per_document((word_counts > 0)[tokens.ids]).astype(np.int64),
            "train_tokens": np.full(len(docs), corpus_size["n"]),
            "base_score": sum_per_document(np.log10(unigram_probs)[tokens.ids]),
            "score": sum_per_document(automaton.traverse()),
        }
    )

from collections import Counter
from math import log10
from random import Random

import pytest
from pyspark.sql import functions as F

from assayline.llm import queries
from assayline.llm.language_model import score_documents
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import documents, with_conflicting_columns

END = b""


class ReferenceModel:
    """Recursive, dictionary-based reference implementation of the n-gram language model."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter()
        self.histories = Counter()
        for text in texts:
            for history, word in self.events(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:], word] += 1
                    self.histories[history[start:]] += 1
        self.vocabulary = [word for history, word in self.counts if not history]

    def events(self, text):
        tokens = (END, *(text or "").encode().lower().split(), END)
        return [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, word):
        count = self.counts[history, word]
        total = self.histories[history]
        if not history:
            return (count + 0.5) / (total + 0.5 * (len(self.vocabulary) + 1))
        weight = 8 * max(total, 1) ** 0.7
        return (count + weight * self.probability(history[1:], word)) / (total + weight)

    def figures(self, text):
        ngrams = self.events(text)
        return (
            len(ngrams),
            sum(self.counts[(), word] > 0 for _, word in ngrams),
            self.histories[()],
            sum(log10(self.probability((), word)) for _, word in ngrams),
            sum(log10(self.probability(*ngram)) for ngram in ngrams),
        )


def generate_synthetic_rows():
    rng = Random(0)
    vocabulary = ["the", "The", "of", "É", "é", "a\u00a0b", *map(str, range(80))]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    lengths = [*rng.choices(range(1, 40), k=150), 9000]
    texts = [" ".join(rng.choices(vocabulary, weights, k=length)) for length in lengths]
    texts = [None, "never seen the of", "", " \t\x0b", "the\nof\r\nthe", *texts]
    return [*enumerate(texts), (None, "the of"), (7, "of"), (7, "of")]


@pytest.mark.usefixtures("early_relays")
@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 10**6), (3, 10**6), (3, 3000), (5, 9000)]
)
def test_scores_match_reference_model(spark, order, block_bytes):
    rows = generate_synthetic_rows()
    held_out_mask = [doc_id is not None and doc_id % 3 == 1 for doc_id, _ in rows]
    model = ReferenceModel(
        [text for (_, text), held_out in zip(rows, held_out_mask) if not held_out],
        order,
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    scores_df = score_documents(
        docs_df, F.col("doc_id") % 3 == 1, order, block_bytes=block_bytes
    )
    expected = [
        (doc_id, held_out, *model.figures(text))
        for (doc_id, text), held_out in zip(rows, held_out_mask)
    ]
    assert_same_rows(collect_rows(scores_df), expected)


def test_probabilities_sum_to_one_for_each_history():
    model = ReferenceModel([text for _, text in generate_synthetic_rows()], order=3)
    for history in [(), (END,), (END, b"the"), (b"of", b"the"), (b"unknown", b"7")]:
        total = sum(
            model.probability(history, word) for word in [*model.vocabulary, b"unknown"]
        )
        assert total == pytest.approx(1)


def test_scores_are_zero_without_training_rows(spark):
    scores_df = score_documents(documents(spark, [(1, "a b")]), F.lit(True))
    assert collect_rows(scores_df) == [(1, True, 3, 0, 0, 0.0, 0.0)]


def test_ngram_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    scores_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    above_baseline = [
        score > base_score
        for score, base_score in collect_rows(scores_df, "score", "base_score")
    ]
    assert sum(above_baseline) > 0.8 * len(above_baseline) > 100

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayline.llm import quality, queries
from tests.helpers import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

MARKER_WORD_BY_SCORE = {1.0: "dismal", 2.0: "plain", 4.0: "decent", 5.0: "superb"}


def ratings(spark, rows):
    return table(spark, "doc_id bigint, grade double", rows)


def test_loss_gradients_match_finite_differences():
    levels = np.array([0, 1, 2, 3, 1])
    params = np.array([0.3, -1.0, 2.0, 0.5, 4.0, -1.0, 0.2, 1.5])

    def compute_loss(params):
        thresholds = np.array([-np.inf, *params[5:], np.inf])
        tail_probs = 1 / (1 + np.exp(thresholds[[levels, levels + 1]] - params[:5]))
        return -np.log(tail_probs[0] - tail_probs[1]).sum()

    expected = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(8)
    ]
    gradients = np.concatenate(
        quality._compute_loss_gradients(params[:5], levels, params[5:])
    )
    assert gradients == pytest.approx(expected, abs=1e-6)


def test_ordinal_model_learns_four_grades_from_bounded_sample(spark):
    grades = Random(0).choices(list(MARKER_WORD_BY_SCORE), k=700)
    rows = [
        (n, f"{prose(n, 20)} {MARKER_WORD_BY_SCORE[grade]}")
        for n, grade in enumerate(grades)
    ]
    invalid_ratings = [(None, 1.0), (1, None), (2, math.nan), (9999, 77.0)]
    ratings_df = ratings(spark, [*enumerate(grades[:600]), *invalid_ratings] * 2)
    model = quality.fit_ordinal_model(
        documents(spark, rows), ratings_df, 500, max_values=10_000
    )
    assert (
        model.grades.tolist() == list(MARKER_WORD_BY_SCORE)
        and (np.diff(model.thresholds) > 0).all()
    )

    held_out_df = with_conflicting_columns(documents(spark, rows[600:]))
    graded_df = quality.grade_documents(held_out_df, model, grade=4)
    for doc_id, expected_grade, keep in collect_rows(
        graded_df, "doc_id", "expected_grade", "keep"
    ):
        assert expected_grade == pytest.approx(grades[doc_id], abs=0.4)
        assert keep == (grades[doc_id] >= 4)
    expected_rows = [
        (*row, *CONFLICTING_COLUMNS) for row in rows[600:] if grades[row[0]] >= 4
    ]
    assert (
        collect_rows(quality.filter_by_quality(held_out_df, model, grade=4))
        == expected_rows
    )

    edge_cases_df = documents(spark, [(None, None), (1, ""), (1, ""), (2, "x" * 10**6)])
    graded_df = quality.grade_documents(edge_cases_df, model, grade=4)
    null_prob, empty_prob, duplicate_prob, long_prob = (
        row[1] for row in collect_rows(graded_df, "doc_id", "tail_probability")
    )
    assert null_prob == empty_prob == duplicate_prob and 0 <= long_prob <= 1


@pytest.mark.parametrize(
    ("rated", "expected"), [([], (None, None, True)), ([(1, 0.0)], (0.0, 0.0, False))]
)
def test_ordinal_model_handles_fewer_than_two_grades(spark, rated, expected):
    docs_df = documents(spark, [(1, "a b")])
    model = quality.fit_ordinal_model(docs_df, ratings(spark, rated))
    assert collect_rows(quality.grade_documents(docs_df, model, grade=1)) == [
        (1, "a b", *expected)
    ]


def test_keeps_clean_and_rejects_junk_and_toxic_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_ordinal_model(
        docs_df, queries.labels_to_grades(labels_df.filter("doc_id % 4 > 0"))
    )
    held_out_df = docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    graded_df = quality.grade_documents(held_out_df, model, queries.CLEAN)
    category = F.expr(
        "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END"
    )
    keep_rates = dict(
        collect_rows(
            graded_df.groupBy(category.alias("kind")).agg(
                F.avg(F.col("keep").cast("int"))
            )
        )
    )
    assert (
        keep_rates["junk"] < 0.02
        and keep_rates["toxic"] < 0.1
        and keep_rates["clean"] > 0.98
    )


def test_labels_to_grades_uses_most_severe_known_label(spark):
    labels = [
        (1, 1),
        (0, 1),
        (None, 1),
        (0, 0),
        (0, None),
        (1, 0),
        (1, None),
        (None, 0),
    ]
    rows = [(doc_id, *label) for doc_id, label in enumerate(labels)]
    graded_df = queries.labels_to_grades(
        table(spark, "doc_id bigint, quality int, toxic int", rows)
    )
    expected = [*[queries.TOXIC] * 3, *[queries.JUNK] * 2, queries.CLEAN, None, None]
    assert collect_rows(graded_df) == list(enumerate(expected))

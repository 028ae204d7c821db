import math
from random import Random

import pytest

from assayline.llm import queries, queries_sql
from assayline.llm.vector_search import build_index, quantise, search_top_k
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpus import fetch_sql_rows, table, with_conflicting_columns


def brute_force_top_k(vectors, query_ids, k):
    quantised = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in vectors
    ]
    for query_id, query in dict(quantised).items():
        if query_id in query_ids:
            scores = [
                (-sum(map(int.__mul__, query, vector)), vec_id)
                for vec_id, vector in quantised
                if vec_id != query_id
            ]
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
                yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    ("k", "shard_values", "block_values"), [(10, 10**6, 10**6), (70, 400, 40)]
)
def test_search_top_k_matches_brute_force(spark, k, shard_values, block_values):
    rng = Random(0)
    vectors = [
        [],
        [0.0] * 7,
        [0.5],
        [1e6, -1e6, 3.0],
        [-1.0] * 11,
        *[[0.25, -0.5] * 3] * 70,
    ]
    vectors += [[rng.uniform(-1, 1) for _ in range(7)] for _ in range(130)]
    valid_rows = [*enumerate(vectors), (2, [0.5])]
    invalid_rows = [
        (-1, None),
        (-2, [None]),
        (-3, [math.nan]),
        (-4, [math.inf]),
        (-5, [1e30]),
    ]
    invalid_rows.append((None, [1.0]))
    embeddings_df = table(
        spark, "vec_id bigint, embedding array<double>", valid_rows + invalid_rows
    )
    quantised_df = quantise(with_conflicting_columns(embeddings_df))
    query_ids = [*range(-5, 8), *range(100, 110)]

    index = build_index(quantised_df, shard_values)
    result_df = search_top_k(
        index,
        quantised_df.filter(quantised_df["vec_id"].isin(query_ids)),
        k,
        block_values,
    )
    assert collect_rows(result_df) == sorted(
        brute_force_top_k(valid_rows, query_ids, k)
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = table(
        spark, "vec_id bigint, vector array<bigint>", [(1, [3]), (2, [-2])]
    )
    assert collect_rows(search_top_k(build_index(vectors_df.limit(1)), vectors_df)) == [
        (2, 1, 1, -6)
    ]


def test_nearest_vectors_matches_sql(spark, sample_dir):
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert collect_rows(result_df) == sorted(
        fetch_sql_rows(sample_dir, queries_sql.NEAREST_VECTORS)
    )
    assert "WindowGroupLimit" in get_physical_plan(result_df)

from collections import Counter
from itertools import combinations
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from assayline.llm.dart_minhash import (
    compute_signatures,
    compute_weighted_jaccard,
    build_weighted_shingles,
)
from assayline.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from tests.helpers import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    with_conflicting_columns,
    words,
)


def weights_of(text):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - 4, 1) if tokens else 0)
    counts = Counter(tuple(tokens[start : start + 5]) for start in starts)
    return Counter({shingle: 1 + log(count) for shingle, count in counts.items()})


def similarity(left, right):
    intersection = (left & right).total()
    return intersection and intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(texts):
    shingle_sets, cluster_ids = list(map(weights_of, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (texts[i] or "") == (texts[j] or "") or similarity(
            shingle_sets[i], shingle_sets[j]
        ) >= 0.8:
            min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(tokens, rng, num_edits):
    tokens = list(tokens)
    for pos in rng.sample(range(len(tokens)), num_edits):
        tokens[pos] = f"edit{rng.random()}"
    return tokens


def test_signature_match_rate_approximates_weighted_jaccard():
    line = prose(1, 8)
    texts = [
        f"{line} " * 9 + prose(2, 30),
        f"{line} " * 2 + prose(2, 20),
        "one",
        prose(2, 3000),
    ]
    shingle_sets = build_weighted_shingles(pa.array(texts), 5)
    signatures = compute_signatures(shingle_sets, 4096)
    for i, j in combinations(range(len(texts)), 2):
        expected = similarity(weights_of(texts[i]), weights_of(texts[j]))
        assert compute_weighted_jaccard(shingle_sets, np.array([i]), np.array([j]))[
            0
        ] == pytest.approx(expected)
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.03
        )
    single_doc_signature = compute_signatures(
        build_weighted_shingles(pa.array(texts[1:2]), 5), 4096
    )
    assert (single_doc_signature == signatures[1]).all()


@pytest.mark.usefixtures("skew_paths")
def test_clusters_match_brute_force_with_skewed_buckets(spark):
    rng = Random(0)
    texts = [None, "", " ", "\n", "few words", "Few  WORDS", prose(9, 12), prose(9, 14)]
    # Variants of a text that is not in the corpus; most pairs are just below the similarity threshold.
    texts += [" ".join(apply_random_edits(words(1, 130), rng, 2)) for _ in range(70)]
    texts += [f"{prose(2, 80)} {prose(100 + n, rng.randint(6, 30))}" for n in range(70)]
    edited_tokens = words(3, 100)
    for _ in range(12):
        edited_tokens = apply_random_edits(edited_tokens, rng, 1)
        texts.append(" ".join(edited_tokens))
    texts += [
        prose(4, 6000),
        prose(4, 5500),
        *[prose(5)] * 40,
        *map(prose, range(20, 30)),
    ]
    rng.shuffle(texts)

    clusters_df = find_duplicate_clusters(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    )
    assert collect_rows(clusters_df) == list(enumerate(brute_force_clusters(texts)))


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    retained_rows = [(None, prose(3)), (1, None), (4, prose(1, 99)), (4, prose(2))]
    duplicate_rows = [
        (None, prose(3)),
        (2, ""),
        (None, prose(1, 98)),
        (7, prose(1, 100)),
        (4, prose(2)),
    ]
    docs_df = with_conflicting_columns(documents(spark, duplicate_rows + retained_rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(collect_rows(deduplicated_df)) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in retained_rows
    )

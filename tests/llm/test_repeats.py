from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayline.llm import queries
from assayline.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from assayline.llm.repeats import find_repeats, remove_repeats
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    read_sample_rows,
    table,
    with_conflicting_columns,
)


def brute_force_spans(rows, length):
    seen, spans_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - length + 1):
            if data[start : start + length] not in seen:
                seen.add(data[start : start + length])
            elif spans and start <= spans[-1]["stop"]:
                spans[-1]["stop"] = start + length
            else:
                spans.append({"start": start, "stop": start + length})
        spans_by_doc[doc_id] = spans
    return spans_by_doc


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"abab", b"\x00", b"\xff" * 9]), max_size=60)
)
def test_suffix_array_and_lcp_match_brute_force(chunks):
    data = b"".join(chunks)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    expected_lcp = [
        len(commonprefix([data[i:], data[j:]]))
        for i, j in pairwise([len(data), *suffix_array])
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@pytest.mark.usefixtures("early_relays")
@pytest.mark.parametrize(
    "options",
    [
        {"length": 100},
        {
            "length": 100,
            "block_bytes": 20_000,
            "shard_bytes": 3_000,
            "anchor_fragments": 3,
        },
        {"length": 11, "block_bytes": 40_000, "anchor_fragments": 2},
    ],
    ids=["one block", "many blocks and salts", "short windows"],
)
def test_spans_match_brute_force(spark, options):
    rng, passage = Random(0), prose(0, 40)
    texts = [None, "", "short", "short", "x" * 99, "y" * 100, "y" * 101, "ab " * 20_000]
    texts += [
        prose(n, 20) + passage[rng.randrange(60) :] + prose(-n, 9) for n in range(1, 60)
    ]
    texts += ["".join(rng.choices("ab", weights=[30, 1], k=600)) for _ in range(20)]
    texts += [prose(99, 9000), passage[:80], passage[80:160], *[prose(7, 50)] * 5]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))

    actual = find_repeats(documents(spark, rows), **options).toArrow().to_pydict()
    expected = brute_force_spans(rows, options["length"])
    assert dict(zip(actual["doc_id"], actual["spans"])) == expected


def test_remove_repeats_preserves_utf8_boundaries_and_schema(spark):
    passage = prose(1, 30)
    # In UTF-8, the characters before the passage share a last byte; those after it share a first byte.
    rows = [
        (1, f"é{passage}é", 0),
        (2, f"<©{passage}è>", 0),
        (3, passage, 0),
        (4, None, None),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id bigint, text string, n_chars int", rows)
    )
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_rows(deduplicated_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in (rows[0], (2, "<©è>", 4), rows[3])
    ]


def test_remove_repeats_orders_null_ids_last_and_drops_duplicate_rows(spark):
    rows = [(None, prose(1)), (9, prose(1)), (5, prose(2)), (5, prose(2))]
    assert collect_rows(remove_repeats(documents(spark, rows))) == [
        (5, prose(2)),
        (9, prose(1)),
    ]


def test_repeated_passages_matches_brute_force_and_reuses_shuffle(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    spans_by_doc = brute_force_spans(rows, 100)
    expected = []
    for doc_id, text in rows:
        data = text.encode()
        removed_positions = {
            pos for span in spans_by_doc[doc_id] for pos in range(*span.values())
        }
        retained_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        num_spans = sum(
            is_removed
            for is_removed, _ in groupby(
                pos in removed_positions for pos in range(len(data))
            )
        )
        expected.append(
            (
                doc_id,
                len(data),
                len(removed_positions),
                num_spans,
                sha256(retained_bytes).hexdigest(),
            )
        )

    result_df = queries.repeated_passages(spark, data_dir)
    assert collect_rows(result_df) == sorted(expected)
    assert get_physical_plan(result_df).count("ReusedExchange") == 2

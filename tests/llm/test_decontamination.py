import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayline.llm import queries, queries_sql
from assayline.llm.decontamination import decontaminate, find_contamination
from assayline.llm.fm_index import FMIndex
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    fetch_sql_rows,
    table,
    with_conflicting_columns,
)

SYMBOLS = st.integers(1, 3)
WORD_PATTERN = re.compile(rb"[a-z0-9\x80-\xff]+")


def benchmark(spark, rows):
    return table(spark, "item_id bigint, text string", rows)


def brute_force_contamination(text, items, window):
    matches = list(WORD_PATTERN.finditer((text or "").encode().lower()))
    words = [match[0] for match in matches]
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = WORD_PATTERN.findall((item_text or "").encode().lower())
        width = min(len(item_words), window)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) if item_words else 0):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    starts = [
        matches[pos].start()
        for pos in sorted(hit_positions)
        if pos - 1 not in hit_positions
    ]
    stops = [
        matches[pos].end()
        for pos in sorted(hit_positions)
        if pos + 1 not in hit_positions
    ]
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "item_ids": sorted(map(str, matched_ids - {None})),
        "spans": [{"start": start, "stop": stop} for start, stop in zip(starts, stops)],
        "contaminated": bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    }


@settings(deadline=None, database=None)
@given(st.lists(SYMBOLS, max_size=200), st.lists(SYMBOLS, min_size=1, max_size=4))
def test_fm_index_locates_all_occurrences(text, pattern):
    text = [*text, 3]
    index = FMIndex(np.array(text), sample_rate=5)
    (low,), (high,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 900, "benchmark_bytes": 150}])
def test_find_contamination_matches_brute_force(spark, options):
    rng = Random(0)

    def generate_text(num_words):
        separators = rng.choices([" ", ", ", "\n_"], k=num_words)
        return "".join(rng.choice("aAbcÉé7") + separator for separator in separators)

    items = [(n, generate_text(rng.randint(5, 9))) for n in range(8, 22)]
    items += [
        (1, None),
        (2, "?!"),
        (3, "Solo"),
        (4, "solo"),
        (None, "no id"),
        (3, "two words"),
    ]
    texts = [
        None,
        "",
        "SOLO",
        "two",
        "words",
        "no id",
        "two words. Solo!",
        "solo " * 5000,
    ]
    texts += [generate_text(rng.randint(1, 300)) for _ in range(60)]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts * 2])
    )

    result_df = find_contamination(
        docs_df, benchmark(spark, items * 2), window=4, **options
    )
    rows = result_df.toArrow().to_pylist()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        expected = brute_force_contamination(row["text"], items, 4)
        assert {name: row[name] for name in expected} == expected


def test_drops_documents_at_five_percent_overlap_and_optionally_trims_the_rest(spark):
    item_text = prose(0, 13)
    rows = [
        (1, f"{prose(1, 247)} {item_text}"),
        (2, f"{prose(1, 248)} {item_text}."),
        (3, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    benchmark_df = benchmark(spark, [(1, item_text)])
    assert collect_rows(decontaminate(docs_df, benchmark_df)) == [
        (*row, *CONFLICTING_COLUMNS) for row in rows[1:]
    ]
    trimmed_df = decontaminate(docs_df, benchmark_df, cut_other_spans=True)
    assert collect_rows(trimmed_df, "doc_id", "text") == [
        (2, f"{prose(1, 248)} ."),
        (3, None),
    ]


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_rows(result_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]


def test_benchmark_overlap_matches_sql_without_shuffle(spark, sample_dir):
    result_df = queries.benchmark_overlap(spark, sample_dir)
    assert collect_rows(result_df) == sorted(
        fetch_sql_rows(sample_dir, queries_sql.BENCHMARK_OVERLAP)
    )
    assert "Exchange" not in get_physical_plan(result_df)

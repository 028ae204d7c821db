from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from assayline.llm import queries
from assayline.session import materialize
from tests.helpers import collect_rows

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


def test_each_stage_removes_only_its_target_content(spark, sample_dir, tmp_path):
    sample, labels = (
        pq.read_table(Path(sample_dir, f"{name}.parquet")) for name in TABLES[:2]
    )
    clean_ids = {
        row["doc_id"]
        for row in labels.to_pylist()
        if row["quality"] and not row["toxic"]
    }
    long_rows = [row for row in sample.to_pylist() if row["n_chars"] > 3000]
    long_rows = [row for row in long_rows if row["doc_id"] in clean_ids]
    # Synthetic documents: clean text in reverse word order, so it does not occur in the sample.
    text_a, text_b, text_c, text_d = (
        " ".join(row["text"].split()[200:0:-1]) for row in long_rows[:4]
    )
    benchmark_text = " ".join(text_d.split()[50:80])
    synthetic_docs = {
        -9: text_a,
        -8: "!! ".join(text_a.upper().split()),
        -7: text_a,
        -6: f"{text_a} more",
        -5: text_b,
        -4: f"{text_c}\t{text_b[:400]}",
        -3: text_d,
    }
    synthetic_rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in synthetic_docs.items()
    ]
    tables = {
        "documents": pa.concat_tables(
            [sample, pa.Table.from_pylist(synthetic_rows, sample.schema)]
        ),
        "labels": labels,
        "benchmark": pa.table({"item_id": [1], "text": [benchmark_text]}),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")

    docs_df = queries.read_table(spark, str(tmp_path), "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.columns == sample.column_names
        stage_outputs.append(
            dict(collect_rows(docs_df.filter("doc_id < 0"), "doc_id", "text"))
        )
    assert [sorted(set(synthetic_docs) - set(output)) for output in stage_outputs] == [
        [-8],
        [-8, -7, -6],
        [-8, -7, -6],
        [-8, -7, -6, -3],
    ]
    assert stage_outputs[-1] == {-9: text_a, -5: text_b, -4: f"{text_c}\t"}
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert collect_rows(pieces_df.filter("start = 0"), "doc_id") == collect_rows(
        docs_df, "doc_id"
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.nearest_vectors,
        queries.quality_grades,
        queries.benchmark_overlap,
        queries.packed_pieces,
        queries.near_duplicate_classes,
        queries.language_model_scores,
        queries.balanced_shards,
        queries.archive_round_trip,
        queries.repeated_passages,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_empty_results(spark, sample_dir, tmp_path, query):
    for name in TABLES:
        schema = pq.read_schema(Path(sample_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []

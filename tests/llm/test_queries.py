"""End-to-end tests for the corpus queries and pipeline."""

from contextlib import nullcontext
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from closebell.catalog import equivalent_sql
from closebell.llm import queries
from closebell.llm.storage import stored
from tests.comparison import assert_same_rows
from tests.faults import losing_shuffle_output
from tests.llm.rows import (
    sort_rows_null_safe,
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

QUERIES = [query for name, query in vars(queries).items() if name.startswith("run_")]
TABLES = "documents", "embeddings"


@pytest.fixture(scope="module")
def empty_folder(folders, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(Path(folders["sample"], f"{name}.parquet"))
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


@pytest.mark.parametrize("query", list(filter(equivalent_sql, QUERIES)))
def test_query_matches_equivalent_sql(spark, folders, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folders['sample']}/{name}.parquet").create_view(
                name
            )
        assert_same_rows(
            query(spark, folders["sample"]).toArrow(),
            pa.table(connection.sql(equivalent_sql(query))),
        )


@pytest.mark.parametrize("conditions", [nullcontext, losing_shuffle_output])
def test_pipeline_applies_every_stage(spark, library_tokenizer, conditions):
    clean_rows = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(60)]
    passage = generate_text(70, 60)
    dirty_rows = [
        (100, generate_text(100, 150).replace(" ", " ### ")),
        (101, clean_rows[0][1]),
        (102, apply_random_edits(clean_rows[1][1], 1, 1)),
        (103, f"{generate_text(103, 80)}({passage})"),
        (104, f"{generate_text(104, 80)}[{passage}]"),
        # Synthetic email address.
        (105, f"{generate_text(105, 80)} someone@post.example"),
    ]
    docs_df = input_df = with_clashing_columns(
        documents(spark, [*clean_rows, *dirty_rows, *edge_case_rows()])
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    with conditions(spark):
        for _, stage in filter_stages:
            docs_df = stored(stage(spark, docs_df, ""))
            assert docs_df.dtypes == input_df.dtypes

    rewritten_rows = [
        (103, f"{generate_text(103, 80)}()"),
        (104, f"{generate_text(104, 80)}[]"),
        (105, f"{generate_text(105, 80)} [EMAIL]"),
    ]
    expected = [
        *clean_rows,
        *rewritten_rows,
        *{row for row in edge_case_rows() if (row[1] or "").strip()},
    ]
    assert sort_rows_null_safe(
        docs_df.select("doc_id", "text", "n_chars").collect()
    ) == sort_rows_null_safe((*row, len(row[1])) for row in expected)
    n_tokens = sum(len(library_tokenizer.encode(text).ids) + 1 for _, text in expected)
    assert (
        sum(piece.length for piece in packing_stage(spark, docs_df, "").collect())
        == n_tokens
    )


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, folders, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name: str, condition: str) -> tuple:
        return name, lambda spark, docs_df, sf_dir: started_stages.append(
            name
        ) or docs_df.filter(condition)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("even", "doc_id % 2 = 0"), make_stage("short", "n_chars < 900")],
    )
    expected = corpus_pipeline.run(spark, folders["sample"], str(tmp_path)).collect()
    [success_marker] = tmp_path.glob("short/*/_SUCCESS")
    success_marker.unlink()
    assert expected and sort_rows_null_safe(
        corpus_pipeline.run(spark, folders["sample"], str(tmp_path)).collect()
    ) == sort_rows_null_safe(expected)
    assert started_stages == ["even", "short", "short"]

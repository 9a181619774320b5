"""Test SQL-expressible queries against DuckDB, and the pipeline against known cases in a synthetic corpus."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from staypipe.llm import queries, queries_sql
from staypipe.scratch import materialize
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    DOCS_SCHEMA,
    replace_words,
    edge_case_texts,
    random_text,
    with_clashing_columns,
    words,
)

CLEAN = {doc_id: random_text(150, doc_id) for doc_id in range(60)}
JUNK = {doc_id: "!! ".join(words(80, doc_id)).upper() for doc_id in range(100, 130)}
QUESTION = random_text(25, "question")
PLANTED = {
    200: CLEAN[0],
    201: replace_words(CLEAN[1], 1, 0),
    202: f"{random_text(100, 'leak')} {QUESTION}",
    203: random_text(4000, 0),
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN | JUNK | PLANTED
    tables = {
        "documents": {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "lang": ["en"] * len(texts),
        },
        "labels": {
            "doc_id": [*CLEAN, *JUNK],
            "quality": [1] * len(CLEAN) + [0] * len(JUNK),
        },
        "benchmark": {"item_id": [1], "text": [QUESTION]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "name", ["contamination", "exact_duplicates", "near_duplicates", "archived_pages"]
)
def test_query_matches_sql_on_sample_dataset(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir),
        getattr(queries_sql, name.upper()),
        sample_dir,
    )


def test_pipeline_packs_exactly_the_clean_documents(spark, corpus_dir, plain_ids):
    expected_docs = {
        doc_id: text
        for doc_id, text in (CLEAN | PLANTED).items()
        if doc_id not in (0, 201, 202)
    }
    token_counts_df = (
        corpus_pipeline.run(spark, corpus_dir).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(plain_ids(text)) for doc_id, text in expected_docs.items()
    }


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_cases_and_empty_input(
    spark, frame, corpus_dir, name, stage
):
    rows = [
        *enumerate(edge_case_texts()),
        (None, CLEAN[5]),
        (None, None),
        *[(50, CLEAN[6])] * 2,
    ]
    docs_df = materialize(with_clashing_columns(frame(rows, DOCS_SCHEMA)))
    actual_df = stage(spark, docs_df, corpus_dir)
    ids = [row.doc_id for row in actual_df.collect()]
    assert None in ids
    assert ids.count(50) == (1 if name == "exact_dedup" else 2)
    assert name == "best_fit_packing" or actual_df.dtypes == docs_df.dtypes
    assert stage(spark, materialize(docs_df.limit(0)), corpus_dir).collect() == []

"""Test k-NN quality scoring against brute force, and check its accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from staypipe.llm.quality import drop_low_quality, score_quality, train_quality_model
from staypipe.llm.queries import read_corpus_table, quality_scores
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    edge_case_texts,
    random_text,
    with_clashing_columns,
    words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def synthetic_text(seed: int) -> str:
    """Generate clean text for an even seed, or one of three kinds of corrupted text for an odd seed."""
    tokens = words(30 + seed, seed)
    corrupted_texts = [
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(tokens[:3] * 40),
    ]
    return corrupted_texts[seed % 3] if seed % 2 else " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = spark.createDataFrame(
        [(doc_id, synthetic_text(doc_id)) for doc_id in range(120)], DOCS_SCHEMA
    )
    return train_quality_model(
        docs_df, docs_df.selectExpr("doc_id", "1 - doc_id % 2 AS quality")
    )


def test_scores_match_similarity_weighted_knn_vote(frame, model):
    mixed_texts = [
        random_text(60, n) + " " + synthetic_text(2 * n + 1)[: 12 * n]
        for n in range(300)
    ]
    texts = [*mixed_texts, *edge_case_texts()]
    expected = []
    for doc_id, text in enumerate(texts):
        (vector,) = model.vectors(pa.array([(text or "").encode()], pa.large_binary()))
        similarities = np.array([vector @ example for example in model.examples])
        nearest = np.argsort(-similarities)[: model.neighbours]
        expected.append(
            (
                doc_id,
                round(
                    float(
                        np.average(model.labels[nearest], weights=similarities[nearest])
                    ),
                    9,
                ),
            )
        )
    assert any(0 < score < 1 for _, score in expected)
    assert_same_rows(
        score_quality(frame(list(enumerate(texts)), DOCS_SCHEMA), model).drop("text"),
        expected,
    )


def test_filter_preserves_clean_rows(frame, model):
    rows = [
        (1, synthetic_text(200)),
        (1, synthetic_text(200)),
        (None, synthetic_text(202)),
        (3, synthetic_text(201)),
    ]
    docs_df = with_clashing_columns(
        frame([(*row, "mine") for row in rows], f"{DOCS_SCHEMA}, score string")
    )
    assert drop_low_quality(docs_df, model).collect() == docs_df.collect()[:3]
    assert drop_low_quality(docs_df.limit(0), model).collect() == []


def test_training_caps_examples_and_ignores_invalid_labels(frame):
    docs_df = frame(
        [
            *((n, synthetic_text(n)) for n in range(40)),
            (0, synthetic_text(0)),
            (None, "a"),
            (50, None),
        ],
        DOCS_SCHEMA,
    )
    labels_df = frame(
        [
            *((n, 1 - n % 2) for n in range(30)),
            (0, 0),
            (35, None),
            (None, 1),
            (99, 1),
            (50, 0),
        ],
        LABELS_SCHEMA,
    )
    assert (
        sorted(train_quality_model(docs_df, labels_df).labels)
        == [0] * 16 + [0.5] + [1] * 14
    )
    assert len(train_quality_model(docs_df, labels_df, max_examples=10).examples) == 10


def test_scores_default_to_half_without_labels(frame):
    docs_df = frame([(1, "some words"), (2, None)], DOCS_SCHEMA)
    model = train_quality_model(docs_df, frame([], LABELS_SCHEMA))
    assert [row.score for row in score_quality(docs_df, model).collect()] == [0.5, 0.5]


def test_held_out_recall_exceeds_90_percent_on_sample_dataset(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    recall_df = (
        scores_df.filter("held_out")
        .selectExpr("quality", "int(predicted = quality) AS hit")
        .groupBy("quality")
        .avg()
    )
    assert [row["avg(hit)"] > 0.9 for row in recall_df.collect()] == [True, True]

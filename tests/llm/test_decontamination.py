"""Test benchmark contamination detection against brute-force n-gram matching."""

import re

import numpy as np
import pyarrow as pa
import pytest

from staypipe.llm import decontamination
from staypipe.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from staypipe.llm.words import Words
from staypipe.scratch import materialize
from tests.comparison import assert_same_rows, explain_plan
from tests.llm.corpus import (
    DOCS_SCHEMA,
    edge_case_texts,
    random_text,
    with_clashing_columns,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"

QUESTION = words(30, "question")
BENCHMARK = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[15:] + words(5, "more"))),
    (3, "Short, ITEM!"),
    (4, "É"),
    (None, "nameless item"),
    (5, None),
    (6, "?!"),
]
TEXTS = [
    f"{random_text(9, 1)} {', '.join(QUESTION[3:13])}. {random_text(4, 2)}",
    " ".join(QUESTION[3:12]),
    " ".join(QUESTION[12:14]),
    "\n".join(QUESTION * 2),
    "ends short",
    "item begins, short-item short_ITEM shortitem",
    "a nameless item",
    f"{random_text(50_000, 3)} {' '.join(QUESTION[-10:])}",
    *edge_case_texts(),
]


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text: str | None) -> tuple[int, int, list[str]]:
    doc_words = reference_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK:
        item_words = reference_words(item_text)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                item_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(str(matched_id) for matched_id in item_ids - {None}),
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [10**6, 1200], ids=["one pass", "several passes"]
)
def test_contamination_matches_brute_force(frame, broadcast_bytes):
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[3])]
    actual_df = find_contamination(
        frame(rows, DOCS_SCHEMA).coalesce(1),
        frame(BENCHMARK, ITEMS_SCHEMA),
        10,
        broadcast_bytes,
    )
    expected = [(doc_id, *reference_contamination(text)) for doc_id, text in rows]
    assert_same_rows(
        actual_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )
    assert "Exchange" not in explain_plan(actual_df)


def test_matches_are_independent_of_batch_size_across_passes(
    frame, configure, monkeypatch
):
    def materialize_and_shrink_batches(df):
        materialized_df = materialize(df)
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
        return materialized_df

    monkeypatch.setattr(decontamination, "materialize", materialize_and_shrink_batches)
    rows = [
        (n, f"{random_text(5 + n, n)} {' '.join(QUESTION)} {random_text(3, -n)}")
        for n in range(7)
    ]
    actual_df = find_contamination(
        frame(rows, DOCS_SCHEMA).coalesce(1), frame(BENCHMARK, ITEMS_SCHEMA), 10, 1200
    )
    expected = [
        (n, *reference_contamination(text), [5 + n], [35 + n]) for n, text in rows
    ]
    columns = (
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        "hits.first_word",
        "hits.end_word",
    )
    assert_same_rows(actual_df.select(*columns), expected)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", property(lambda self: np.ones(len(self.values), np.uint64))
    )
    ngram_index = decontamination._WindowSet.of(
        pa.table({"window": ["a b", "c d"], "item_ids": [["1"], ["2"]]})
    )
    matches = ngram_index.scan(pa.array([b"x y z", b"x c d"], pa.large_binary()))
    assert matches.field("item_ids").to_pylist() == [[], ["2"]]


def test_removes_contaminated_spans(frame):
    cases = [
        ("é, SHORT item; ñ short item", "é, ; ñ "),
        ("short item", ""),
        ("clean", "clean"),
        (None, None),
    ]
    docs_df = frame(
        [(doc_id, text) for doc_id, (text, _) in enumerate(cases)], DOCS_SCHEMA
    )
    cleaned_df = remove_contaminated_spans(docs_df, frame(BENCHMARK, ITEMS_SCHEMA))
    assert_same_rows(
        cleaned_df, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    )


def test_preserves_clean_rows_and_handles_empty_inputs(frame):
    docs_df = with_clashing_columns(
        frame([(1, "clean"), (2, None), (3, "short item")], DOCS_SCHEMA)
    )
    benchmark_df = with_clashing_columns(frame(BENCHMARK, ITEMS_SCHEMA))
    assert drop_contaminated(docs_df, benchmark_df).collect() == docs_df.collect()[:2]
    assert (
        drop_contaminated(docs_df, benchmark_df.limit(0)).collect() == docs_df.collect()
    )
    assert drop_contaminated(docs_df.limit(0), benchmark_df).collect() == []

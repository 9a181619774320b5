"""Test radix-partitioned exact deduplication against a reference that groups by the full text."""

from collections import defaultdict

import pytest

from staypipe.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    edge_case_texts,
    random_text,
    with_clashing_columns,
)


def reference_duplicate_flags(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    flagged_rows = []
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        flagged_rows += [
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        ]
    return flagged_rows


def test_distinguishes_texts_differing_by_one_byte_at_any_offset(frame):
    base = "a" * 14_000
    offsets = (0, 47, 48, 815, 816, 13_871, 13_872, 13_999)
    texts = [
        base,
        *(base[:offset] + "b" + base[offset + 1 :] for offset in offsets),
        *(base[:offset] for offset in offsets),
    ]
    # The first two texts diverge inside a multibyte character, right after the first radix digit.
    texts += ["a" * 47 + "é", "a" * 47 + "è", "A", "a", "a ", *edge_case_texts()]
    rows = list(enumerate(texts + texts[::2] + texts[::3]))
    assert_same_rows(
        mark_exact_duplicates(frame(rows, DOCS_SCHEMA)).drop("text"),
        reference_duplicate_flags(rows),
    )


@pytest.mark.parametrize("opening_bytes", [1, 48])
def test_handles_skewed_group_with_duplicate_and_null_ids(
    frame, as_if_large, opening_bytes
):
    rows = [
        (doc_id, random_text(30, "hot") if doc_id % 2 else random_text(30, doc_id % 90))
        for doc_id in range(400)
    ]
    rows += [(399, random_text(30, "hot")), (None, random_text(30, "hot"))]
    rows += [(None, "x"), (None, "x"), (7, "ab"), (7, "ac"), (7, "ac")]
    assert_same_rows(
        mark_exact_duplicates(frame(rows, DOCS_SCHEMA), opening_bytes).drop("text"),
        reference_duplicate_flags(rows),
    )


def test_retained_rows_are_unchanged(frame):
    rows = [(1, "a", 0), (2, None, 0), (3, "a", 0), (4, "", 0), (5, "b", 0)]
    docs_df = with_clashing_columns(frame(rows, f"{DOCS_SCHEMA}, kept int"))
    assert sorted(drop_exact_duplicates(docs_df).collect()) == docs_df.collect()[2:]
    assert drop_exact_duplicates(docs_df.limit(0)).collect() == []

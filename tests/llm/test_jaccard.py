"""Test the size-aware set similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import pytest

from staypipe.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    choose_size_boundary,
)
from tests import plain
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    replace_words,
    edge_case_texts,
    random_text,
    with_clashing_columns,
    words,
)


def reference_components(
    texts: list[str | None],
    shingle_size: int,
    min_percent: int,
    count_links: bool = False,
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size, 0) + 1)
            }
            - {()}
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= min_percent * (len(left) + len(right) - overlap)
    ]
    components = plain.connected_components(range(len(texts)), edges)
    rows = [
        (doc_id, len(shingle_sets[doc_id]), min(members), len(members))
        for members in components
        for doc_id in members
    ]
    degrees = Counter(itertools.chain.from_iterable(edges))
    return [(*row, degrees[row[0]]) for row in rows] if count_links else rows


def varied_texts() -> list[str | None]:
    """Generate near-threshold clusters of varied text lengths, a transitive chain, low-vocabulary texts and edge cases."""
    rng, texts = random.Random(3), []
    for size in (1, 2, 3, 4, 6, 11, 12, 13, 20, 35, 50, 60, 90, 150, 400, 2500):
        base = random_text(size, size)
        texts += [
            base,
            base,
            base.replace("a", "A").replace(" ", "\n "),
            f"{base} more",
            base.partition(" ")[2],
        ]
        texts += [
            replace_words(base, rng.randint(1, 1 + size // 25), (size, i))
            for i in range(6)
        ]
    chain_words = words(400, "chain")
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 5)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(60)]
    return texts + edge_case_texts() * 2


@pytest.mark.parametrize(
    ("length", "percent", "boundary"),
    [(3, 90, None), (5, 80, 50), (3, 90, 0), (1, 51, 500)],
    ids=["by cost", "both ways", "lists only", "mostly subsets"],
)
def test_components_match_brute_force(frame, length, percent, boundary):
    texts = varied_texts()
    docs_df = frame(list(enumerate(texts)), DOCS_SCHEMA)
    actual_df = jaccard_components(
        docs_df, length, percent, boundary=boundary, block_bytes=100_000
    )
    assert_same_rows(actual_df, reference_components(texts, length, percent))


def test_large_cluster_preserves_edges_across_blocks(frame, as_if_large):
    """Cover a star graph of near-duplicates and isolated pairs that share the same posting lists."""
    base = random_text(120, "crowd")
    texts = [base, *(replace_words(base, 1 + i % 3, i) for i in range(150))]
    for i in range(20):
        shortened = base.split(" ")
        del shortened[5 * i : 5 * i + 14]
        texts += [
            " ".join([*shortened, f"one{i}"]),
            " ".join([*shortened, f"other{i}"]),
        ]
    expected = reference_components(texts, 3, 90)
    assert {1, 2} < {size for *_, size in expected}
    assert_same_rows(
        jaccard_components(
            frame(list(enumerate(texts)), DOCS_SCHEMA), 3, 90, block_sets=8
        ),
        expected,
    )


def test_edge_counts_match_brute_force_across_blocks(frame):
    texts = varied_texts()
    actual_df = jaccard_components(
        frame(list(enumerate(texts)), DOCS_SCHEMA),
        3,
        80,
        count_links=True,
        block_sets=4,
    )
    assert_same_rows(actual_df, reference_components(texts, 3, 80, count_links=True))
    assert jaccard_components(
        frame([(1, None)], DOCS_SCHEMA), count_links=True
    ).collect() == [(1, 0, 1, 1, 0)]


def test_size_boundary_grows_with_posting_list_cost(frame):
    def compute_boundary(list_length: int) -> int:
        rows = [
            (size, list(range(size // 10 + 2)), float(list_length * (size // 10 + 2)))
            for size in (5, 100, 5000)
        ]
        return choose_size_boundary(
            frame(rows, "size bigint, prefix array<bigint>, list_entries double"),
            block_sets=256,
        )

    assert [compute_boundary(length) for length in (2, 5000, 10**6)] == [6, 101, 5001]


def test_duplicate_rows_and_null_ids_count_as_separate_documents(frame):
    rows = [
        (4, "a b c"),
        (4, "a b c"),
        (None, "A b c"),
        (None, "alone"),
        (5, None),
        (5, None),
    ]
    expected = [
        (4, 1, 4, 3),
        (4, 1, 4, 3),
        (None, 1, 4, 3),
        (None, 1, None, 1),
        (5, 0, 5, 1),
        (5, 0, 5, 1),
    ]
    assert_same_rows(jaccard_components(frame(rows, DOCS_SCHEMA)), expected)


def test_retains_one_unchanged_document_per_component(frame):
    text = random_text(200, "kept")
    docs_df = with_clashing_columns(
        frame(
            [(1, text), (2, None), (3, ""), (4, replace_words(text, 1, 0)), (5, text)],
            DOCS_SCHEMA,
        )
    )
    assert sorted(drop_near_duplicates(docs_df).collect()) == docs_df.collect()[:3]
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_rejects_50_percent_threshold(frame):
    with pytest.raises(ValueError, match="min_percent"):
        jaccard_components(frame([], DOCS_SCHEMA), 3, 50)

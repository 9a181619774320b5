"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Pages on the same host with similar paths nearly always share a template. Their lines are aligned by longest
common subsequence, and the shared lines are removed as template.

Diffing alone makes two kinds of error, which semantic markup corrects where present. Menus and adverts that vary
between pages are not shared, so lines marked up as boilerplate (``LineRole.FURNITURE``) are removed too. Articles
may quote one another, so the paragraphs of a declared ``article`` are never removed.

A duplicate of a page reveals nothing about its template. Consecutive duplicates are grouped into a run, and the
neighbour search for its pages proceeds outwards from both ends of the run, across the whole host if necessary.

Pages are sorted by URL and range-partitioned into similar sizes, so a large host spans many tasks. The runs at
partition boundaries are broadcast, so the result does not depend on the partitioning.
"""

import heapq
import os
import pickle
from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from copy import copy
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, tee
from operator import attrgetter, itemgetter
from tempfile import SpooledTemporaryFile
from typing import IO

import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staypipe.llm.alignment import longest_common_subsequence
from staypipe.llm.batches import MIB, utf8_bytes
from staypipe.llm.html_lines import LineRole, extract_text_lines
from staypipe.llm.records import Record, map_records
from staypipe.llm.rows import with_skew_salt
from staypipe.llm.url_filter import host_and_path
from staypipe.scratch import workspace
from staypipe.session import shuffle_partitions

_OUTLINE_SCHEMA = """page_id bigint, url string, place binary, part int, host binary,
    hashes array<bigint>, roles array<tinyint>, lines array<string>, sizes array<int>"""
_BOUNDARY_RUNS_SCHEMA = "host binary, part int, opening binary, closing binary"
_RESULT_SCHEMA = (
    "page_id bigint, url string, text string, neighbour_id bigint, n_shared bigint"
)

_SAMPLES_PER_RANGE = 32

# A neighbour sharing a page's title and over this fraction of its text is a duplicate and cannot reveal the template.
_DUPLICATE_THRESHOLD = 0.9


@dataclass
class _DuplicateRun:
    """Consecutive pages, each a duplicate of the next. ``pages`` holds only those that this task has to diff."""

    first: Record
    last: Record
    pages: Iterable[Record] = ()


def _sort_key() -> Column:
    """Build the page sort key (the ``place`` column) from host, path, id and serial."""
    return (
        F.concat_ws("\0", *host_and_path(), "page_id", "serial")
        .cast("binary")
        .alias("place")
    )


def _host_from_sort_key(place: bytes) -> bytes:
    return place.partition(b"\0")[0]


def _sample_range_bounds(pages: DataFrame, ranges: int) -> list[bytes]:
    """Sample the sort keys and return the lower bound of every range partition except the first."""
    sample_df = (
        pages.select("place")
        .orderBy(F.xxhash64("place"))
        .limit(ranges * _SAMPLES_PER_RANGE)
    )
    return sorted(set(sample_df.toArrow()["place"].to_pylist()))[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _build_outlines(
    firsts: list[bytes], with_text: bool, pages: Iterable[Record]
) -> Iterator[Record]:
    """Yield each page with its partition id and its lines or line lengths. Boilerplate text is hashed, then blanked."""
    for page in pages:
        lines, sort_key = (
            extract_text_lines(page.pop("html").decode(errors="replace")),
            page["place"],
        )
        # A blank page has no template, so exclude it from its host's group.
        page |= {
            "part": bisect_right(firsts, sort_key),
            "host": _host_from_sort_key(sort_key) if lines else b"",
        }
        page["hashes"] = [xxhash.xxh3_64_intdigest(line) >> 1 for line, _ in lines]
        page["roles"] = [role for _, role in lines]
        texts = ["" if role is LineRole.FURNITURE else line for line, role in lines]
        yield page | (
            {"lines": texts} if with_text else {"sizes": list(map(len, texts))}
        )


def _partition_and_sort_outlines(
    pages: DataFrame, firsts: list[bytes], with_text: bool
) -> DataFrame:
    outlines = map_records(
        pages, partial(_build_outlines, firsts, with_text), _OUTLINE_SCHEMA
    )
    return outlines.repartitionById(len(firsts) + 1, "part").sortWithinPartitions(
        "part", "host", "place", "hashes"
    )


def _covers_page(page: Record, indices: set[int]) -> bool:
    """Check whether the lines at ``indices`` include the page's title and enough text to count as a duplicate."""
    sizes = page["sizes"]
    title_indices = (
        i for i, role in enumerate(page["roles"]) if role == LineRole.TITLE
    )
    return sum(sizes[i] for i in indices) > _DUPLICATE_THRESHOLD * sum(
        sizes
    ) and indices.issuperset(title_indices)


def _is_contained_in(page: Record, other: Record) -> bool:
    page_hashes = page["hashes"]
    other_hashes = set(other["hashes"])
    # Check the unordered overlap first: it rules out most pages without computing the LCS.
    overlap = {
        i for i, line_hash in enumerate(page_hashes) if line_hash in other_hashes
    }
    return _covers_page(page, overlap) and _covers_page(
        page, longest_common_subsequence(page_hashes, other["hashes"])
    )


def _are_duplicates(left: Record, right: Record) -> bool:
    return _is_contained_in(left, right) and _is_contained_in(right, left)


def _are_distinct(left: Record, right: Record) -> bool:
    return not _is_contained_in(left, right) and not _is_contained_in(right, left)


def _read_spool(spool: IO[bytes], count: int) -> Iterator[Record]:
    with spool:
        spool.seek(0)
        for _ in range(count):
            yield pickle.load(spool)


def _merge_runs(partial_runs: Iterator[_DuplicateRun]) -> Iterator[_DuplicateRun]:
    """Merge consecutive duplicate runs into maximal runs. A large run spills its pages to disk until it is complete."""
    run = next(partial_runs, None)
    while run:
        first = run.first
        last = None
        spool = SpooledTemporaryFile(4 * MIB)
        count = 0
        while run and (last is None or _are_duplicates(last, run.first)):
            for page in run.pages:
                pickle.dump(page, spool)
                count += 1
            last, run = run.last, next(partial_runs, None)
        yield _DuplicateRun(first, last, _read_spool(spool, count))


def _limit_candidate_runs(
    runs: Iterable[_DuplicateRun], endpoint_attr: str
) -> Iterator[_DuplicateRun]:
    """Yield ``runs``, nearest first, until two distinct pages have been seen.

    No page can duplicate both, and a page contained in both has only their shared content, so the search can stop.
    """
    recent_pages = deque(maxlen=2)
    for run in runs:
        yield run
        page = getattr(run, endpoint_attr)
        if any(_are_distinct(page, other) for other in recent_pages):
            return
        recent_pages.append(page)


def _iter_runs_with_neighbours(
    partial_runs: Iterator[_DuplicateRun],
) -> Iterator[tuple[list[_DuplicateRun], _DuplicateRun, Iterator[_DuplicateRun]]]:
    """Yield (preceding runs, run, following runs), nearest first. Callers must ``copy`` the iterator to read ahead."""
    preceding, (runs,) = [], tee(_merge_runs(partial_runs), 1)
    for run in runs:
        yield preceding, run, runs
        preceding = list(_limit_candidate_runs([run, *preceding], "last"))


def _boundary_runs(outlines: Iterable[Record]) -> Iterator[Record]:
    """For each host in a partition, yield the ordered runs that searches from earlier and later partitions can reach."""

    def serialize_runs(runs: Iterable[_DuplicateRun]) -> bytes:
        return pickle.dumps([_DuplicateRun(run.first, run.last) for run in runs])

    for (partition_id, host), pages in groupby(outlines, itemgetter("part", "host")):
        if host:
            for preceding, run, following in _iter_runs_with_neighbours(
                _DuplicateRun(page, page) for page in pages
            ):
                if not preceding:
                    leading_runs = serialize_runs(
                        [run, *_limit_candidate_runs(copy(following), "first")]
                    )
            yield {
                "host": host,
                "part": partition_id,
                "opening": leading_runs,
                "closing": serialize_runs([*reversed(preceding), run]),
            }


def _collect_boundary_runs(
    pages: DataFrame, firsts: list[bytes]
) -> dict[bytes, list[Record]]:
    """Collect the ``_boundary_runs`` of each host that spans partitions, in partition order."""
    boundaries_by_host = defaultdict(list)
    if firsts:
        host = F.substring_index(F.col("place").cast("string"), "\0", 1).cast("binary")
        split_hosts_df = pages.filter(
            host.isin(sorted(set(map(_host_from_sort_key, firsts))))
        )
        with workspace(pages.sparkSession) as checkpoint:
            boundaries = checkpoint(
                map_records(
                    _partition_and_sort_outlines(
                        split_hosts_df, firsts, with_text=False
                    ),
                    _boundary_runs,
                    _BOUNDARY_RUNS_SCHEMA,
                )
            ).toArrow()
        for boundary in boundaries.sort_by("part").to_pylist():
            boundaries_by_host[boundary["host"]].append(boundary)
    return boundaries_by_host


def _iter_nearest_neighbours(
    preceding: list[_DuplicateRun],
    run: _DuplicateRun,
    following: Iterator[_DuplicateRun],
) -> Iterator[Record]:
    """Iterate over the closest page of each run around ``run``, longest common path prefix first."""

    def rank_by_prefix(
        endpoint: Record, others: Iterable[Record]
    ) -> Iterator[tuple[int, Record]]:
        return (
            (-len(os.path.commonprefix([endpoint["place"], other["place"]])), other)
            for other in others
        )

    earlier = rank_by_prefix(run.first, map(attrgetter("last"), preceding))
    later = rank_by_prefix(
        run.last,
        map(attrgetter("first"), _limit_candidate_runs(copy(following), "first")),
    )
    return map(itemgetter(1), heapq.merge(earlier, later, key=itemgetter(0)))


def _share_first_or_last_line(*pages: Record) -> bool:
    """Check whether the pages all start or all end with the same text line, which suggests a shared template."""
    page_hashes = [
        [line_hash for line_hash, size in zip(page["hashes"], page["sizes"]) if size]
        for page in pages
    ]
    return all(page_hashes) and any(
        len({hashes[i] for hashes in page_hashes}) == 1 for i in (0, -1)
    )


def _has_unique_text(page: Record, other: Record) -> bool:
    other_hashes = set(other["hashes"])
    return any(
        size and line_hash not in other_hashes
        for line_hash, size in zip(page["hashes"], page["sizes"])
    )


def _find_template(
    page: Record, neighbours: Iterable[Record]
) -> tuple[int | None, set[int]]:
    """Return the id of the nearest neighbour that reveals the page's template, and the template's line indices.

    A page contained in another is either a duplicate of its article or a short article using the same template.
    A third page is needed to distinguish the two cases.
    """
    containing_pages, fallback = [], None
    for neighbour in neighbours:
        aligned = longest_common_subsequence(page["hashes"], neighbour["hashes"])
        if _covers_page(page, aligned):
            # A shared title implies the same article, unless it is the page's first line, which may be the site name.
            if LineRole.TITLE in page["roles"][1:] or not _has_unique_text(
                page, neighbour
            ):
                continue
            for candidate, candidate_aligned in containing_pages:
                if _are_distinct(candidate, neighbour) and _share_first_or_last_line(
                    page, candidate, neighbour
                ):
                    return candidate["page_id"], aligned & candidate_aligned
            if not any(
                _are_duplicates(candidate, neighbour)
                for candidate, _ in containing_pages
            ):
                containing_pages.append((neighbour, aligned))
        elif _is_contained_in(neighbour, page):
            if (
                not fallback
                and _has_unique_text(neighbour, page)
                and _share_first_or_last_line(page, neighbour)
            ):
                fallback = neighbour["page_id"], aligned
        elif not fallback or _share_first_or_last_line(page, neighbour):
            return neighbour["page_id"], aligned
    return fallback or (None, set())


def _remove_template(page: Record, neighbours: Iterable[Record]) -> Record:
    lines, roles = page["lines"], page["roles"]
    neighbour_id, template_indices = _find_template(page, neighbours)
    content_lines = (
        line
        for i, line in enumerate(lines)
        if line and (i not in template_indices or roles[i] == LineRole.PROSE)
    )
    result = {
        "text": "\n\n".join(content_lines),
        "neighbour_id": neighbour_id,
        "n_shared": len(template_indices),
    }
    return {"page_id": page["page_id"], "url": page["url"], **result}


def _extract_partition(ends: Broadcast, outlines: Iterable[Record]) -> Iterator[Record]:
    """Extract a partition's main text host by host, using other partitions' boundary runs (``ends``) as context."""
    pages_with_sizes = (
        page | {"sizes": list(map(len, page["lines"]))} for page in outlines
    )
    for (partition_id, host), pages in groupby(
        pages_with_sizes, itemgetter("part", "host")
    ):
        if not host:
            yield from (_remove_template(page, ()) for page in pages)
            continue
        boundaries = ends.value.get(host, ())
        earlier = (
            run
            for row in boundaries
            if row["part"] < partition_id
            for run in pickle.loads(row["closing"])
        )
        later = (
            run
            for row in boundaries
            if row["part"] > partition_id
            for run in pickle.loads(row["opening"])
        )
        for preceding, run, following in _iter_runs_with_neighbours(
            chain(earlier, (_DuplicateRun(page, page, [page]) for page in pages), later)
        ):
            for page in run.pages:
                yield _remove_template(
                    page, _iter_nearest_neighbours(preceding, run, following)
                )


def extract_main_text(pages: DataFrame, ranges: int | None = None) -> DataFrame:
    """Return (page_id, url, text, neighbour_id, n_shared) for every row of ``pages``.

    ``text`` is the remaining lines joined by blank lines, and is empty for null or empty html. ``neighbour_id`` is
    the page it was diffed against and ``n_shared`` is the number of aligned lines. Blank pages and duplicates, such
    as repeated rows, are skipped as neighbours. A page that is nearly all template loses the lines it shares with
    two distinct pages. A page that is blank, has no host or has only duplicates on its host gets no neighbour, and
    only its marked-up boilerplate is removed.

    Each page's text is shuffled once. Hosts that span multiple partitions are parsed a second time to collect the
    hashes of the pages near the boundaries. ``ranges`` is the number of range partitions and defaults to the number
    of shuffle partitions. A few URLs per partition are collected to the driver to choose the bounds.
    """
    spark = pages.sparkSession
    pages = with_skew_salt(pages.select("page_id", "url", "html"), "page_id")
    keyed_df = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        _sort_key(),
        utf8_bytes("html").alias("html"),
    )
    range_bounds = _sample_range_bounds(keyed_df, ranges or shuffle_partitions(spark))
    boundaries_bc = spark.sparkContext.broadcast(
        _collect_boundary_runs(keyed_df, range_bounds)
    )
    return map_records(
        _partition_and_sort_outlines(keyed_df, range_bounds, with_text=True),
        partial(_extract_partition, boundaries_bc),
        _RESULT_SCHEMA,
    )

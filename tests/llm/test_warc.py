"""Tests that synthetic pages round-trip through WARC archives and that a simple sequential reader can parse them."""

import gzip
import hashlib
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from staypipe.llm.files import coalesce_ranges, create_file
from staypipe.llm.warc import write_warc
from tests.comparison import assert_same_rows
from tests.llm.corpus import PAGES_SCHEMA, random_text, with_clashing_columns

LARGE, JUST_SHORT = "é" * 500, "x" * 999

# Page id, URL, HTML, and the id of the page that a revisit record refers to.
CASES = [
    (1, "http://a.example/1", LARGE, 9),
    (None, "http://a.example/none", LARGE, 9),
    (9, "http://a.example/9", LARGE, None),
    (9, "http://a.example/9", LARGE, None),
    (2, "http://a.example/2", JUST_SHORT, None),
    (3, "http://a.example/2", JUST_SHORT, None),
    (4, None, None, None),
    (5, "", "", None),
    (
        6,
        " http://ü.example/a b\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\n\0\r\n\r\n",
        None,
    ),
    (7, "about:invalid", random_text(200_000, "long"), None),
    *(
        (n, f"http://b.example/{n}", "hot " * 300, 199 if n < 199 else None)
        for n in range(100, 200)
    ),
]


def expected_record(
    page_id: int | None, url: str | None, html: str | None, refers_to: int | None
) -> tuple:
    payload = (html or "").encode()
    return (
        page_id,
        url,
        "revisit" if refers_to else "response",
        refers_to,
        hashlib.sha1(payload).hexdigest(),
        payload,
    )


@pytest.fixture
def pages(frame):
    return with_clashing_columns(frame([case[:3] for case in CASES], PAGES_SCHEMA))


def test_pages_round_trip_with_full_and_filtered_index(pages, as_if_large, tmp_path):
    archives = write_warc(pages, str(tmp_path / "crawl"))
    assert_same_rows(
        archives.read_resolved(archives.index),
        [expected_record(*case) for case in CASES],
    )
    selected = archives.index.filter("url = 'http://a.example/1'")
    assert_same_rows(archives.read_resolved(selected), [expected_record(*CASES[0])])
    assert archives.read(selected).first().payload is None


def test_archives_are_standard_warc_and_byte_reproducible(pages, tmp_path):
    for name in "ab":
        write_warc(
            pages, str(tmp_path / name), captured_at=datetime(2024, 2, 15, tzinfo=UTC)
        )
    first, second = (
        [path.read_bytes() for path in sorted(tmp_path.glob(f"{n}/*.warc.gz"))]
        for n in "ab"
    )
    assert first == second
    remaining = gzip.decompress(b"".join(first))
    records = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        records.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
        assert header.startswith(b"WARC/1.1\r\n")
        remaining = remaining[int(records[-1]["Content-Length"]) :].removeprefix(
            b"\r\n\r\n"
        )
    response_ids = {
        record["WARC-Record-ID"]
        for record in records
        if record["WARC-Type"] == "response"
    }
    assert len(records) == len(CASES) + len(first)
    assert {
        record["WARC-Refers-To"]
        for record in records
        if record["WARC-Type"] == "revisit"
    } < response_ids


def test_nearby_ranges_are_coalesced_up_to_max_read_size():
    ranges = [(0, 10), (0, 10), (15, 10), (100, 30), (130, 30), (160, 500), (660, 1)]
    groups = coalesce_ranges(
        ({"offset": offset, "length": length} for offset, length in ranges),
        max_gap=5,
        max_read=60,
    )
    assert [[byte_range["offset"] for byte_range in group] for group in groups] == [
        [0, 0, 15],
        [100, 130],
        [160],
        [660],
    ]


def test_reading_truncated_archive_raises(frame, tmp_path):
    archives = write_warc(
        frame([(1, "http://a.example/", LARGE)], PAGES_SCHEMA), str(tmp_path / "crawl")
    )
    (path,) = tmp_path.glob("crawl/*.warc.gz")
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="ends before"):
        archives.read(archives.index).collect()


def test_failed_write_leaves_no_file_at_target_path(tmp_path):
    with pytest.raises(ZeroDivisionError), create_file(
        str(tmp_path / "archive")
    ) as stream:
        stream.write(b"half" * (1 // 0))
    assert not (tmp_path / "archive").exists()


def test_handles_empty_input(frame, tmp_path):
    archives = write_warc(frame([], PAGES_SCHEMA), str(tmp_path / "crawl"))
    assert archives.read_resolved(archives.index).collect() == []

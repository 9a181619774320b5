import dataclasses
from datetime import datetime

import pytest

from staypipe.filesystem import FileSystem
from staypipe.sources.control import INITIAL_WATERMARK, ControlTable, UnregisteredSource
from staypipe.sources.table import DailyTable, KeyedTable, Table
from tests.comparison import assert_same_rows

KEY_VALUE_SCHEMA = "k int, v string"


def refuse(stored):
    raise InterruptedError


def test_replace_accepts_rows_read_from_same_table(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.count() == 0
    table.append(frame([(1, "a"), (2, "b")], KEY_VALUE_SCHEMA))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("k = 2"))
    assert_same_rows(table.read(), [(2, "b")])
    assert snapshot_df.count() == 2


def test_unpublished_write_is_not_visible(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), seed=frame([(1, "a")], KEY_VALUE_SCHEMA))
    with pytest.raises(InterruptedError):
        dataclasses.replace(table, audit=refuse).replace(
            frame([(2, "lost")], KEY_VALUE_SCHEMA), "first"
        )
    assert not table.has("first")
    table.append(frame([(3, "c")], KEY_VALUE_SCHEMA), "first")
    assert_same_rows(table.read(), [(1, "a"), (3, "c")])


def test_labelled_write_is_idempotent_after_compaction(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA, compact_after=0)
    table.append(frame([(1, "a")], KEY_VALUE_SCHEMA), "monday")
    assert_same_rows(
        table.append(frame([(1, "again")], KEY_VALUE_SCHEMA), "monday"), [(1, "a")]
    )
    assert_same_rows(Table(spark, str(tmp_path)).read(), [(1, "a")])


def test_write_does_not_list_full_commit_history(spark, frame, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    original_glob = FileSystem.glob_descending
    listings = []

    def glob_spy(fs, folder, pattern):
        listings.append(list(original_glob(fs, folder, pattern)))
        return iter(listings[-1])

    monkeypatch.setattr("staypipe.sources.table._MARKERS_PER_FOLDER", 3)
    monkeypatch.setattr(FileSystem, "glob_descending", glob_spy)
    for batch_id in [*range(8), 0]:
        table.append(frame([(batch_id, "a")], KEY_VALUE_SCHEMA), f"batch {batch_id}")
    assert max(map(len, listings)) == 3
    assert (table.count(), table.added(2, 7).count()) == (8, 5)


def test_reading_missing_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "absent")).read()


@pytest.mark.parametrize(
    "storage", [{}, {"compact_after": 0}, {"rewrite": True}], ids=str
)
def test_upsert_replaces_all_rows_per_key_and_appends_null_keys(
    spark, frame, tmp_path, storage
):
    seed_df = frame(
        [(1, "old"), (1, "old"), (2, "old"), (None, "old")], KEY_VALUE_SCHEMA
    )
    table = KeyedTable(spark, str(tmp_path), seed=seed_df, keys=["k"], **storage)
    table.upsert(frame([(1, "first"), (3, "first"), (None, "first")], KEY_VALUE_SCHEMA))
    table.upsert(frame([(3, "second"), (3, "second")], KEY_VALUE_SCHEMA))
    expected = [
        (1, "first"),
        (2, "old"),
        (3, "second"),
        (3, "second"),
        (None, "old"),
        (None, "first"),
    ]
    assert_same_rows(table.read(), expected)


def test_replace_days_overwrites_only_matching_partitions(spark, frame, tmp_path):
    schema = "v string, year int, month int, day int"
    table = DailyTable(spark, str(tmp_path), schema)
    table.replace_days(
        frame([("a", 2024, 1, 1), ("b", 2024, 1, 11), ("c", 2024, 1, 11)], schema)
    )
    table.replace_days(frame([("d", 2024, 1, 11)], schema))
    assert_same_rows(table.read(), [("a", 2024, 1, 1), ("d", 2024, 1, 11)])
    assert len(list(tmp_path.glob("*/year=2024/month=1/day=1"))) == 1

    table.compact()
    table.replace_days(frame([("e", 2024, 1, 1)], schema))
    assert_same_rows(table.read(), [("e", 2024, 1, 1), ("d", 2024, 1, 11)])


def test_control_table_tracks_watermarks_per_source(spark, tmp_path):
    writer = ControlTable(spark, str(tmp_path))
    reader = ControlTable(spark, str(tmp_path))
    watermark = datetime(2024, 2, 1, 0, 0, 0, 5)
    writer.register("a", "A ")
    assert reader.watermark("a") == INITIAL_WATERMARK
    writer.advance("a", watermark)
    writer.register("a", "b")
    assert reader.watermark("a") == watermark
    assert_same_rows(
        reader.read(),
        [("a", watermark), ("A ", INITIAL_WATERMARK), ("b", INITIAL_WATERMARK)],
    )


def test_reading_or_advancing_watermark_raises_for_unregistered_source(spark, tmp_path):
    control_table = ControlTable(spark, str(tmp_path))
    with pytest.raises(UnregisteredSource, match="'bookings'"):
        control_table.watermark("bookings")
    with pytest.raises(UnregisteredSource):
        control_table.advance("bookings", INITIAL_WATERMARK)

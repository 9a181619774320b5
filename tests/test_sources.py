"""Tests for file and topic sources. Hostnames and input records are synthetic."""

from datetime import UTC, datetime

import pytest

from staypipe.filesystem import FileSystem
from staypipe.schemas import BOOKING_KEY, BOOKINGS
from staypipe.sources.files import AVRO, read_hotel_csv, read_lines, read_records
from staypipe.sources.table import Table
from staypipe.sources.topic import FolderTopic, KafkaTopic, from_kafka_records
from tests.comparison import assert_same_rows
from tests.datasets import booking

EDGE_CASE_BOOKINGS = [
    booking(1, date_time=datetime(2024, 3, 10, 2, 30, 0, 7), guest_note="é😀\n" * 7000),
    booking(2, srch_ci="", guest_note=" "),
    (None,) * 10,
]


def test_reads_avro_glob_with_embedded_schema(spark, frame, tmp_path):
    frame(EDGE_CASE_BOOKINGS, BOOKINGS).write.format(AVRO).save(str(tmp_path / "files"))
    result_df = read_records(spark, f"{tmp_path}/files/*.avro", "avro")
    assert result_df.schema == BOOKINGS
    assert_same_rows(result_df, EDGE_CASE_BOOKINGS)


def test_rejects_unsupported_file_formats(spark):
    with pytest.raises(ValueError, match="xml"):
        read_records(spark, "anywhere", "xml")


def test_hotel_csv_preserves_coordinates_and_na_country_as_strings(spark, tmp_path):
    header = "Id,Name,Country,City,Address,Latitude,Longitude"
    (tmp_path / "a.csv").write_text(
        f'{header}\n1,"The ""Dune"", Inn",NA, Bay,,NA,17.10\n'
    )
    assert read_hotel_csv(spark, str(tmp_path)).collect() == [
        (1, 'The "Dune", Inn', "NA", " Bay", None, "NA", "17.10")
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "500")
    for filename, line_count in (("long.csv", 400), ("short.csv", 2)):
        (tmp_path / filename).write_text(
            "".join(f"line {line_no}\r\n" for line_no in range(1, line_count + 1))
        )
    lines = read_lines(spark, str(tmp_path)).collect()
    assert len(set(lines)) == 402
    assert all(line.line_text == f"line {line.line_no}" for line in lines)


def test_folder_topic_publish_is_idempotent_with_increasing_ids(spark, frame, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for _ in range(2):
        topic.publish(frame([("a",), ("a",)], "body string"), "first")
    start_time = datetime.now(UTC)
    topic.publish(frame([("b",)], "body string"))
    messages = sorted(topic.read().collect())
    assert [message.body for message in messages] == [b"a", b"a", b"b"]
    assert len({message.message_id for message in messages}) == 3
    assert topic.read(start_time).collect() == messages[2:]


def test_stream_ignores_uncommitted_publish(spark, frame, tmp_path, monkeypatch):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    bodies_df = frame([("a",)], "body string")
    messages = []
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        for commit_method in ("touch", "move"):
            patch.setattr(FileSystem, commit_method, lambda *args: 1 / 0)
        topic.publish(bodies_df, "first")
    topic.publish(bodies_df, "first")
    writer = topic.stream().writeStream.foreachBatch(
        lambda batch_df, batch_id: messages.extend(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert [message.body for message in messages] == [b"a"]


def test_kafka_reads_from_earliest_offset_or_timestamp(spark):
    topic = KafkaTopic(spark, "broker.invalid:9093", "weather")
    assert topic.read_options(datetime(1900, 1, 1))["startingOffsets"] == "earliest"
    assert (
        topic.read_options(datetime(1970, 1, 1, 0, 0, 5, 900_000))["startingTimestamp"]
        == "5000"
    )


def test_converts_kafka_records_to_messages_with_utc_timestamps(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    select_list = "5L AS offset, 3 AS partition, timestamp_micros(86400000001) AS timestamp, X'61' AS value"
    message = from_kafka_records(spark.sql(f"SELECT {select_list}")).first()
    assert message == (5 * 2**16 + 3, 3, datetime(1970, 1, 2, 0, 0, 0, 1), b"a")

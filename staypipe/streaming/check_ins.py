"""Stream-stream join of bookings with the weather readings near the hotel on the check-in date."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staypipe.functions.geo import geohash_area, match_precision, cell_index_in_area
from staypipe.operators.bookings import with_check_in
from staypipe.operators.hotel_weather import located_hotels
from staypipe.operators.weather import (
    decode_weather,
    filter_usable_readings,
    with_geohash,
)
from staypipe.scratch import small_frame
from staypipe.sources.table import Table
from staypipe.streaming.batches import StreamJob, write_batches_idempotently


def pairs_table(spark: SparkSession, folder: str) -> Table:
    schema = (
        "booking_id bigint, hotel_id bigint, arrived_at timestamp_ntz, check_in date, "
        "message_id bigint, precision int, avg_tmpr_c double"
    )
    return Table(spark, f"{folder}/pairs", schema)


def _block_id(df: DataFrame, num_blocks: int) -> Column:
    """Return a block id (salt) from the row hash, spreading exact duplicates within a task round-robin.

    Duplicates are interchangeable, so a retried task produces the same blocks regardless of row order.
    """

    def assign_round_robin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counters = defaultdict(count)
        for hashes in batches:
            yield pa.array(
                [
                    (value + next(counters[value])) % num_blocks
                    for value in hashes.to_pylist()
                ],
                pa.int32(),
            )

    return F.arrow_udf(assign_round_robin, "int").asNondeterministic()(
        F.xxhash64(*df.columns)
    )


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _salted_check_ins(
    changes: DataFrame, directory: DataFrame, booking_blocks: int, weather_blocks: int
) -> DataFrame:
    check_ins = with_check_in(changes).selectExpr(
        "id AS booking_id", "hotel_id", "arrived_at", "check_in"
    )
    check_ins = check_ins.dropna(subset=["hotel_id", "check_in"])
    # The salt also mitigates skew from high-volume hotels in the join with the hotel directory.
    hotels = located_hotels(directory).withColumn(
        "booking_block", _explode_block_ids(booking_blocks)
    )
    salted = check_ins.withColumn("booking_block", _block_id(check_ins, booking_blocks))
    joined = salted.join(hotels, ["hotel_id", "booking_block"])
    with_area = joined.withColumns(
        {"area": geohash_area("geohash"), "place": cell_index_in_area("geohash")}
    ).drop("geohash")
    return with_area.withColumn("weather_block", _explode_block_ids(weather_blocks))


def _salted_readings(
    messages: DataFrame, booking_blocks: int, weather_blocks: int
) -> DataFrame:
    return with_geohash(filter_usable_readings(decode_weather(messages))).select(
        "message_id",
        "avg_tmpr_c",
        F.col("reading_date").alias("check_in"),
        geohash_area("geohash_weather").alias("area"),
        cell_index_in_area("geohash_weather").alias("point"),
        F.pmod(F.hash("message_id"), F.lit(weather_blocks)).alias("weather_block"),
        _explode_block_ids(booking_blocks).alias("booking_block"),
    )


def check_in_pairs(
    changes: DataFrame,
    messages: DataFrame,
    directory: DataFrame,
    booking_blocks: int,
    weather_blocks: int,
) -> DataFrame:
    """Join each booking to every usable reading for its hotel's area and check-in date.

    Hot areas are not known in advance, so every (area, date) join key is salted on both sides: each booking is
    assigned one booking block and replicated across all weather blocks, and vice versa for readings.
    """
    check_ins = _salted_check_ins(changes, directory, booking_blocks, weather_blocks)
    readings = _salted_readings(messages, booking_blocks, weather_blocks)
    pairs = check_ins.join(
        readings, ["area", "check_in", "booking_block", "weather_block"]
    )
    return pairs.withColumn("precision", match_precision("place", "point"))


def start_check_in_join(
    changes: DataFrame,
    messages: DataFrame,
    directory: DataFrame,
    folder: str,
    booking_blocks: int = 4,
    weather_blocks: int = 2,
) -> StreamJob:
    """Incrementally append the ``check_in_pairs`` of the two streams.

    Both streams are kept in state, so either side may arrive first or arbitrarily late. The state includes readings
    from areas with no hotel, in case an updated ``directory`` adds hotels on restart. The block counts determine
    state partitioning, so the values from the first run apply for the lifetime of the checkpoint.
    """
    spark = changes.sparkSession
    table = pairs_table(spark, folder)
    salt_config = Table(spark, f"{folder}/tiling", "bookings int, weather int")
    requested_blocks = small_frame(
        spark, [(booking_blocks, weather_blocks)], salt_config.schema
    )
    pairs = check_in_pairs(
        changes,
        messages,
        directory,
        *salt_config.replace(requested_blocks, "first start").first(),
    )
    return StreamJob(
        write_batches_idempotently(pairs, folder, table, mode="append"), table
    )

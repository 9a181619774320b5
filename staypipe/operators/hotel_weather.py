"""Daily temperatures per hotel, and derived metrics for stays and cities.

Hotels with the same five-character geohash share their weather. Readings are aggregated per cell and day,
each hotel geohash uses its most precise cell with data, and hotels or bookings are joined last. Hotels are never
joined to individual readings, and an area has at most 1,024 geohashes regardless of its number of hotels.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staypipe.functions.dates import explode_date_range
from staypipe.functions.geo import (
    AREA_LENGTH,
    PRECISIONS,
    geohash_area,
    geohash_prefixes,
    geohash,
)
from staypipe.functions.numbers import sum_or_zero
from staypipe.functions.stays import MAX_NIGHTS
from staypipe.operators.bookings import plausible_stays, with_check_in
from staypipe.operators.skew import lookup_join
from staypipe.operators.weather import (
    POINT_DAY_KEY,
    aggregate_daily_readings,
    filter_usable_readings,
    with_geohash,
)

# A block plus the longest stay that starts in it must fit in a bigint bitmask, at one bit per day.
_BLOCK_DAYS = 32


def located_hotels(directory: DataFrame) -> DataFrame:
    """Return (hotel_id, geohash) for hotels with valid coordinates."""
    return directory.filter("located").select("hotel_id", "geohash")


def filter_to_hotel_areas(readings: DataFrame, directory: DataFrame) -> DataFrame:
    """Keep readings in areas that have a hotel. This drops most of the archive before any shuffle."""
    hotel_areas = (
        located_hotels(directory)
        .select(geohash_area("geohash").alias("area"))
        .distinct()
    )
    with_area = readings.withColumn("area", geohash("lat", "lng", AREA_LENGTH))
    # Safe to broadcast: there are at most 32 ** 3 areas.
    return with_area.join(F.broadcast(hotel_areas), "area", "semi").drop("area")


def _enclosing_hotel_cells(directory: DataFrame) -> DataFrame:
    """Return (geohash, cell), mapping each hotel geohash to its enclosing cell at every precision."""
    hotel_geohashes = located_hotels(directory).select("geohash").distinct()
    return hotel_geohashes.withColumn("cell", F.explode(geohash_prefixes("geohash")))


def _aggregate_by_cell_and_day(
    daily_readings: DataFrame, *agg_exprs: Column
) -> DataFrame:
    cell_readings = daily_readings.withColumn(
        "cell", F.explode(geohash_prefixes("geohash_weather"))
    )
    return cell_readings.groupBy("cell", "reading_date").agg(
        F.count("*").alias("points"), *agg_exprs
    )


def local_weather(directory: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the mean temperature per hotel geohash and day, at the highest precision that has a reading.

    Columns: geohash, reading_date, precision, points (the number of readings averaged) and avg_tmpr_c.
    """
    return closest_weather(
        directory, aggregate_daily_readings(filter_to_hotel_areas(weather, directory))
    )


def closest_weather(directory: DataFrame, daily_readings: DataFrame) -> DataFrame:
    """Compute ``local_weather`` from readings that have one row per point and day and a geohash_weather column."""
    precision = F.length("cell")
    return (
        _aggregate_by_cell_and_day(
            daily_readings, F.avg("avg_tmpr_c").alias("avg_tmpr_c")
        )
        .join(_enclosing_hotel_cells(directory), "cell")
        .groupBy("geohash", "reading_date")
        .agg(
            F.max(precision).alias("precision"),
            F.max_by("points", precision).alias("points"),
            F.max_by("avg_tmpr_c", precision).alias("avg_tmpr_c"),
        )
    )


def hotel_days(directory: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Join each located hotel to its ``local_weather`` rows."""
    return lookup_join(
        located_hotels(directory),
        daily_weather,
        ["geohash"],
        "inner",
        scatter_by=["hotel_id"],
    ).drop("geohash")


def weather_coverage(directory: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each hotel's count of daily readings at each exact precision, days covered and best precision."""
    point_days = (
        filter_usable_readings(filter_to_hotel_areas(weather, directory))
        .select(*POINT_DAY_KEY)
        .distinct()
    )
    cell_counts = (
        _aggregate_by_cell_and_day(with_geohash(point_days))
        .groupBy("cell")
        .agg(F.sum("points").alias("readings"), F.count("*").alias("days"))
    )

    def count_readings(length: int) -> Column:
        return sum_or_zero(F.when(F.length("cell") == length, F.col("readings")))

    exact_counts = {
        f"readings_{length}": count_readings(length) - count_readings(length + 1)
        for length in reversed(PRECISIONS)
    }
    counts = {**exact_counts, "days_covered": F.max("days")}
    coverage = (
        _enclosing_hotel_cells(directory)
        .join(cell_counts, "cell")
        .groupBy("geohash")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(F.length("cell")).alias("best"),
        )
    )
    return lookup_join(
        directory.select("hotel_id", "geohash"),
        coverage,
        ["geohash"],
        scatter_by=["hotel_id"],
    ).select(
        "hotel_id",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
        F.col("best").alias("best_precision"),
    )


def _join_local_weather(
    bookings: DataFrame, directory: DataFrame, weather: DataFrame, time_col: str
) -> DataFrame:
    """Left join bookings to ``weather`` on their hotel's geohash and ``time_col``.

    Hot keys for the second join are detected from booking counts per hotel and time, so the first runs only once.
    """
    hotels = located_hotels(directory)
    join_options = {"scatter_by": ["booking_id"]}
    booking_counts = (
        bookings.groupBy("hotel_id", time_col).count().join(hotels, "hotel_id")
    )
    geohashed = lookup_join(bookings, hotels, ["hotel_id"], **join_options)
    return lookup_join(
        geohashed,
        weather,
        ["geohash", time_col],
        skewed_like=booking_counts,
        weight="count",
        **join_options,
    )


def weather_at_check_in(
    bookings: DataFrame,
    directory: DataFrame,
    daily_weather: DataFrame,
    max_age_days: int = 7,
) -> DataFrame:
    """Join each booking to its hotel's latest ``local_weather`` on check-in or up to ``max_age_days`` before.

    Each day's weather is forward-filled until the next reading, which turns the as-of join into an equi-join.
    """
    next_reading_date = F.lead("reading_date").over(
        Window.partitionBy("geohash").orderBy("reading_date")
    )
    valid_until = F.least(
        F.date_sub(next_reading_date, 1), F.date_add("reading_date", max_age_days)
    )
    filled = explode_date_range(
        daily_weather.withColumn("last_use", valid_until),
        "check_in",
        "reading_date",
        "last_use",
    )
    weather_lookup = filled.select(
        "geohash", "check_in", "reading_date", "precision", "avg_tmpr_c"
    )
    check_ins = with_check_in(bookings).selectExpr(
        "id AS booking_id", "hotel_id", "check_in"
    )
    return _join_local_weather(check_ins, directory, weather_lookup, "check_in").drop(
        "geohash"
    )


def weather_during_stays(
    bookings: DataFrame, directory: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Return each plausible stay with the count, mean and first-to-last trend of its nightly temperatures.

    Dates are bucketed into fixed-size blocks. Each block holds an array of temperatures for the days that a stay
    starting in it can span, at most 60, and a bitmask of the days that have one. Each stay needs one lookup and
    slices the array using bit counts, which avoids exploding stays into nights.
    """

    def block_sql(day: str) -> str:
        return f"CAST(floor(unix_date({day}) / {_BLOCK_DAYS}) AS int)"

    def day_bit_sql(day: str) -> str:
        return f"shiftleft(1L, unix_date({day}) - block * {_BLOCK_DAYS})"

    def count_readings_before(day: str) -> Column:
        return F.expr(f"coalesce(bit_count(day_bits & ({day_bit_sql(day)} - 1)), 0)")

    earliest_check_in = f"date_sub(reading_date, {MAX_NIGHTS - 1})"
    blocks = (
        daily_weather.withColumn(
            "block",
            F.expr(
                f"explode(sequence({block_sql(earliest_check_in)}, {block_sql('reading_date')}))"
            ),
        )
        .groupBy("geohash", "block")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(reading_date, avg_tmpr_c))).avg_tmpr_c AS listed"
            ),
            F.expr(f"bit_or({day_bit_sql('reading_date')}) AS day_bits"),
        )
    )
    stays = plausible_stays(bookings).selectExpr(
        "id AS booking_id", "hotel_id", "check_in", "stay_duration"
    )
    return (
        _join_local_weather(
            stays.withColumn("block", F.expr(block_sql("check_in"))),
            directory,
            blocks,
            "block",
        )
        .withColumn("skipped", count_readings_before("check_in"))
        .withColumn(
            "nights",
            count_readings_before("date_add(check_in, stay_duration)")
            - F.col("skipped"),
        )
        .withColumn("degrees", F.expr("slice(listed, skipped + 1, nights)"))
        .selectExpr(
            *stays.columns,
            "nights AS nights_with_weather",
            "try_divide(aggregate(degrees, 0D, (total, night) -> total + night), nights) AS mean_c",
            "get(degrees, nights - 1) - get(degrees, 0) AS trend_c",
        )
    )


def demand_by_temperature(
    bookings: DataFrame,
    directory: DataFrame,
    daily_weather: DataFrame,
    band_width_c: int = 5,
) -> DataFrame:
    """Count hotel days and check-ins per country, city and temperature band, including days without guests."""
    band = F.try_multiply(
        F.floor(F.round("avg_tmpr_c", 6) / band_width_c), F.lit(band_width_c)
    )
    daily_bands = daily_weather.select(
        "geohash", F.col("reading_date").alias("check_in"), band.alias("band_low_c")
    )
    location_cols = ["country", "city", "geohash"]
    hotels = directory.filter("located").select("hotel_id", *location_cols)

    hotel_counts = hotels.groupBy(*location_cols).agg(F.count("*").alias("hotels"))
    day_counts = daily_bands.groupBy("geohash", "band_low_c").agg(
        F.count("*").alias("days")
    )
    supply = lookup_join(
        hotel_counts,
        day_counts,
        ["geohash"],
        "inner",
        skewed_like=hotels,
        scatter_by=location_cols,
    ).withColumn("hotel_days", F.col("hotels") * F.col("days"))

    arrivals = (
        with_check_in(bookings)
        .groupBy("hotel_id", "check_in")
        .count()
        .join(hotels, "hotel_id")
        .groupBy(*location_cols, "check_in")
        .agg(F.sum("count").alias("check_ins"))
    )
    demand = arrivals.join(daily_bands, ["geohash", "check_in"])
    return (
        supply.unionByName(demand, allowMissingColumns=True)
        .groupBy("country", "city", "band_low_c")
        .agg(
            F.sum("hotel_days").alias("hotel_days"),
            sum_or_zero("check_ins").alias("check_ins"),
        )
        .withColumn("check_ins_per_day", F.col("check_ins") / F.col("hotel_days"))
    )

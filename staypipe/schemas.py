"""Schemas and keys of the warehouse's tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


BOOKINGS = _build_schema(
    id=LongType(),
    hotel_id=LongType(),
    date_time=TimestampNTZType(),
    srch_ci=StringType(),
    srch_co=StringType(),
    srch_children_cnt=IntegerType(),
    srch_adults_cnt=IntegerType(),
    is_package=IntegerType(),
    user_id=LongType(),
    guest_note=StringType(),
)
BOOKING_CHANGES = StructType([*BOOKINGS, StructField("arrived_at", TimestampNTZType())])
BOOKING_COLUMNS = tuple(BOOKINGS.names)
BOOKING_KEY = ("id", "hotel_id")

# Coordinates remain strings until cleaning, because the source files use "NA" for missing values.
HOTELS = _build_schema(
    id=LongType(),
    name=StringType(),
    country=StringType(),
    city=StringType(),
    address=StringType(),
    latitude=StringType(),
    longitude=StringType(),
)
HOTEL_LINES = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

ADDRESS_COLUMNS = ("name", "address", "city", "country")
GAZETTEER = _build_schema(
    place_id=LongType(),
    name=StringType(),
    address=StringType(),
    city=StringType(),
    country=StringType(),
    lat=DoubleType(),
    lng=DoubleType(),
)

# The fields of a weather reading, in the order they appear in a message body.
WEATHER = _build_schema(
    lng=DoubleType(),
    lat=DoubleType(),
    avg_tmpr_f=DoubleType(),
    avg_tmpr_c=DoubleType(),
    wthr_date=StringType(),
    year=IntegerType(),
    month=IntegerType(),
    day=IntegerType(),
)
MESSAGES = _build_schema(
    message_id=LongType(),
    partition_no=IntegerType(),
    enqueued_time=TimestampNTZType(),
    body=BinaryType(),
)

LOAD_CONTROL = _build_schema(tablename=StringType(), start_time=TimestampNTZType())

# Schemas of the derived tables. A hotel record has a file_name if it was parsed from raw CSV lines.
_HOTEL_RECORD = "name string, country string, city string, address string, latitude double, longitude double, geohash string"
_READING = f"{_to_ddl(WEATHER)}, geohash_weather string"
_MATCH = f"file_name string, {_HOTEL_RECORD}, {_READING}, precision int"

HOTEL_TABLE = f"file_name string, id bigint, {_HOTEL_RECORD}"
REJECTED_LINES = "file_name string, line_no bigint, status string, line_text string"
READINGS = f"message_id bigint, partition_no int, {_READING}"
MATCHES = f"hotel_id bigint, {_MATCH}"
PAIRED_BOOKINGS = (
    f"booking_id bigint, {_to_ddl(BOOKINGS[1:])}, idle_days int, stay_duration int, customer_preference string, "
    "with_children string, paired_since bigint"
)
STAYS = f"{PAIRED_BOOKINGS}, {_MATCH}"
STAY_GROUPS = "stay_group bigint, first_paired bigint, last_paired bigint"

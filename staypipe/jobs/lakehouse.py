"""End-to-end warehouse pipeline: loads bookings, hotels and weather, then builds reports, in resumable steps."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staypipe.concurrency import run_concurrently
from staypipe.functions.dates import to_naive_utc, timestamp_literal
from staypipe.functions.numbers import sum_or_zero
from staypipe.jobs.bookings import (
    IncrementalLoad,
    stage_bookings,
    write_validated,
    validated_table,
)
from staypipe.jobs.hotels import hotels_taken_in, take_in_hotels
from staypipe.jobs.pairs import refresh_pairs
from staypipe.jobs.weather import publish_new_files, store_new_readings
from staypipe.operators.bookings import label_stays
from staypipe.operators.geography import count_by_location
from staypipe.operators.idle import split_validated
from staypipe.operators.matching import (
    preference_counts,
    readings_per_hotel,
    top_preference,
)
from staypipe.operators.weather import is_warm
from staypipe.schemas import BOOKING_KEY, BOOKINGS
from staypipe.scratch import materialize, small_frame
from staypipe.sources.control import ControlTable
from staypipe.sources.dataset import BOOKING_SOURCE, Dataset
from staypipe.sources.geocoder import Geocoder
from staypipe.sources.jdbc import Database, DatabaseTable, DatabaseTarget
from staypipe.sources.lakehouse import Lakehouse
from staypipe.sources.table import KeyedTable, Table
from staypipe.sources.topic import Topic

log = logging.getLogger(__name__)

# A step writes its tables and returns a row count per stage.
Step = Callable[[], dict[str, int]]

_AUDIT_SCHEMA = "run_start timestamp_ntz, stage string, row_count bigint"


@dataclass(frozen=True)
class LakehouseRun:
    """A single pipeline run that reads ``inputs`` and writes its tables under ``root``.

    The warehouse and control tables are seeded from ``inputs``. If ``database`` is set, its ``booking_staging``
    and ``booking_warehouse`` tables serve as staging and warehouse (the latter must already exist), and the hotel
    table is copied to its ``hotels`` table, which the reports then read. If ``broker`` is not set, a directory-backed
    topic is used. ``geocoder`` resolves addresses missing from the gazetteer. If ``keep_pairs`` is set, the matches
    and stay rows are persisted; otherwise they are only counted.

    A run is identified by ``run_start``, and rerunning it skips completed steps. Hotel and weather files are
    tracked individually, so neither a resumed nor a later run appends or publishes a file twice. The exception is
    a ``broker``, which retains the messages from a run that was interrupted while publishing.
    """

    inputs: Dataset
    root: str
    run_start: datetime
    database: Database | None = None
    broker: Topic | None = None
    geocoder: Geocoder | None = None
    keep_pairs: bool = False

    def load(self) -> None:
        """Run the pending booking, hotel and weather load steps. The three flows run concurrently."""
        run_concurrently(
            self.inputs.spark, *(partial(self._do, *flow) for flow in self._flows)
        )

    def run(self) -> DataFrame:
        """Run all pending steps, ending with the reports, and return the run's audit rows: (stage, row_count)."""
        self.load()
        self._do(self._report)
        steps = [step for flow in self._flows for step in flow] + [self._report]
        audit_df = reduce(DataFrame.union, (self._audit(step).read() for step in steps))
        return audit_df.filter(
            F.col("run_start") == timestamp_literal(self.run_start)
        ).drop("run_start")

    @cached_property
    def store(self) -> Lakehouse:
        return Lakehouse(self.inputs.spark, self.root)

    @cached_property
    def staging(self) -> Table | DatabaseTable:
        if self.database:
            return self.database.table("booking_staging")
        return Table(
            self.inputs.spark,
            f"{self.root}/booking_staging",
            self.inputs.bookings.schema,
        )

    @cached_property
    def warehouse(self) -> KeyedTable | DatabaseTarget:
        spark = self.inputs.spark
        path = f"{self.root}/booking_warehouse"
        if self.database:
            journal = Table(spark, f"{path}_journal", BOOKINGS)
            return DatabaseTarget(
                self.database.table("booking_warehouse"), BOOKING_KEY, journal
            )
        return KeyedTable(
            spark,
            path,
            seed=self.inputs.booking_warehouse,
            keys=BOOKING_KEY,
            rewrite=True,
        )

    @cached_property
    def control(self) -> ControlTable:
        return ControlTable(
            self.inputs.spark,
            f"{self.root}/load_control",
            seed=self.inputs.load_control,
        )

    @cached_property
    def topic(self) -> Topic:
        return self.broker or self.store.topic

    @cached_property
    def validated(self) -> Table:
        return validated_table(
            self.inputs.spark,
            f"{self.root}/validated_bookings",
            self.inputs.bookings.schema,
        )

    @property
    def _label(self) -> str:
        return f"run at {to_naive_utc(self.run_start).isoformat()}"

    @property
    def _flows(self) -> list[list[Step]]:
        """The steps of each flow: the upstream step first, then the steps that depend on its output."""
        return [
            [self._stage_bookings, self._upsert_bookings, self._validate_bookings],
            [self._load_hotels],
            [self._load_weather],
        ]

    def _audit(self, step: Step) -> Table:
        return self.store.table(f"audit/{step.__name__.lstrip('_')}", _AUDIT_SCHEMA)

    def _do(self, step: Step, *downstream_steps: Step) -> None:
        """Run ``step``, then ``downstream_steps`` concurrently, skipping steps already audited for this run."""
        audit_table = self._audit(step)
        if not audit_table.has(self._label):
            row_counts = step()
            log.info("%s: %s", self._label, row_counts)
            rows = [
                (to_naive_utc(self.run_start), *stage_count)
                for stage_count in row_counts.items()
            ]
            audit_table.append(
                small_frame(self.inputs.spark, rows, _AUDIT_SCHEMA).coalesce(1),
                self._label,
            )
        if downstream_steps:
            run_concurrently(
                self.inputs.spark,
                *(partial(self._do, next_step) for next_step in downstream_steps),
            )

    @property
    def _booking_load(self) -> IncrementalLoad:
        return IncrementalLoad(BOOKING_SOURCE, self.warehouse, self.control)

    def _staged(self) -> DataFrame | DatabaseTable:
        return self.staging if self.database else self.staging.read()

    def _stage_bookings(self) -> dict[str, int]:
        n_staged = stage_bookings(self.inputs.bookings, self.staging)
        # Count here, because a resumed upsert may have already committed its merge and watermark.
        pending_df = self._booking_load.pending(self._staged())
        n_extracted, n_before = run_concurrently(
            self.inputs.spark, pending_df.count, self.warehouse.count
        )
        return {
            "bookings_staged": n_staged,
            "bookings_extracted": n_extracted,
            "warehouse_before": n_before,
        }

    def _upsert_bookings(self) -> dict[str, int]:
        self._booking_load.run(self._staged(), self.run_start)
        return {"warehouse_after": self.warehouse.count()}

    def _load_hotels(self) -> dict[str, int]:
        take_in_hotels(
            self.store, self.inputs.hotels, self.inputs.gazetteer, self.geocoder
        )
        if self.database:
            self.database.table("hotels").refill(self.store.hotels.read())
        return dict(
            zip(
                ("hotels_raw", "hotels_bad", "hotels_good", "hotels_clean"),
                hotels_taken_in(self.store),
            )
        )

    def _load_weather(self) -> dict[str, int]:
        publish_new_files(self.store, self.inputs.weather, self.topic)
        store_new_readings(self.topic, self.store.readings)
        return {"weather_decoded": self.store.readings.count()}

    def _validate_bookings(self) -> dict[str, int]:
        # Validation makes several passes, which cost far less over staged Parquet than over Avro or a database.
        bookings_df = self.inputs.bookings if self.database else self.staging.read()
        valid_df, invalid_df = write_validated(bookings_df, self.validated, self._label)
        return {
            "bookings_valid": valid_df.count(),
            "bookings_invalid": invalid_df.count(),
        }

    def _report(self) -> dict[str, int]:
        hotels_df = (
            materialize(self.database.table("hotels").read())
            if self.database
            else self.store.hotels.read()
        )
        readings_df, (valid_df, _) = self.store.readings.read(), split_validated(
            self.validated.read()
        )
        if self.keep_pairs:
            refresh_pairs(self.store, valid_df)
        booking_counts_df = valid_df.groupBy("hotel_id").agg(
            F.count("*").alias("booking_count")
        )

        def write_report(name: str, df: DataFrame) -> DataFrame:
            return self.store.table(name).replace(df, self._label)

        def write_preference_reports() -> tuple[int, int]:
            matched_df = materialize(
                readings_per_hotel(hotels_df, readings_df, warm=is_warm())
            )
            warm_df = matched_df.filter("warm > 0").selectExpr(
                "hotel_id", "warm AS readings"
            )
            pair_counts_df = write_report(
                "preference_counts", preference_counts(label_stays(valid_df), warm_df)
            )
            write_report("top_preference", top_preference(pair_counts_df))
            intended_df = pair_counts_df.filter("banding = 'intended'")
            return (
                matched_df.agg(sum_or_zero("readings")).first()[0],
                intended_df.agg(sum_or_zero("pair_count")).first()[0],
            )

        (n_matches, n_warm_stays), *_ = run_concurrently(
            self.inputs.spark,
            write_preference_reports,
            lambda: write_report(
                "bookings_by_country",
                count_by_location(booking_counts_df, hotels_df, "country"),
            ),
            lambda: write_report(
                "bookings_by_city",
                count_by_location(booking_counts_df, hotels_df, "city"),
            ),
        )
        return {"hotel_weather": n_matches, "warm_stays": n_warm_stays}

"""Business rules for stays: duration, duration bands, children and valid idle-day gaps."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from staypipe.functions.dates import parse_iso_date


class StayBand(NamedTuple):
    name: str
    label: str
    shortest: int
    longest: int

    @property
    def condition(self) -> str:
        """SQL predicate matching rows whose ``stay_duration`` falls in this band."""
        return f"stay_duration >= {self.shortest} AND stay_duration <= {self.longest}"


# Stay bands with their report labels and inclusive duration ranges in nights.
STAY_BANDS = (
    StayBand("short", "Short Stay", 1, 1),
    StayBand("standard", "Standard Stay", 2, 7),
    StayBand("extended", "Standard Extended Stay", 8, 14),
    StayBand("long", "Long Stay", 15, 29),
)
ERRONEOUS_LABEL = "Erroneous data"

# Coarser legacy bands, kept so that figures in older reports can be reproduced.
TWO_TIER_STAY_BANDS = (
    StayBand("short", "Short Stay", 1, 1),
    StayBand("standard", "Standard Stay", 2, 29),
)

MAX_NIGHTS = STAY_BANDS[-1].longest

# A booking is valid if the number of preceding days with no check-in at its hotel is in this range (inclusive).
MIN_IDLE_DAYS = 2
MAX_IDLE_DAYS = 30


def check_in() -> Column:
    """Return a booking's check-in date, or null if it cannot be parsed."""
    return parse_iso_date("srch_ci")


def stay_duration() -> Column:
    """Return check-out minus check-in in days (may be zero or negative), or null if either cannot be parsed."""
    return F.datediff(parse_iso_date("srch_co"), check_in())


def is_plausible_stay() -> Column:
    """Return whether ``stay_duration`` falls in any stay band."""
    return F.expr(f"stay_duration BETWEEN {STAY_BANDS[0].shortest} AND {MAX_NIGHTS}")


def stay_band(bands: Sequence[StayBand] = STAY_BANDS) -> Column:
    """Return the band label for ``stay_duration``, or ``ERRONEOUS_LABEL`` if it is null or matches no band."""
    cases = " ".join(f"WHEN {band.condition} THEN '{band.label}'" for band in bands)
    return F.expr(f"CASE {cases} ELSE '{ERRONEOUS_LABEL}' END")


def has_children() -> Column:
    """Return whether a booking includes children. A null count is treated as zero."""
    return F.expr("coalesce(srch_children_cnt > 0, false)")


def with_children() -> Column:
    """Format ``has_children`` as "Yes" or "No" for reports."""
    return F.when(has_children(), "Yes").otherwise("No")


def is_valid_gap(idle_days_col: str = "idle_days") -> Column:
    """Return whether the number of idle days before a booking is in the valid range."""
    return F.expr(f"{idle_days_col} BETWEEN {MIN_IDLE_DAYS} AND {MAX_IDLE_DAYS}")

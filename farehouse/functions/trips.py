"""Derived columns for individual trips. All functions are safe to use on uncleaned data."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from farehouse.functions.numbers import round_half_away

# Rate codes of trips to or from an airport.
AIRPORT_RATE_CODES = (2, 3)

# Trips of at most this many minutes are too short for a meaningful speed.
MIN_MINUTES_FOR_SPEED = 0.5


def speed_mph(miles: Column, minutes: Column) -> Column:
    """Return the speed in mph, or null if the trip is too short to measure reliably."""
    return when(minutes > MIN_MINUTES_FOR_SPEED, miles / (minutes / 60))


def tip_percentage(tip: Column, fare: Column) -> Column:
    """Return the tip as a percentage of the fare, to two decimals; 0 unless the fare is positive."""
    return when(fare > 0, round_half_away(tip / fare * 100, 2)).otherwise(0.0)


def airport_flag(rate_code: Column) -> Column:
    """Return 1 for an airport rate code, 0 for any other code, and null for a null code."""
    return rate_code.isin(*AIRPORT_RATE_CODES).cast("int")

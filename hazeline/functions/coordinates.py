"""Repair, validate and round coordinates given in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

# Weather join keys use coordinates rounded to six decimal places.
KEY_SCALE = 1e6


def is_swapped(latitude: Column, longitude: Column) -> Column:
    """Check whether the latitude is out of range while the longitude would be a valid latitude."""
    return (F.abs(latitude) > 90) & (F.abs(longitude) <= 90)


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def repair_position(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Return `latitude` and `longitude`, corrected if swapped. Both are null if the position is still invalid."""
    is_valid = is_valid_position(latitude, longitude)
    needs_swap = is_swapped(latitude, longitude) & is_valid_position(
        longitude, latitude
    )
    return {
        "latitude": when(is_valid, latitude).when(needs_swap, longitude),
        "longitude": when(is_valid, longitude).when(needs_swap, latitude),
    }


def key_coordinate(degrees: Column) -> Column:
    """Round a coordinate half-even to six decimal places, so that the same location gives the same join key."""
    return rint(degrees * KEY_SCALE) / KEY_SCALE

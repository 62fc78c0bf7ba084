"""Column expressions used across the stages."""

from plantgrid.functions.columns import (
    bucket_start,
    day_of,
    epoch_micros,
    epoch_seconds,
    nan_to_null,
    point_from_file_name,
    round_half_even,
    seconds_to_timestamp,
)

__all__ = [
    "bucket_start",
    "day_of",
    "epoch_micros",
    "epoch_seconds",
    "nan_to_null",
    "point_from_file_name",
    "round_half_even",
    "seconds_to_timestamp",
]

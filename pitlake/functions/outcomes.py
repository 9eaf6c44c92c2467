"""Column expressions for race and sprint outcomes. Boolean flags are null when their input is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def is_win(position: str = "final_position") -> Column:
    """Return whether the car finished first."""
    return col(position) == 1


def is_podium(position: str = "final_position") -> Column:
    """Return whether the car finished in the top three."""
    return col(position).between(1, 3)


def has_points(points: str = "points") -> Column:
    """Return whether the car scored points."""
    return col(points) > 0


def points_or_zero(points: str = "points") -> Column:
    """Cast points to double, replacing null with zero."""
    return expr(f"coalesce(double({points}), 0D)")


def total_points(points: str = "points") -> Column:
    """Sum the points in a group, treating nulls as zero."""
    return expr(f"coalesce(sum({points}), 0D)")

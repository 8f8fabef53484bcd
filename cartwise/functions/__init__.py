"""Column expressions shared by the operators (all JVM-side built-ins)."""

from cartwise.functions.columns import (
    CUTOFF_DATE,
    day_name,
    line_key,
    rnd,
    sunday_week,
    utrim,
    week_start,
)

__all__ = ["CUTOFF_DATE", "day_name", "line_key", "rnd", "sunday_week", "utrim", "week_start"]

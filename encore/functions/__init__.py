"""Column expressions shared by the jobs (time, text and catalog formatting)."""

from encore.functions.time import (
    calendar_parts, start_time, utc_date, weekday_sunday0,
)

"""Column expressions shared by the jobs; all are JVM built-ins unless the name says udf."""

from encore.functions.time import (calendar_parts, epoch_ms_to_second, epoch_ms_to_timestamp,
                                   file_date, hour_of_day_utc, timestamp_to_epoch_ms,
                                   timestamp_text_ms, weekday_label)
from encore.functions.text import flag_event, lowercase, strict_double, strict_int

__all__ = ["calendar_parts", "epoch_ms_to_second", "epoch_ms_to_timestamp", "file_date",
           "hour_of_day_utc", "timestamp_to_epoch_ms", "timestamp_text_ms", "weekday_label",
           "flag_event", "lowercase", "strict_double", "strict_int"]

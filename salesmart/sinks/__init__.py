"""Table writes: whole-table overwrite, appends and period loads, each in effect as a whole."""

from salesmart.sinks.tables import (
    append_periods,
    log_append,
    read_or_empty,
    replace_keys,
    replace_periods,
    stage_append,
    table_overwrite,
)

__all__ = ["append_periods", "log_append", "read_or_empty", "replace_keys", "replace_periods",
           "stage_append", "table_overwrite"]

"""Audit log text: type prefixes, step messages, error text, run context."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message prefix of each log type (compared case-insensitively) and the
# fallback for any other type, including null.
LOG_PREFIXES = {
    "S": "Success! ",
    "I": "Information! ",
    "W": "Warning! ",
    "E": "Error! ",
}
UNKNOWN_PREFIX = "Event Type Not Known! Message: "

MESSAGE_WIDTH = 4000
NAME_WIDTH = 50

DAILY_PROCESS = "uspOrderRevenueDaily"
MONTHLY_PROCESS = "uspTopProductsMonthly"


def log_prefix(log_type: Column) -> Column:
    """The message prefix of a log type, compared case-insensitively."""
    upper = F.upper(log_type)
    expr = None
    for code, prefix in LOG_PREFIXES.items():
        expr = (F.when(upper == code, F.lit(prefix)) if expr is None
                else expr.when(upper == code, F.lit(prefix)))
    return expr.otherwise(F.lit(UNKNOWN_PREFIX))


def prefixed_message(log_type: Column, message: Column) -> Column:
    """Prefix + message cut to the log's width; null when the message is null."""
    return F.substring(F.concat(log_prefix(log_type), message), 1, MESSAGE_WIDTH)


def prefixed_text(log_type: str | None, message: str | None) -> str | None:
    """``prefixed_message`` for one value on Spark's driver (a run's own events)."""
    if message is None:
        return None
    prefix = LOG_PREFIXES.get((log_type or "").upper(), UNKNOWN_PREFIX)
    return (prefix + message)[:MESSAGE_WIDTH]


def cut(text: Column, width: int = NAME_WIDTH) -> Column:
    """The first ``width`` characters (code points), white space untouched."""
    return F.substring(text, 1, width)


def step_start_message(step: str) -> str:
    """'Starting <step> step.'"""
    # The load step's start message is capitalised differently from the rest.
    if step == "load":
        return "Starting Load Step."
    return f"Starting {step} step."


def step_finish_message(step: str, rows) -> Column:
    """'Finished <step> step. <n> rows moved into <step> table.'"""
    rows_col = rows if isinstance(rows, Column) else F.lit(int(rows))
    return F.concat_ws(
        "",
        F.lit(f"Finished {step} step. "),
        rows_col.cast("string"),
        F.lit(f" rows moved into {step} table."),
    )


def step_messages(rows_extracted: Column) -> Column:
    """The six messages of a successful daily run, as an ordered array."""
    return F.array(
        F.lit(step_start_message("extract")),
        step_finish_message("extract", rows_extracted),
        F.lit(step_start_message("transform")),
        step_finish_message("transform", 1),
        F.lit(step_start_message("load")),
        step_finish_message("load", 1),
    )


def error_message(number: Column, severity: Column, state: Column,
                  procedure: Column, line: Column, message: Column) -> Column:
    """Audit text of a caught error; missing parts print as nothing."""
    def part(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    return F.concat(
        F.lit("Error Number: "), part(number),
        F.lit(". Error Severity: "), part(severity),
        F.lit(". Error State: "), part(state),
        F.lit(". Error Procedure: "), part(procedure),
        F.lit(". Error Line: "), part(line),
        F.lit(". Error Message: "), part(message),
        F.lit("."),
    )


def error_text(number, severity, state, procedure, line, message) -> str:
    """The same error text built in Python, for errors caught on the driver."""
    def part(v) -> str:
        return "" if v is None else str(v)

    return (f"Error Number: {part(number)}. Error Severity: {part(severity)}. "
            f"Error State: {part(state)}. Error Procedure: {part(procedure)}. "
            f"Error Line: {part(line)}. Error Message: {part(message)}.")

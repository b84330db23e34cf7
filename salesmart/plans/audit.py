"""The ETL audit log.

Every job run records its steps under one run id: information events for
each step start and finish, a success event after the mart write, or an error
event when a step fails. A run's events are written once, when the run ends,
as one small append to the log table (a log table of one-row files would be
all small files). The log writer itself takes any DataFrame of logger calls,
so replaying a backlog of events is one distributed job.
"""

from __future__ import annotations

import datetime as dt
import getpass
import socket
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import PySparkException

from salesmart import schemas
from salesmart.functions import messages as msg
from salesmart.operators.ids import assign_ids
from salesmart.operators.quality import any_of
from salesmart.operators.update import load_time
from salesmart.session import checkpointed
from salesmart.sinks.tables import log_append
from salesmart.sinks.versions import reserve_ids
from salesmart.sources.tables import literal_rows

REQUIRED_EVENT_FIELDS = ["RunId", "ServerName", "ProcessName", "ExecutingUser", "LogType", "Message"]

# Error fields logged for failures raised by the warehouse's own checks: a
# user-defined error number, severity and state.
OWN_ERROR_NUMBER = 50000
OWN_ERROR_SEVERITY = 16
OWN_ERROR_STATE = 1


def log_run_context(events: DataFrame, fallback_process: str = msg.DAILY_PROCESS) -> DataFrame:
    """RunId and EventTime as given, ServerName cut to 50 characters,
    ProcessName or its fallback, ExecutingUser exactly as given."""
    return events.select(
        "RunId",
        "EventTime",
        msg.cut(F.col("ServerName")).alias("ServerName"),
        F.coalesce(F.col("ProcessName"), F.lit(fallback_process)).alias("ProcessName"),
        "ExecutingUser",
    )


def log_etl_events(events: DataFrame, log_path: str, order_by: Sequence[str] = ("RunId",),
                   now: dt.datetime | None = None) -> dict[str, int]:
    """Append logger calls to the log table at ``log_path``.

    Rows identical in every column are repeat deliveries and are written
    once. A row with a null RunId, ServerName, ProcessName, ExecutingUser,
    LogType or Message is rejected and counted, never written. Names are cut
    to 50 characters, the message gets its type prefix and is cut to 4000.
    Ids are this call's own, without gaps, in ``order_by`` order. Returns the
    written and rejected counts.
    """
    spark = events.sparkSession
    rejected = any_of([F.col(c).isNull() for c in REQUIRED_EVENT_FIELDS])
    calls = checkpointed(events.distinct().withColumn("_rejected", rejected))
    stats = calls.agg(F.count_if(~F.col("_rejected")).alias("written"), F.count_if("_rejected").alias("rejected")).first()
    valid = calls.where(~F.col("_rejected")).select(
        *[c for c in order_by if c not in REQUIRED_EVENT_FIELDS],
        "RunId",
        msg.cut(F.col("ServerName")).alias("ServerName"),
        msg.cut(F.col("ProcessName")).alias("ProcessName"),
        msg.cut(F.col("ExecutingUser")).alias("ExecutingUser"),
        "LogType",
        msg.prefixed_message(F.col("LogType"), F.col("Message")).alias("Message"),
    )
    if stats["written"]:
        rows = assign_ids(valid, list(order_by), start=reserve_ids(spark, log_path, stats["written"]),
                          rows=stats["written"], is_stored=True).withColumn("InsertDate", load_time(now))
        log_append(rows.select(*schemas.ETL_LOG.names), log_path)
    return stats.asDict()


@dataclass
class AuditTrail:
    """The events of one job run, written to the log when the run ends."""

    spark: SparkSession
    log_path: str
    process_name: str
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()).upper())
    server_name: str = field(default_factory=socket.gethostname)
    executing_user: str = field(default_factory=getpass.getuser)
    events: list[tuple] = field(default_factory=list)

    def _add(self, log_type: str, message: str) -> None:
        self.events.append((len(self.events) + 1, log_type, message, dt.datetime.now()))

    def info(self, message: str) -> None:
        self._add("I", message)

    def success(self, message: str) -> None:
        self._add("S", message)

    def warning(self, message: str) -> None:
        self._add("W", message)

    def error(self, exc: BaseException) -> None:
        self._add("E", exception_text(exc, self.process_name))

    def flush(self) -> dict[str, int]:
        """Write the pending events as one append and forget them.

        A run logs a handful of events, all fields set, so they are prefixed,
        cut to the column widths and numbered here and written as literal
        rows - the same rules ``log_etl_events`` applies to a DataFrame.
        """
        if not self.events:
            return {"written": 0, "rejected": 0}
        start = reserve_ids(self.spark, self.log_path, len(self.events))
        written_at = dt.datetime.now()
        rows = [
            (start + i + 1, self.run_id, self.server_name[:msg.NAME_WIDTH], self.process_name[:msg.NAME_WIDTH],
             self.executing_user[:msg.NAME_WIDTH], log_type, msg.prefixed_text(log_type, message), written_at)
            for i, (_, log_type, message, _) in enumerate(self.events)
        ]
        self.events = []
        log_append(literal_rows(self.spark, rows, schemas.ETL_LOG), self.log_path)
        return {"written": len(rows), "rejected": 0}

    def run(self, steps: Callable[["AuditTrail"], object]):
        """Run ``steps(self)``; on failure log the first error once, then raise it.

        An error that the log cannot take either is noted on the first one, which still reaches the caller.
        """
        try:
            result = steps(self)
        except Exception as exc:
            try:
                self.error(exc)
                self.flush()
            except Exception as unlogged:
                exc.add_note(f"The audit log could not be written: {unlogged}")
            raise
        self.flush()
        return result


def exception_text(exc: BaseException, procedure: str | None) -> str:
    """Audit text of an exception; parts Spark does not provide print as nothing."""
    text = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
    if isinstance(exc, PySparkException):
        number = exc.getCondition()
        state = exc.getSqlState()
        return msg.error_text(number, None, state, procedure, None, text)
    return msg.error_text(OWN_ERROR_NUMBER, OWN_ERROR_SEVERITY, OWN_ERROR_STATE, procedure, None, text)


def etl_run_summary(events: DataFrame) -> DataFrame:
    """One row per run: process, first and last event, counts and outcome.

    Identical rows count once. Outcome is 'failed' when any event is an
    error, else 'succeeded' when any is a success, else 'incomplete'. The
    repeat removal is keyed on whole rows and the per-run aggregation combines
    map-side, so even a run with a very large number of events is never
    gathered raw into one task.
    """
    t = F.upper(F.col("LogType"))
    return (
        events.distinct()
        .groupBy("RunId")
        .agg(
            F.min("ProcessName").alias("ProcessName"),
            F.min("EventTime").alias("FirstEventTime"),
            F.max("EventTime").alias("LastEventTime"),
            F.count(F.lit(1)).alias("Events"),
            F.count_if(t == "W").alias("Warnings"),
            F.max((t == "E").cast("int")).alias("_failed"),
            F.max((t == "S").cast("int")).alias("_succeeded"),
        )
        .select(
            "RunId", "ProcessName", "FirstEventTime", "LastEventTime",
            F.col("Events").cast("bigint"), F.col("Warnings").cast("bigint"),
            F.when(F.col("_failed") == 1, "failed")
            .when(F.col("_succeeded") == 1, "succeeded")
            .otherwise("incomplete").alias("Outcome"),
        )
    )

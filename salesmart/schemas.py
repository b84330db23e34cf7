"""Declared schemas of the warehouse's inputs, staging tables and marts.

Column names follow the warehouse's table definitions. Money is exact decimal,
timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
LINE_MONEY = T.DecimalType(38, 6)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HEADERS = _schema(
    ("SalesOrderID", T.LongType()),
    ("OrderDate", TS),
    ("SubTotal", MONEY),
    ("TaxAmt", MONEY),
    ("Freight", MONEY),
)

DETAILS = _schema(
    ("SalesOrderID", T.LongType()),
    ("ProductID", T.LongType()),
    ("OrderQty", T.IntegerType()),
    ("LineTotal", LINE_MONEY),
)

PRODUCTS = _schema(
    ("ProductID", T.LongType()),
    ("Name", T.StringType()),
)

LOG_EVENTS = _schema(
    ("RunId", T.StringType()),
    ("ServerName", T.StringType()),
    ("ProcessName", T.StringType()),
    ("ExecutingUser", T.StringType()),
    ("LogType", T.StringType()),
    ("Message", T.StringType()),
)

DAILY_EXTRACT = _schema(
    ("Id", T.LongType()),
    ("OrderDate", TS),
    ("SubTotal", MONEY),
    ("TaxAmt", MONEY),
    ("Freight", MONEY),
    ("TotalDue", MONEY),
    ("InsertDate", TS),
)

DAILY_FACT = _schema(
    ("Id", T.LongType()),
    ("DateId", T.LongType()),
    ("TotalRevenue", MONEY),
    ("InsertDate", TS),
)

MONTHLY_EXTRACT = _schema(
    ("Id", T.LongType()),
    ("ProductId", T.LongType()),
    ("ProductName", T.StringType()),
    ("OrderQty", T.IntegerType()),
    ("LineTotal", LINE_MONEY),
    ("InsertDate", TS),
)

MONTHLY_FACT = _schema(
    ("Id", T.LongType()),
    ("Month", T.IntegerType()),
    ("Year", T.IntegerType()),
    ("ProductId", T.LongType()),
    ("ProductName", T.StringType()),
    ("AmountOrdered", T.IntegerType()),
    ("TotalRevenue", LINE_MONEY),
    ("InsertDate", TS),
)

RUN_DATES = _schema(
    ("Id", T.LongType()),
    ("Date", T.DateType()),
    ("ReplacementDate", T.DateType()),
)

ETL_LOG = _schema(
    ("Id", T.LongType()),
    ("RunId", T.StringType()),
    ("ServerName", T.StringType()),
    ("ProcessName", T.StringType()),
    ("ExecutingUser", T.StringType()),
    ("LogType", T.StringType()),
    ("Message", T.StringType()),
    ("InsertDate", TS),
)

CALENDAR = _schema(
    ("DateID", T.IntegerType()),
    ("Date", T.DateType()),
    ("Day", T.ByteType()),
    ("DaySuffix", T.StringType()),
    ("Weekday", T.ByteType()),
    ("WeekDayName", T.StringType()),
    ("WeekDayNameShort", T.StringType()),
    ("WeekDayNameFirstLetter", T.StringType()),
    ("DOWInMonth", T.ByteType()),
    ("DayOfYear", T.ShortType()),
    ("WeekOfMonth", T.ByteType()),
    ("WeekOfYear", T.ByteType()),
    ("Month", T.ByteType()),
    ("MonthName", T.StringType()),
    ("MonthNameShort", T.StringType()),
    ("MonthNameFirstLetter", T.StringType()),
    ("Quarter", T.ByteType()),
    ("QuarterName", T.StringType()),
    ("Year", T.IntegerType()),
    ("YearMonth", T.StringType()),
    ("MMYYYY", T.StringType()),
    ("MonthYear", T.StringType()),
    ("IsWeekend", T.BooleanType()),
    ("IsHoliday", T.BooleanType()),
    ("HolidayName", T.StringType()),
    ("SpecialDays", T.StringType()),
    ("FinancialYear", T.IntegerType()),
    ("FinancialQuater", T.IntegerType()),
    ("FinancialMonth", T.IntegerType()),
    ("FirstDateofYear", T.DateType()),
    ("LastDateofYear", T.DateType()),
    ("FirstDateofQuater", T.DateType()),
    ("LastDateofQuater", T.DateType()),
    ("FirstDateofMonth", T.DateType()),
    ("LastDateofMonth", T.DateType()),
    ("FirstDateofWeek", T.DateType()),
    ("LastDateofWeek", T.DateType()),
    ("CurrentYear", T.ShortType()),
    ("CurrentQuater", T.ShortType()),
    ("CurrentMonth", T.ShortType()),
    ("CurrentWeek", T.ShortType()),
    ("CurrentDay", T.ShortType()),
)

# Required (NOT NULL) columns of each staging table and mart. In the calendar
# every column up to IsHoliday is required; the rest may be null.
REQUIRED = {
    "DAILY_EXTRACT": [f.name for f in DAILY_EXTRACT.fields],
    "DAILY_FACT": [f.name for f in DAILY_FACT.fields],
    "MONTHLY_EXTRACT": [f.name for f in MONTHLY_EXTRACT.fields],
    "MONTHLY_FACT": [f.name for f in MONTHLY_FACT.fields],
    "ETL_LOG": [f.name for f in ETL_LOG.fields],
    "CALENDAR": [f.name for f in CALENDAR.fields][: [f.name for f in CALENDAR.fields].index("HolidayName")],
}

# Text column widths of the warehouse, in characters.
WIDTHS = {
    "MONTHLY_EXTRACT": {"ProductName": 50},
    "MONTHLY_FACT": {"ProductName": 50},
    "ETL_LOG": {
        "ServerName": 50,
        "ProcessName": 50,
        "ExecutingUser": 50,
        "LogType": 1,
        "Message": 4000,
    },
    "CALENDAR": {"HolidayName": 20, "SpecialDays": 20},
}

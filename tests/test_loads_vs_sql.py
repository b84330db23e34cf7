"""Load jobs: their deterministic columns against SQL, their ids and stamps by rule."""

from __future__ import annotations

import pytest

from salesmart import runs

from compare import duck, rows_of

SCALES = ["sf0.01", "odd"]
ORDERS = "o AS (SELECT DISTINCT SalesOrderID, OrderDate, SubTotal, TaxAmt, Freight FROM order_headers)"
DUE = "CAST(COALESCE(SubTotal + TaxAmt + Freight, 0) AS DECIMAL(19,4))"


def daily_sql(lo: str, hi: str) -> str:
    return (f"WITH {ORDERS} SELECT CAST(strftime(CAST(OrderDate AS DATE), '%Y%m%d') AS BIGINT) AS DateId, "
            f"CAST(sum({DUE}) AS DECIMAL(19,4)) AS TotalRevenue FROM o "
            f"WHERE OrderDate >= TIMESTAMP '{lo}' AND OrderDate < TIMESTAMP '{hi}' GROUP BY 1")


def month_sql(lo: str, hi: str, year: int, month: int) -> str:
    return f"""WITH l AS (SELECT DISTINCT SalesOrderDetailID, SalesOrderID, ProductID, OrderQty, LineTotal FROM order_details),
oh AS (SELECT DISTINCT SalesOrderID, OrderDate FROM order_headers)
SELECT {month} AS Month, {year} AS Year, l.ProductID AS ProductId, p.Name AS ProductName,
       CAST(sum(l.OrderQty) AS INTEGER) AS AmountOrdered, CAST(sum(l.LineTotal) AS DECIMAL(38,6)) AS TotalRevenue
FROM l JOIN oh ON oh.SalesOrderID = l.SalesOrderID JOIN products p ON p.ProductID = l.ProductID
WHERE oh.OrderDate >= TIMESTAMP '{lo}' AND oh.OrderDate < TIMESTAMP '{hi}' GROUP BY 3, 4"""


@pytest.mark.parametrize("scale", SCALES)
def test_daily_load(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    want = rows_of(duck(folder).sql(daily_sql("2013-12-02 00:00:00", "2013-12-03 00:00:00")).fetchall())
    if not want:
        with pytest.raises(Exception):
            runs.order_revenue_daily(spark, folder)
        return
    rows = runs.order_revenue_daily(spark, folder).collect()
    assert rows_of((r.DateId, r.TotalRevenue) for r in rows) == want
    assert [r.Id for r in rows] == [1] and rows[0].InsertDate is not None


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job, lo, hi, year, month", [
    ("top_products_monthly", "2012-12-01 00:00:00", "2013-01-01 00:00:00", 2012, 12),
    ("top_products_monthly_as_written", "2013-12-01 00:00:00", "2014-01-01 00:00:00", 2013, 12),
])
def test_monthly_load(spark, data_dir, scale, job, lo, hi, year, month):
    folder = f"{data_dir}/{scale}"
    rows = getattr(runs, job)(spark, folder).collect()
    got = rows_of((r.Month, r.Year, r.ProductId, r.ProductName, r.AmountOrdered, r.TotalRevenue) for r in rows)
    assert got == rows_of(duck(folder).sql(month_sql(lo, hi, year, month)).fetchall())
    assert len({r.Id for r in rows}) == len(rows)
    assert len({r.InsertDate for r in rows}) <= 1


@pytest.mark.parametrize("scale", SCALES)
def test_fact_load_replace_and_append(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    want = rows_of(duck(folder).sql(daily_sql("2013-03-01 00:00:00", "2013-04-01 00:00:00")).fetchall())
    replaced = runs.fact_load(spark, folder).collect()
    assert rows_of((r.DateId, r.TotalRevenue) for r in replaced) == want
    assert len({r.Id for r in replaced}) == len(replaced)
    appended = runs.fact_load_append(spark, folder).collect()
    assert rows_of((r.DateId, r.TotalRevenue) for r in appended) == want + want
    n = sum(want.values())
    by_id = sorted(appended, key=lambda r: r.Id)
    assert [r.Id for r in by_id] == list(range(1, 2 * n + 1))
    assert [r.DateId for r in by_id[:n]] == sorted(r.DateId for r in by_id[:n])
    assert [r.DateId for r in by_id[:n]] == [r.DateId for r in by_id[n:]]


@pytest.mark.parametrize("scale", SCALES)
def test_audited_run_messages(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    n = duck(folder).sql(f"WITH {ORDERS} SELECT count(*) FROM o WHERE OrderDate >= TIMESTAMP '2013-12-02 00:00:00' "
                         "AND OrderDate < TIMESTAMP '2013-12-03 00:00:00'").fetchall()[0][0]
    rows = sorted(runs.audited_run(spark, folder).collect(), key=lambda r: r.Id)
    head = [("I", "Information! Starting extract step."),
            ("I", f"Information! Finished extract step. {n} rows moved into extract table."),
            ("I", "Information! Starting transform step.")]
    assert [(r.LogType, r.Message) for r in rows[:3]] == head
    assert len({r.RunId for r in rows}) == 1 and {r.ProcessName for r in rows} == {"uspOrderRevenueDaily"}
    if n:
        assert [(r.LogType, r.Message) for r in rows[3:]] == [
            ("I", "Information! Finished transform step. 1 rows moved into transform table."),
            ("I", "Information! Starting Load Step."),
            ("S", "Success! Finished load step. 1 rows moved into load table.")]
    else:
        assert [r.LogType for r in rows[3:]] == ["E"]


@pytest.mark.parametrize("scale", SCALES)
def test_log_writer_on_the_event_table(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = runs.log_etl_events(spark, folder).collect()
    want = duck(folder).sql("""
        SELECT DISTINCT RunId, substring(ServerName, 1, 50), substring(ProcessName, 1, 50), substring(ExecutingUser, 1, 50),
               LogType, Message, EventTime FROM etl_log_events
        WHERE RunId IS NOT NULL AND ServerName IS NOT NULL AND ProcessName IS NOT NULL AND ExecutingUser IS NOT NULL
          AND LogType IS NOT NULL AND Message IS NOT NULL""").fetchall()
    prefix = {"S": "Success! ", "I": "Information! ", "W": "Warning! ", "E": "Error! "}
    expected = rows_of((r[0], r[1], r[2], r[3], r[4], (prefix.get(r[4].upper(), "Event Type Not Known! Message: ")
                                                       + r[5])[:4000]) for r in want)
    got = rows_of((r.RunId, r.ServerName, r.ProcessName, r.ExecutingUser, r.LogType, r.Message) for r in rows)
    assert got == expected
    assert sorted(r.Id for r in rows) == list(range(1, len(rows) + 1))

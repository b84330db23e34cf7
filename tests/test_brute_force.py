"""Daily revenue and product totals against brute-force Python on random rows.

The rows are made up by Hypothesis for the tests: repeated deliveries as
exact copies, null amounts and dates, orders at midnight and at the last
microsecond of a day, lines of missing orders and unknown products.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesmart.operators.lines import lines_by_month, product_totals
from salesmart.operators.orders import revenue_by_day
from salesmart.plans.reports import sales_cube

DAY0 = dt.datetime(2012, 2, 27)
TIMES = st.sampled_from([dt.timedelta(0), dt.timedelta(hours=12), dt.timedelta(days=1, microseconds=-1)])
MONEY = st.one_of(st.none(), st.decimals(min_value=0, max_value=10 ** 6, places=4, allow_nan=False))
QTY = st.one_of(st.none(), st.integers(min_value=0, max_value=50))
LINE_MONEY = st.one_of(st.none(), st.decimals(min_value=0, max_value=10 ** 6, places=6, allow_nan=False))

order = st.builds(
    lambda oid, day, t, a, b, c: (oid, DAY0 + dt.timedelta(days=day) + t, a, b, c),
    st.integers(1, 40), st.integers(0, 70), TIMES, MONEY, MONEY, MONEY,
)


def unique_by_key(rows, key=0):
    """Rows with one version per key (copies are exact), then repeated at random."""
    seen = {}
    for r in rows:
        seen.setdefault(r[key], r)
    return list(seen.values())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(order, min_size=0, max_size=30), st.lists(st.integers(0, 29), max_size=10),
       st.lists(st.integers(1, 40), max_size=3))
def test_daily_revenue_matches_brute_force(spark, orders, repeats, null_dates):
    base = unique_by_key(orders)
    base = [(o[0], None if o[0] in null_dates else o[1], *o[2:]) for o in base]
    rows = base + [base[i % len(base)] for i in repeats] if base else []
    df = spark.createDataFrame(rows, "SalesOrderID bigint, OrderDate timestamp_ntz, SubTotal decimal(19,4), "
                                     "TaxAmt decimal(19,4), Freight decimal(19,4)")
    want = defaultdict(Decimal)
    for oid, ts, a, b, c in base:
        if ts is None:
            continue
        due = a + b + c if None not in (a, b, c) else Decimal(0)
        want[int(ts.strftime("%Y%m%d"))] += due
    got = {r.DateId: r.TotalRevenue for r in revenue_by_day(df).collect()}
    assert got == dict(want)


line = st.tuples(st.integers(1, 60), st.integers(1, 45), st.integers(1, 6), QTY, LINE_MONEY)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(order, min_size=1, max_size=25), st.lists(line, max_size=40), st.lists(st.integers(0, 39), max_size=10))
def test_product_totals_match_brute_force(spark, orders, lines, repeats):
    heads = unique_by_key(orders)
    lines = unique_by_key(lines)
    dup_lines = lines + [lines[i % len(lines)] for i in repeats] if lines else []
    products = {1: "A", 2: "B", 3: "A", 4: "C"}  # product 5 and 6 are unknown
    h = spark.createDataFrame(heads + heads[:3], "SalesOrderID bigint, OrderDate timestamp_ntz, SubTotal decimal(19,4), "
                                                 "TaxAmt decimal(19,4), Freight decimal(19,4)")
    d = spark.createDataFrame(dup_lines, "SalesOrderDetailID bigint, SalesOrderID bigint, ProductID bigint, "
                                         "OrderQty int, LineTotal decimal(38,6)")
    p = spark.createDataFrame(list(products.items()), "ProductID bigint, Name string")
    when = {o[0]: o[1] for o in heads}
    sums = {}
    for lid, oid, pid, qty, total in lines:
        if oid not in when or when[oid] is None or pid not in products:
            continue
        key = (when[oid].year, when[oid].month, pid, products[pid])
        q, t = sums.get(key, (None, None))
        q = q if qty is None else (qty if q is None else q + qty)
        t = t if total is None else (total if t is None else t + total)
        sums[key] = (q, t)
    got = {(r.Year, r.Month, r.ProductId, r.ProductName): (r.AmountOrdered, r.TotalRevenue)
           for r in product_totals(lines_by_month(h, d), p, ["Year", "Month"]).collect()}
    assert got == sums


def test_sales_cube_counts_each_customer_once_a_group(spark):
    """With missing customers, territories, channels, dates and amounts, copies, and no orders at all."""
    draw = random.Random(5)
    orders = [(i, draw.choice([None, *(dt.datetime(y, m, 3) for y in (2012, 2013) for m in (1, 2, 12))]),
               draw.choice([None, 1, 2, 3, 4, 5]), draw.choice([None, 1, 2]), draw.choice([None, True, False]),
               Decimal(i), draw.choice([None, Decimal(1)]), Decimal(2)) for i in range(120)]
    headers = spark.createDataFrame(orders + orders[:30], "SalesOrderID bigint, OrderDate timestamp_ntz, CustomerID bigint, "
                                    "TerritoryID int, OnlineOrderFlag boolean, SubTotal decimal(19,4), "
                                    "TaxAmt decimal(19,4), Freight decimal(19,4)")
    groups = {}
    for _, day, customer, territory, channel, *amounts in orders:
        for level, by_territory, by_channel in itertools.product(("month", "year", "all"), (True, False), (True, False)):
            if day is not None:
                key = (level, day.year if level != "all" else None, day.month if level == "month" else None,
                       by_territory, territory if by_territory else None, by_channel, channel if by_channel else None)
                count, customers, revenue = groups.get(key, (0, set(), Decimal(0)))
                groups[key] = (count + 1, customers | ({customer} - {None}),
                               revenue + (Decimal(0) if None in amounts else sum(amounts)))
    expected = {(*key, count, len(customers), revenue) for key, (count, customers, revenue) in groups.items()}
    found = [tuple(row) for row in sales_cube(headers).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert sales_cube(headers.limit(0)).collect() == []

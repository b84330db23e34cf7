"""Customers over time, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.orders import total_due
from salesmart.operators.ids import assign_ids
from salesmart.operators.lines import line_rows
from salesmart.operators.orders import distinct_orders
from salesmart.session import checkpointed

MONEY = "decimal(19,4)"


def _customer_orders(headers: DataFrame) -> DataFrame:
    """Dated orders, each once: SalesOrderID, CustomerID, OrderDate, TotalDue."""
    return distinct_orders(headers.where(F.col("OrderDate").isNotNull()).select(
        "SalesOrderID", F.col("CustomerID").cast("bigint").alias("CustomerID"), "OrderDate",
        total_due(F.col("SubTotal"), F.col("TaxAmt"), F.col("Freight")).alias("TotalDue")))


def cohort_retention(headers: DataFrame) -> DataFrame:
    """One row per month of first order and later month with orders from those customers.

    Orders are summed per customer and month first, so a customer with a
    large share of all orders is a few rows when customers are compared.
    """
    month = 12 * F.year("OrderDate") + F.month("OrderDate") - 1
    monthly = _customer_orders(headers).groupBy("CustomerID", month.alias("month")).agg(F.sum("TotalDue").alias("due"))
    first = F.min("month").over(Window.partitionBy("CustomerID"))
    active = monthly.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("ActiveCustomers"), F.sum("due").cast(MONEY).alias("TotalRevenue"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("ActiveCustomers"))).over(Window.partitionBy("cohort"))
    return active.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("CohortYear"), (F.col("cohort") % 12 + 1).cast("int").alias("CohortMonth"),
        (F.col("month") - F.col("cohort")).cast("int").alias("MonthsSince"), size.alias("CohortCustomers"),
        "ActiveCustomers", "TotalRevenue")


def rfm_scores(headers: DataFrame) -> DataFrame:
    """Each customer's last order, orders and revenue, and a score from 1 to 5 for each.

    A score is 1 plus the fifths of all customers that lie strictly below. So
    only the four values at the fifths' edges are needed; they are looked up
    in a distributed ranking, never in one sorted task.
    """
    customers = checkpointed(_customer_orders(headers).groupBy("CustomerID").agg(
        F.max("OrderDate").cast("date").alias("LastOrderDate"), F.count(F.lit(1)).alias("Orders"),
        F.sum("TotalDue").cast(MONEY).alias("TotalRevenue")))
    number = customers.count()
    edges = [-(-fifth * number // 5) for fifth in range(1, 5)]
    scores = []
    for value, name in (("LastOrderDate", "RecencyScore"), ("Orders", "FrequencyScore"), ("TotalRevenue", "MonetaryScore")):
        ranked = assign_ids(customers.select(value), [value], id_column="place", is_stored=True)
        at = {row["place"]: row[value] for row in ranked.where(F.col("place").isin(edges)).collect()}  # four rows
        above = [(F.col(value) > F.lit(at[place])).cast("int") for place in edges if place in at]
        scores.append(sum(above, F.lit(1)).cast("int").alias(name))
    return customers.select("CustomerID", "LastOrderDate", "Orders", "TotalRevenue", *scores)


def bought_together(headers: DataFrame, details: DataFrame, products: DataFrame, least_orders: int = 10) -> DataFrame:
    """Pairs of products in the same order, in at least ``least_orders`` orders, with their lift.

    Pairs form within one order's few products, and are counted map-side.
    """
    orders = headers.select(F.col("SalesOrderID").cast("bigint")).distinct()
    known = products.select(F.col("ProductID").cast("bigint")).distinct()
    held = checkpointed(line_rows(details).select("SalesOrderID", "ProductID").distinct()
                        .join(known, "ProductID", "left_semi").join(orders, "SalesOrderID", "left_semi"))
    total = held.select("SalesOrderID").distinct().count()
    single = held.groupBy("ProductID").agg(F.count(F.lit(1)).alias("n"))
    other = held.select("SalesOrderID", F.col("ProductID").alias("ProductIdB"))
    pairs = (held.withColumnRenamed("ProductID", "ProductIdA").join(other, "SalesOrderID")
             .where("ProductIdA < ProductIdB").groupBy("ProductIdA", "ProductIdB").agg(F.count(F.lit(1)).alias("Orders"))
             .where(F.col("Orders") >= least_orders))
    for side in "AB":
        pairs = pairs.join(single.select(F.col("ProductID").alias(f"ProductId{side}"), F.col("n").alias(f"Orders{side}")),
                           f"ProductId{side}")
    lift = F.col("Orders").cast("double") * total / (F.col("OrdersA").cast("double") * F.col("OrdersB"))
    return pairs.select("ProductIdA", "ProductIdB", "Orders", "OrdersA", "OrdersB", lift.alias("Lift"))


def revenue_with_charges(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Monthly revenue per product, each order's total due spread over its products by line revenue.

    Shares are differences of running totals rounded to the mart's four
    places, so an order's shares add up to its total due exactly. Orders
    without line revenue go to a null product.
    """
    orders = distinct_orders(headers.where(F.col("OrderDate").isNotNull()).select(
        F.col("SalesOrderID").cast("bigint"), F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("Month"),
        total_due(F.col("SubTotal"), F.col("TaxAmt"), F.col("Freight")).alias("due")))
    lines = line_rows(details).dropDuplicates(["SalesOrderID", "SalesOrderDetailID"]).groupBy("SalesOrderID", "ProductID").agg(
        F.sum(F.coalesce("LineTotal", F.lit(0)).cast("double")).alias("line"))
    of_order = Window.partitionBy("SalesOrderID")
    running = of_order.orderBy("ProductID").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.select("SalesOrderID", "ProductID", F.sum("line").over(running).alias("upto"),
                         F.sum("line").over(of_order).alias("all"),
                         F.row_number().over(of_order.orderBy(F.col("ProductID").desc())).alias("left")).where("abs(all) > 1e-7")
    upto = F.when(F.coalesce("left", F.lit(1)) == 1, F.col("due")).otherwise(
        F.round(F.col("due").cast("double") * F.col("upto") / F.col("all"), 4).cast(MONEY))
    spread = orders.join(lines, "SalesOrderID", "left").withColumn("upto", upto)
    before = F.lag("upto", 1).over(of_order.orderBy("ProductID"))
    share = F.col("upto") - F.coalesce(before, F.lit(0).cast(MONEY))
    return spread.withColumn("share", share).groupBy("Year", "Month", F.col("ProductID").alias("ProductId")).agg(
        F.count(F.lit(1)).alias("Orders"), F.sum("share").cast(MONEY).alias("TotalRevenue"))

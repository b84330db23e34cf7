"""Next month's demand per product, for stock planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How much each of the months before counts, the latest first. Single months are noisy, so the
# forecast leans on a whole year, and on the latest months most.
WEIGHTS = (3, 2, 2, 1, 1, 1, 1, 1, 1, 1, 1, 1)


def month_number(day: dt.date) -> int:
    """Months since year 0, so that months can be subtracted."""
    return 12 * day.year + day.month - 1


def demand_forecast(totals: DataFrame, products: DataFrame, first: dt.date, last: dt.date,
                    weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Expected quantity of every product in each month from ``first`` to ``last``.

    A weighted mean of the product's quantities in the months before, where a
    month without sales counts as 0. ``totals`` has Year, Month, ProductId and
    AmountOrdered. Each month of it is sent to the few months it helps to
    forecast, so all months are forecast in one pass and none sees its own or
    later sales. Columns: Year, Month, ProductId, ForecastQuantity.
    """
    sold = 12 * F.col("Year") + F.col("Month") - 1
    uses = F.explode(F.array(*[F.struct((sold + ahead).alias("due"), F.lit(weight / sum(weights)).alias("weight"))
                               for ahead, weight in enumerate(weights, 1)]))
    parts = totals.select("ProductId", F.coalesce("AmountOrdered", F.lit(0)).alias("quantity"), uses.alias("use")).select(
        "ProductId", "use.due", (F.col("quantity") * F.col("use.weight")).alias("part"))
    expected = parts.where(F.col("due").between(month_number(first), month_number(last))).groupBy("ProductId", "due").agg(
        F.greatest(F.sum("part"), F.lit(0.0)).alias("expected"))
    wanted = products.select(F.col("ProductID").cast("bigint").alias("ProductId"),
                             F.explode(F.sequence(F.lit(month_number(first)), F.lit(month_number(last)))).alias("due"))
    return wanted.join(expected, ["ProductId", "due"], "left").select(
        F.floor(F.col("due") / 12).cast("int").alias("Year"), (F.col("due") % 12 + 1).cast("int").alias("Month"),
        "ProductId", F.coalesce("expected", F.lit(0.0)).alias("ForecastQuantity"))

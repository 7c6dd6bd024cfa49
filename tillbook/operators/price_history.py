"""When the price of an item changed, by what was paid for it.

Receipts with a single item tell its unit price on their day.  A price history gives each
item one price per day; it costs 1 for each receipt that was paid at another price, and a
penalty for each change.  The cheapest history is found item by item on daily counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a change of price costs, in receipts that disagree with the history.
PENALTY = 10


def unit_payments(lines: DataFrame) -> DataFrame:
    """Per item, sale date and unit price, the number of receipts that show it.

    ``lines`` are line items with ``tanggal`` and ``total_bayar``.  A receipt shows a price if it
    has a date and one item only, in whatever number of lines, and its payment is not negative
    and divides by the quantity.  Lines named '' do not count as items.
    """
    name, other = F.col("product_name"), F.col("_other")
    return (
        lines.filter(F.col("tanggal").isNotNull() & ~F.col("product_name").eqNullSafe(""))
        .groupBy("transaction_id", "tanggal", "total_bayar")
        .agg(
            F.min("product_name").alias("product_name"),
            F.max("product_name").alias("_other"),
            F.count_if(F.col("product_name").isNull()).alias("_unnamed"),
            F.sum("quantity").alias("_units"),
        )
        .filter((name == other) & (F.col("_unnamed") == 0) & (F.col("_units") > 0) & (F.col("total_bayar") >= 0))
        .filter("try_mod(total_bayar, _units) = 0")
        .groupBy("product_name", "tanggal", F.expr("total_bayar div _units").alias("unit_price"))
        .agg(F.count(F.lit(1)).alias("receipts"))
    )


def cheapest_history(receipts: np.ndarray, agreeing: np.ndarray, penalty: int) -> np.ndarray:
    """For each day the position of its price in the cheapest history.

    ``agreeing`` has a row for each day and a column for each price in ascending order, with the
    day's receipts at that price; ``receipts`` are all of the day.  Of equally cheap histories,
    the one wins that keeps its price longer, then the one that takes the lower price.
    """
    costs = receipts[:, None] - agreeing
    for day in range(len(costs) - 2, -1, -1):
        # From here on, the costs of a day include those of all days after it.
        costs[day] += np.minimum(costs[day + 1], costs[day + 1].min() + penalty)
    chosen = np.zeros(len(costs), np.int64)
    for day, cost in enumerate(costs):
        best = cost.argmin()
        keeps = day > 0 and cost[chosen[day - 1]] <= cost[best] + penalty
        chosen[day] = chosen[day - 1] if keeps else best
    return chosen


def price_changes(payments: DataFrame, penalty: int = PENALTY) -> DataFrame:
    """``product_name, valid_from, unit_price, receipts, agreeing`` for each run of one price in an item's history.

    ``payments`` come from :func:`unit_payments`; ``penalty`` must be above 0.  One item's days
    are handled together, as one row for each day.  A price with fewer receipts in all than the
    penalty can't pay for its changes; such prices are left out first, unless
    no price of the item has more, so odd payments take no room.
    """
    of_price, of_item = Window.partitionBy("product_name", "unit_price"), Window.partitionBy("product_name")
    candidate = (F.col("_all") >= penalty) | (F.col("_all") == F.col("_most"))
    days = (
        payments.withColumn("_all", F.sum("receipts").over(of_price))
        .withColumn("_most", F.max("_all").over(of_item))
        .groupBy("product_name", "tanggal")
        .agg(
            F.sum("receipts").alias("receipts"),
            F.collect_list(F.when(candidate, F.col("unit_price"))).alias("prices"),
            F.collect_list(F.when(candidate, F.col("receipts"))).alias("counts"),
        )
    )

    def runs(item: pd.DataFrame) -> pd.DataFrame:
        item = item.sort_values("tanggal")
        prices = np.unique(np.concatenate(item["prices"].to_list()))
        agreeing = np.zeros((len(item), len(prices)), np.int64)
        for day, (at, counts) in enumerate(zip(item["prices"], item["counts"])):
            agreeing[day, np.searchsorted(prices, at)] = counts
        chosen = cheapest_history(item["receipts"].to_numpy(), agreeing, penalty)
        starts = np.flatnonzero(np.diff(chosen, prepend=-1))
        return pd.DataFrame(
            {
                "product_name": item["product_name"].iloc[0],
                "valid_from": item["tanggal"].to_numpy()[starts],
                "unit_price": prices[chosen[starts]],
                "receipts": np.add.reduceat(item["receipts"].to_numpy(), starts),
                "agreeing": np.add.reduceat(agreeing[np.arange(len(item)), chosen], starts),
            }
        )

    schema = "product_name string, valid_from date, unit_price long, receipts long, agreeing long"
    return days.groupBy("product_name").applyInPandas(runs, schema)

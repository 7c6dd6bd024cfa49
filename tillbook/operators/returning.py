"""How likely a member is to buy again soon.

A logistic regression on how often, how recently and since when a member buys.  It learns
from the past alone: features as of an earlier day, with what members did in the days that
followed, up to the day for which it then predicts.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import is_blank_name, member_key
from tillbook.sources.store import checkpoint_root

#: Days for which a return is predicted.
HORIZON = 30
#: Spans of days before the day of prediction in which receipts are counted.
SPANS = (15, 30, 60, 120, 240)
FEATURES = ("_all", "_since_last", "_since_first", *(f"_last_{days}" for days in SPANS))


def member_days(receipts: DataFrame) -> DataFrame:
    """Receipts per member and sale date, with the smallest spelling of the name; ``receipts`` must be deduplicated.

    Blank names are left out.  A member with very many receipts becomes one row for each day.
    """
    return (
        receipts.filter(~is_blank_name("member_name"))
        .groupBy(member_key("member_name").alias("_member"), "tanggal")
        .agg(F.min("member_name").alias("member_name"), F.count(F.lit(1)).alias("n"))
    )


def as_of(days: DataFrame, day: datetime.date, horizon: int = HORIZON) -> DataFrame:
    """Members who bought by ``day``: their features on that day, and whether they bought in the ``horizon`` days after it."""
    past, age = F.col("tanggal") <= F.lit(day), F.datediff(F.lit(day), F.col("tanggal"))

    def bought(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))

    known = days.groupBy("_member").agg(
        F.min("member_name").alias("member_name"),
        bought(past).alias("receipts"),
        (F.count_if(age.between(-horizon, -1)) > 0).alias("returned"),
        F.min(F.when(past, age)).alias("_since_last"),
        F.max(F.when(past, age)).alias("_since_first"),
        *[bought(past & (age < span)).alias(f"_last_{span}") for span in SPANS],
    )
    known = known.filter("receipts > 0").withColumn("_all", F.col("receipts"))
    return known.withColumns({c: F.log1p(F.col(c).cast("double")) for c in FEATURES})


def return_probabilities(receipts: DataFrame, day: datetime.date | None = None, horizon: int = HORIZON) -> DataFrame:
    """``member_name, receipts, returned, return_probability`` for each member with a receipt dated by ``day``.

    ``receipts`` must be deduplicated.  ``day`` is by default ``horizon`` days before the latest sale
    date.  ``returned`` tells whether the member bought again within ``horizon`` days, for a comparison;
    nothing after ``day`` enters the probability.  If all members, or none, returned in the time
    learned from, everyone gets that share, moved towards one half by one member on either side.
    """
    checkpoint_root(receipts.sparkSession)
    days = member_days(receipts).checkpoint()
    if day is None:
        latest = receipts.agg(F.max("tanggal")).first()[0]
        day = (latest or datetime.date(1970, 1, 1) + datetime.timedelta(days=horizon)) - datetime.timedelta(days=horizon)
    known = days.filter(F.col("tanggal") <= F.lit(day))
    learned = as_of(known, day - datetime.timedelta(days=horizon), horizon).select(*FEATURES, F.col("returned").cast("double"))
    members, returned = learned.agg(F.count(F.lit(1)), F.coalesce(F.sum("returned"), F.lit(0.0))).first()
    result = as_of(days, day, horizon)
    if 0 < returned < members:
        steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="_x"), LogisticRegression(featuresCol="_x", labelCol="returned", regParam=1e-3)]
        model = Pipeline(stages=steps).fit(learned)
        result = model.transform(result).withColumn("return_probability", vector_to_array("probability")[1])
    else:
        result = result.withColumn("return_probability", F.lit((returned + 1) / (members + 2)))
    return result.select("member_name", "receipts", "returned", "return_probability")

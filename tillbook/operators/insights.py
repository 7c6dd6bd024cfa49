"""Learned views of the sales history: demand forecast, product-name matcher, payment anomaly scores.

All three are aggregates and equi-joins over the line items; nothing is
collected to the driver and no table is paired with itself.

* Demand forecast: the units of a product on a future day are its mean
  daily units over the last ``weeks`` weeks (days without sales count as 0)
  times a weekday factor pooled over all products, with a band of two
  standard deviations.  Sums over the window give mean and variance
  directly, so the zero days never have to exist.
* Name matcher: every parsed line name that did map to a menu product is a
  training spelling of that product.  A product's profile is the set of
  character trigrams of its spellings, weighted by how many spellings hold
  each trigram.  An unmapped name is scored against the profiles by cosine
  similarity through an equi-join on trigrams (profiles are bounded by the
  menu), and takes the best product above a threshold.
* Payment anomaly scores: a receipt's payment difference (recorded - system)
  is unusual when few receipts in the history share it; the score is
  ``-log10`` of that share.  A cashier's score is how far the cashier's
  share of unusual receipts lies above the overall share, in binomial
  standard deviations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.sizing import bounded_broadcast
from tillbook.sources.store import checkpoint_root

FORECAST_HORIZON = 14
FORECAST_WEEKS = 8
MATCH_THRESHOLD = 0.38
MATCH_FOLDS = 5
UNUSUAL_SCORE = 3.0


def daily_units(fact: DataFrame) -> DataFrame:
    """Units per (menu product, sale date); unmapped lines and undated receipts are left out."""
    return (
        fact.filter(F.col("product_name").isNotNull() & F.col("tanggal").isNotNull())
        .groupBy("product_name", "tanggal")
        .agg(F.sum("quantity").cast("double").alias("units"))
    )


def demand_forecast(fact: DataFrame, horizon: int = FORECAST_HORIZON, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Units per product for each of the ``horizon`` days after the last sale date.

    The forecast is the product's mean daily units over the last ``weeks``
    weeks, or since its first sale if that is later (days without sales count
    as 0), times a weekday factor: the weekday's mean daily units over all
    products and the whole history, relative to the overall daily mean, so a
    weekday on which the shop is closed gets 0.  Sales dated after today are
    typing errors and left out.  Pooling the factor over products
    keeps it steady; the band is two standard deviations of the product's
    recent daily units.  Columns: product_name, tanggal, units_forecast,
    units_low, units_high.
    """
    checkpoint_root(fact.sparkSession)
    # One narrow row per product and day, stored because every part of the forecast reads it.
    daily = daily_units(fact).filter(F.col("tanggal") <= F.current_date()).checkpoint()
    origin = daily.agg(F.max("tanggal")).scalar()
    days = 7 * weeks
    recent = F.when(F.col("tanggal") > F.date_sub(origin, days), F.col("units"))
    on_sale = F.least(F.lit(days), F.date_diff(origin, F.min("tanggal")) + 1)
    level = daily.groupBy("product_name").agg(
        (F.sum(recent) / on_sale).alias("_mean"),
        (F.sum(recent * recent) / on_sale).alias("_sq"),
    )
    calendar = daily.agg(F.min("tanggal").alias("_first"), F.max("tanggal").alias("_last")).select(
        F.explode(F.sequence("_first", "_last")).alias("tanggal")
    )
    sold = daily.groupBy("tanggal").agg(F.sum("units").alias("_units"))
    per_day = calendar.join(sold, "tanggal", "left").fillna(0.0, ["_units"])
    overall = per_day.agg(F.avg("_units")).scalar()
    # Seven rows, one per weekday.
    factors = per_day.groupBy(F.dayofweek("tanggal").alias("_dow")).agg(
        (F.avg("_units") / overall).alias("_factor")
    )
    products = daily.select("product_name").distinct()
    future = products.select(
        "product_name",
        F.explode(F.sequence(F.date_add(origin, 1), F.date_add(origin, horizon))).alias("tanggal"),
    ).withColumn("_dow", F.dayofweek("tanggal"))
    joined = future.join(level, "product_name", "left").join(F.broadcast(factors), "_dow", "left")
    mean = F.coalesce(F.col("_mean"), F.lit(0.0))
    sd = F.sqrt(F.greatest(F.coalesce(F.col("_sq"), F.lit(0.0)) - mean * mean, F.lit(0.0)))
    forecast = mean * F.coalesce(F.col("_factor"), F.lit(1.0))
    return joined.select(
        "product_name",
        "tanggal",
        forecast.alias("units_forecast"),
        F.greatest(forecast - 2 * sd, F.lit(0.0)).alias("units_low"),
        (forecast + 2 * sd).alias("units_high"),
    )


def trigrams(name: str | Column) -> Column:
    """The distinct character trigrams of a name padded with one space on each side."""
    col = F.col(name) if isinstance(name, str) else name
    padded = F.concat(F.lit(" "), col, F.lit(" "))
    n = F.length(padded)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.substring(padded, i, 3))
    return F.array_distinct(grams)


def spelling_table(tokens: DataFrame) -> DataFrame:
    """Distinct parsed names with the menu product they map to (NULL when unmapped) and their lines, stored.

    ``tokens`` holds ``parsed_name``, ``product`` (the mapped menu name or
    NULL) and ``quantity`` per line.
    """
    # The matcher reads the spellings several times; stored, the receipt text is parsed once.
    checkpoint_root(tokens.sparkSession)
    named = tokens.filter(F.col("parsed_name") != "")
    return named.groupBy("parsed_name", "product").agg(F.count(F.lit(1)).alias("lines")).checkpoint()


def product_profiles(spellings: DataFrame) -> DataFrame:
    """(product, trigram, weight) from the mapped spellings, with each product's vector norm."""
    grams = spellings.filter(F.col("product").isNotNull()).select(
        "product", F.explode(trigrams("parsed_name")).alias("gram")
    )
    weights = grams.groupBy("product", "gram").agg(F.count(F.lit(1)).cast("double").alias("w"))
    norms = weights.groupBy("product").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weights.join(norms, "product")


def match_names(
    names: DataFrame, profiles: DataFrame, threshold: float = MATCH_THRESHOLD, by: tuple[str, ...] = ()
) -> DataFrame:
    """Best product for each name in ``names.parsed_name`` by trigram cosine similarity.

    ``by`` names extra key columns present in both inputs (such as a fold):
    a name is then scored only against the profile rows with its own keys.
    Returns the ``by`` columns, parsed_name, matched_product (NULL below
    ``threshold``), similarity.
    """
    keys = [*by, "parsed_name"]
    grams = names.select(*keys, F.explode(trigrams("parsed_name")).alias("gram")).distinct()
    sizes = grams.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    # One profile row per (key, menu product, trigram): bounded by the menu, checked before broadcasting.
    scored = (
        grams.join(bounded_broadcast(profiles), [*by, "gram"])
        .groupBy(*keys, "product")
        .agg(F.sum("w").alias("_dot"), F.first("norm").alias("_norm"))
        .join(sizes, keys)
        .withColumn("similarity", F.col("_dot") / (F.col("_norm") * F.sqrt(F.col("_n"))))
    )
    best = scored.groupBy(*keys).agg(
        F.max_by(F.struct("similarity", "product"), F.struct("similarity", F.col("product"))).alias("_b")
    )
    out = names.select(*keys).distinct().join(best, keys, "left")
    sim = F.coalesce(F.col("_b.similarity"), F.lit(0.0))
    return out.select(
        *keys,
        F.when(sim >= F.lit(threshold), F.col("_b.product")).alias("matched_product"),
        sim.alias("similarity"),
    )


def spelling_fold(name: str | Column, folds: int) -> Column:
    """Fold (0 .. folds-1) of a spelling: a hash of the text, so it is repeatable and partition-independent."""
    col = F.col(name) if isinstance(name, str) else name
    return F.pmod(F.xxhash64(col), F.lit(folds)).cast("int")


def fold_profiles(mapped: DataFrame, folds: int) -> DataFrame:
    """(_fold, product, gram, w, norm): each fold's profiles, learned from the spellings of the other folds.

    A fold's weight is the whole weight less the fold's own count, so all
    folds come from one aggregate; the result has at most ``folds`` rows per
    (menu product, trigram).
    """
    grams = mapped.select("_fold", "product", F.explode(trigrams("parsed_name")).alias("gram"))
    in_fold = grams.groupBy("_fold", "product", "gram").agg(F.count(F.lit(1)).alias("_wf"))
    total = in_fold.groupBy("product", "gram").agg(F.sum("_wf").alias("_w"))
    every_fold = total.select("product", "gram", "_w", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("_fold"))
    weights = (
        every_fold.join(in_fold, ["_fold", "product", "gram"], "left")
        .select("_fold", "product", "gram", (F.col("_w") - F.coalesce(F.col("_wf"), F.lit(0))).cast("double").alias("w"))
        .filter(F.col("w") > 0)
    )
    norms = weights.groupBy("_fold", "product").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weights.join(norms, ["_fold", "product"])


def matcher_accuracy(spellings: DataFrame, folds: int = MATCH_FOLDS, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Cross-validated accuracy of the name matcher per menu product.

    Every spelling that maps to a menu product is held out once: spellings
    are cut into ``folds`` folds by a hash of their text, and each is matched
    against profiles learned from the other folds.  Columns: product_name,
    spellings, lines, correct, unmatched, accuracy (share of spellings matched
    to their own product) and line_accuracy (the same, weighted by lines).
    """
    mapped = spellings.filter(F.col("product").isNotNull()).withColumn("_fold", spelling_fold("parsed_name", folds))
    matched = match_names(mapped, fold_profiles(mapped, folds), threshold, by=("_fold",))
    judged = mapped.join(matched, ["_fold", "parsed_name"])
    right = F.col("matched_product") == F.col("product")
    return judged.groupBy(F.col("product").alias("product_name")).agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.when(right, 1)).alias("correct"),
        F.count(F.when(F.col("matched_product").isNull(), 1)).alias("unmatched"),
        (F.count(F.when(right, 1)) / F.count(F.lit(1))).alias("accuracy"),
        (F.sum(F.when(right, F.col("lines")).otherwise(0)) / F.sum("lines")).alias("line_accuracy"),
    )


def name_matcher(spellings: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Unmapped parsed names with their suggested menu product, learned from the mapped names.

    Columns: product_name (the unmapped name), matched_product, similarity, lines.
    """
    unmapped = spellings.filter(F.col("product").isNull())
    matches = match_names(unmapped, product_profiles(spellings), threshold)
    support = unmapped.groupBy("parsed_name").agg(F.sum("lines").alias("lines"))
    return matches.join(support, "parsed_name").select(
        F.col("parsed_name").alias("product_name"), "matched_product", "similarity", "lines"
    )


def payment_anomaly_scores(receipt_totals: DataFrame, unusual: float = UNUSUAL_SCORE) -> DataFrame:
    """Per receipt with a recorded payment: difference, its history share, receipt and cashier scores.

    ``receipt_totals`` holds transaction_id, cashier_name, total_bayar and
    system_total, one row per receipt.
    """
    scored = receipt_totals.filter(F.col("total_bayar").isNotNull()).select(
        "transaction_id",
        F.lower(F.trim("cashier_name")).alias("cashier"),
        (F.col("total_bayar") - F.col("system_total")).alias("selisih_pembayaran"),
    )
    # The overall count and rate and the scores all read these narrow rows;
    # storing them once in the shared checkpoint folder keeps the line items
    # from being rebuilt for each.
    checkpoint_root(scored.sparkSession)
    scored = scored.checkpoint()
    total = scored.agg(F.count(F.lit(1))).scalar()
    shares = scored.groupBy("selisih_pembayaran").agg(
        (F.count(F.lit(1)) / total.cast("double")).alias("difference_share")
    )
    with_share = scored.join(bounded_broadcast(shares), "selisih_pembayaran").withColumn(
        "receipt_score", -F.log10(F.col("difference_share"))
    )
    flagged = (F.col("receipt_score") >= F.lit(unusual)) & (F.col("selisih_pembayaran") != 0)
    with_flag = with_share.withColumn("unusual", flagged)
    rate = with_flag.agg(F.avg(F.col("unusual").cast("double"))).scalar()
    per_cashier = with_flag.groupBy("cashier").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("unusual").cast("double")).alias("_k")
    )
    spread = F.sqrt(F.col("_n") * rate * (F.lit(1.0) - rate))
    cashier_score = F.when(spread > 0, (F.col("_k") - F.col("_n") * rate) / spread).otherwise(F.lit(0.0))
    cashiers = per_cashier.select(F.col("cashier").alias("_cashier"), cashier_score.alias("cashier_score"))
    return with_flag.join(bounded_broadcast(cashiers), F.col("cashier").eqNullSafe(F.col("_cashier"))).select(
        "transaction_id",
        "cashier",
        "selisih_pembayaran",
        "difference_share",
        "receipt_score",
        "cashier_score",
        "unusual",
    )

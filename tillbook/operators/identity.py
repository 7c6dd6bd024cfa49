"""Customer identity groups: connected components of customers sharing a name or phone.

The graph is bipartite: customers on one side, normalized names and phones
("keys") on the other.  Labels start as the customer id and repeatedly take
the smallest label reachable through one key (min over the key's customers,
then min over the customer's keys) and then the label of that label
(pointer jumping), until no label changes.  Each round is
two partial-then-final aggregates and two equi-joins; a key shared by a huge
number of customers is aggregated map-side, and the edge side of its join is
split by adaptive skew handling.  Labels are checkpointed every round in the
cluster's checkpoint folder so the lineage stays short and a lost executor
only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.store import checkpoint_root

MIN_PHONE_DIGITS = 8


def normalized_customer_name(col: str = "nama"):
    """Lower-cased, trimmed, inner runs of spaces made one; '' becomes NULL (links nothing)."""
    value = F.regexp_replace(F.lower(F.trim(F.col(col))), " +", " ")
    return F.when(value != F.lit(""), value)


def normalized_phone(col: str = "phone", min_digits: int = MIN_PHONE_DIGITS):
    """Digits only, a leading '62' replaced by '0'; fewer than ``min_digits`` digits links nothing."""
    digits = F.regexp_replace(F.regexp_replace(F.col(col), "[^0-9]", ""), "^62", "0")
    return F.when(F.length(digits) >= min_digits, digits)


def identity_edges(customers: DataFrame) -> DataFrame:
    """Edges (customer_id, key) for each non-NULL normalized name and phone."""
    names = customers.select("customer_id", F.concat(F.lit("n:"), normalized_customer_name()).alias("key"))
    phones = customers.select("customer_id", F.concat(F.lit("p:"), normalized_phone()).alias("key"))
    return names.unionByName(phones).filter(F.col("key").isNotNull()).distinct()


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """``customer_id, group_id, group_size``: group_id is the smallest id of the customer's component."""
    checkpoint_root(customers.sparkSession)
    edges = identity_edges(customers).checkpoint()
    labels = customers.select("customer_id", F.col("customer_id").alias("label")).checkpoint()
    while True:
        key_label = edges.join(labels, "customer_id").groupBy("key").agg(F.min("label").alias("key_label"))
        reach = edges.join(key_label, "key").groupBy("customer_id").agg(F.min("key_label").alias("reach"))
        stepped = labels.join(reach, "customer_id", "left").select(
            "customer_id", F.least("label", F.coalesce("reach", "label")).alias("label")
        )
        # Pointer jumping: a label is a customer of the same group, so its own
        # label may be taken too; chains then shorten by half every round.
        hop = stepped.select(F.col("customer_id").alias("label"), F.col("label").alias("_hop"))
        updated = (
            stepped.join(hop, "label", "left")
            .select("customer_id", F.least("label", F.coalesce("_hop", "label")).alias("label"))
            .checkpoint()
        )
        changed = updated.join(labels.withColumnRenamed("label", "_old"), "customer_id").filter(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = updated
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("group_id"), F.col("group_size").cast("bigint")
    )

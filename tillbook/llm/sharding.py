"""Shards for documents by a weighted hash tree of regions, racks and shards.

A document descends the tree level by level.  At each level every child draws
``ln(u) / weight``, where ``u`` comes from a hash of the child's name and the document's
key, and the largest draw wins, so a child is chosen in proportion to its weight.  A draw
depends on nothing but the child and the key: if the weight of one subtree rises, documents
only move into that subtree, and if it falls, they only leave it.  A shard added by
:func:`grown` is a subtree of its own, so it takes documents from all others and no other
document moves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.sources.store import checkpoint_root

#: Documents of a shard that are numbered by one task on average.
RUN_ROWS = 50_000
#: Hashes are cut to this many bits, so that ``u`` is exact in a double.
_BITS = 52


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, where it stands and how much it takes compared with others."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """Shards 0, 1, ... of equal weight: ``shards`` in each of ``racks`` racks in each of ``regions`` regions."""
    places = [(f"region-{g}", f"rack-{r}") for g in range(regions) for r in range(racks) for _ in range(shards)]
    return [Shard(number, region, rack) for number, (region, rack) in enumerate(places)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a new region of its own."""
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"added-{number}", "rack-0", weight)]


def _levels(tree: list[Shard]) -> list[list[list[tuple[int, str, float]]]]:
    """For each level, the children of every node of the level above as (number, name, weight)."""
    regions = list(dict.fromkeys(s.region for s in tree))
    racks = list(dict.fromkeys((s.region, s.rack) for s in tree))

    def weight(*place: str) -> float:
        return sum(s.weight for s in tree if (s.region, s.rack)[: len(place)] == place)

    return [
        [[(i, g, weight(g)) for i, g in enumerate(regions)]],
        [[(i, f"{g}/{r}", weight(g, r)) for i, (g, r) in enumerate(racks) if g == region] for region in regions],
        [[(s.number, f"shard {s.number}", s.weight) for s in tree if (s.region, s.rack) == rack] for rack in racks],
    ]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The number of the shard in ``tree`` that a key belongs to."""
    if not tree or min(s.weight for s in tree) <= 0:
        raise ValueError("a tree needs shards, and every shard a weight above 0")
    node = F.lit(0)
    for level in _levels(tree):
        children = F.array(
            *[F.array(*[F.struct(F.lit(i).alias("i"), F.lit(n).alias("name"), F.lit(float(w)).alias("weight")) for i, n, w in c]) for c in level]
        )

        def draw(child: Column) -> Column:
            place = F.shiftrightunsigned(F.xxhash64(child["name"], key), 64 - _BITS)
            return F.struct((F.ln((place + 0.5) / float(1 << _BITS)) / child["weight"]).alias("draw"), child["i"].alias("i"))

        node = F.array_max(F.transform(children[node], draw))["i"]
    return node


def assign_shards(rows: DataFrame, tree: list[Shard], key: str = "doc_id") -> DataFrame:
    """All ``rows`` with their ``shard`` and their ``slot`` in it, which counts from 0 without gaps.

    The shard follows from ``key`` and the tree alone, so rows that share a key share a
    shard; NULL is a key like any other.  Slots are in the order of a hash of the whole row, so
    a rerun gives the same slots; equal rows take neighbouring ones.  Columns that were called
    ``shard`` or ``slot`` before are replaced; others keep their names.  An empty table gives
    an empty result.

    A shard is numbered in runs of about RUN_ROWS rows, cut by the hash, and the rows of the
    runs before it are added: no task ever holds a whole shard.
    """
    checkpoint_root(rows.sparkSession)
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    placed = rows.select(
        F.struct(*kept).alias("row"), shard_of(F.col(key), tree).alias("shard"), F.shiftrightunsigned(F.xxhash64(*kept), 1).alias("place")
    ).checkpoint()
    runs = max(1, placed.count() // (RUN_ROWS * len(tree)))
    placed = placed.withColumn("run", F.floor(F.col("place") / float(1 << 63) * runs))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("held"))
    starts = starts.select("shard", "run", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "run").orderBy("place", "row")
    return (
        placed.withColumn("slot", F.row_number().over(inside) - 1)
        .join(starts, ["shard", "run"])
        .select("row.*", F.col("shard").cast("int"), (F.col("slot") + F.col("start")).cast("long").alias("slot"))
    )


def write_shards(rows: DataFrame, tree: list[Shard], folder: str, key: str = "doc_id", files_per_shard: int = 1) -> DataFrame:
    """Write ``rows`` to the new folder ``folder``, one folder per shard, and return what was written.

    Rows are dealt to the ``files_per_shard`` files of their shard by key.
    """
    numbered = rows.withColumn("shard", shard_of(F.col(key), tree).cast("int"))
    part = F.pmod(F.xxhash64(F.lit("file"), key), F.lit(files_per_shard))
    target = numbered.repartition(len(tree) * files_per_shard, "shard", part)
    target.write.partitionBy("shard").parquet(folder)
    return rows.sparkSession.read.parquet(folder)

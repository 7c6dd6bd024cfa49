"""Incremental stores: receipt ingest, incremental fact refresh and the points-ledger upsert.

A store is a folder of tables and a commit log (``_batches``); every row belongs
to a batch.  A batch is processed as:

1. skip it if the log already lists it (a repeated batch changes nothing);
2. read it with the declared schema (failing on a mismatch), drop copies
   inside it, and drop receipts that committed batches already hold
   (an anti-join on the receipt number);
3. add its rows to each table, then append its log entry.

A stop before step 3 ends leaves the batch out of the log, and readers ignore
rows of batches without a log entry; rerunning the batch adds its rows under
a new name.  So any sequence of batches, repeated or restarted,
ends with exactly one row per receipt number.

The receipts and their lines lie in buckets by receipt number.  So the history is
never shuffled: a new batch is dealt to the same buckets and compared bucket by
bucket, and joins of the stored tables on the receipt number need no shuffle.

Line ids in the fact are the store's running line count plus a dense
numbering inside the batch; once a batch commits its ids never change.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.operators import items as I
from tillbook.operators import loyalty as L
from tillbook.sources.schemas import RECEIPTS_SCHEMA
from tillbook.sources.store import materialize_table
from tillbook.sources.tables import check_schema

LOG = "_batches"
KEY = "transaction_id"
#: Buckets of a new store.
BUCKETS = 16
LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("lines", T.LongType()),
    ]
)


def batch_id_for(batch: DataFrame) -> str:
    """Id of a batch's content: the same rows in any order and file are the same batch.

    The leading letter keeps partition discovery from reading the id as a number.
    """
    codes = [F.sum(F.xxhash64(F.lit(seed), *batch.columns).cast("decimal(38,0)")) for seed in (1, 2)]
    content = ":".join(str(value) for value in batch.agg(F.count(F.lit(1)), *codes).first())
    return "b" + hashlib.sha1(content.encode()).hexdigest()[:16]


class BatchStore:
    """Batch-partitioned tables with a commit log under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def log(self) -> DataFrame:
        """One row per committed batch (empty before the first commit)."""
        path = os.path.join(self.root, LOG)
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        if not place.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(place):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(path)

    def committed(self, batch_id: str) -> bool:
        """Whether a batch was committed, under its own id or one that :meth:`attempt` made from it."""
        return self.log().filter(F.col("batch_id").startswith(batch_id)).limit(1).count() > 0

    @staticmethod
    def attempt(batch_id: str) -> str:
        """A new name for the rows of a batch, so that they never mix with those of an attempt that stopped."""
        return f"{batch_id}-{uuid.uuid4().hex[:12]}"

    def committed_ids(self) -> list[str]:
        """Ids of committed batches (one small row per batch, so the list stays bounded)."""
        return [r["batch_id"] for r in self.log().select("batch_id").collect()]

    def latest_id(self) -> str | None:
        """Id of the batch that was committed last."""
        return self.log().agg(F.max_by("batch_id", "seq")).first()[0]

    def batch(self, name: str, batch_id: str) -> DataFrame:
        """What one batch wrote to a table."""
        return self.spark.read.parquet(os.path.join(self.root, name, f"batch={batch_id}"))

    def table(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of committed batches only, read by explicit partition path.

        A stopped batch's partial partition is never listed, and a batch being
        rewritten is never read while it is overwritten.
        """
        paths = [os.path.join(self.root, name, f"batch={b}") for b in self.committed_ids()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write(self, name: str, batch_id: str, df: DataFrame) -> None:
        materialize_table(df, os.path.join(self.root, name, f"batch={batch_id}"))

    def commit(self, batch_id: str, lines: int = 0) -> None:
        seq = self.log().count() + 1
        entry = self.spark.createDataFrame([(batch_id, seq, lines)], LOG_SCHEMA)
        entry.write.mode("overwrite").parquet(os.path.join(self.root, LOG, batch_id))


class BucketStore(BatchStore):
    """A batch store whose tables lie in ``buckets`` buckets by receipt number.

    The number of buckets is fixed for the life of a store; choose it so that a bucket of the whole
    history fits into a task.  Each table is known to the session's catalog under a name made
    from its folder, and stays there as long as its files do.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        super().__init__(spark, root)
        self.buckets = buckets

    def _entry(self, name: str, schema: T.StructType) -> str:
        """The catalog name of a table, which is declared first where the session doesn't know it."""
        folder = os.path.join(self.root, f"{name}-{self.buckets}-buckets")
        entry = f"{name}_{hashlib.sha1(folder.encode()).hexdigest()[:16]}"
        if not self.spark.catalog.tableExists(entry):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            layout = f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {self.buckets} BUCKETS"
            self.spark.sql(f"CREATE TABLE {entry} ({columns}, batch STRING) USING parquet {layout} LOCATION '{folder}'")
        self.spark.catalog.refreshTable(entry)
        return entry

    def write(self, name: str, batch_id: str, df: DataFrame) -> None:
        entry = self._entry(name, df.schema)
        rows = df.withColumn("batch", F.lit(batch_id)).repartition(self.buckets, KEY)
        rows.select(*self.spark.table(entry).columns).write.insertInto(entry)

    def batch(self, name: str, batch_id: str, schema: T.StructType) -> DataFrame:
        return self.spark.table(self._entry(name, schema)).filter(F.col("batch") == batch_id).select(*schema.names)

    def table(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of committed batches only; the log has one small row for each."""
        committed = self.log().select(F.col("batch_id").alias("batch"))
        return self.spark.table(self._entry(name, schema)).join(F.broadcast(committed), "batch", "left_semi").select(*schema.names)


def read_receipt_batch(spark: SparkSession, path: str) -> DataFrame:
    """One batch file of receipts, read with the declared schema (failing on a mismatch)."""
    check_schema(spark.read.parquet(path).schema, RECEIPTS_SCHEMA, path)
    return spark.read.schema(RECEIPTS_SCHEMA).parquet(path)


def _new_receipts(store: BucketStore, batch: DataFrame) -> DataFrame:
    """The receipts of ``batch`` that the store lacks, once each; dealt to the buckets first, so neither side moves again."""
    known = store.table("receipts", RECEIPTS_SCHEMA).select(KEY)
    return I.distinct_receipts(batch.repartition(store.buckets, KEY)).join(known, KEY, "left_anti")


def ingest_receipts(spark: SparkSession, batch_paths: list[str], store_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge receipt batch files into the receipt store; returns the store's rows."""
    store = BucketStore(spark, store_dir, buckets)
    for path in batch_paths:
        batch = read_receipt_batch(spark, path)
        bid = batch_id_for(batch)
        if store.committed(bid):
            continue
        attempt = store.attempt(bid)
        store.write("receipts", attempt, _new_receipts(store, batch))
        store.commit(attempt)
    return store.table("receipts", RECEIPTS_SCHEMA)


FACT_SCHEMA = T.StructType(
    [
        T.StructField("detail_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("tanggal", T.DateType()),
        T.StructField("cashier_name", T.StringType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("status_member", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("harga_satuan", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("subtotal_sistem", T.LongType()),
        T.StructField("total_bayar_kasir", T.LongType()),
    ]
)


def refresh_fact(
    spark: SparkSession, batch_paths: list[str], prices: DataFrame, store_dir: str, buckets: int = BUCKETS
) -> DataFrame:
    """Keep stored receipts, line items and the staged fact current as receipt batches arrive.

    Late receipts are simply new receipts; re-sent ones are skipped.  Returns
    the stored fact.
    """
    store = BucketStore(spark, store_dir, buckets)
    for path in batch_paths:
        batch = read_receipt_batch(spark, path)
        bid = batch_id_for(batch)
        if store.committed(bid):
            continue
        attempt = store.attempt(bid)
        store.write("receipts", attempt, _new_receipts(store, batch))
        fresh = store.batch("receipts", attempt, RECEIPTS_SCHEMA)
        offset = store.log().agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]
        lines = I.line_items(fresh, prices, I.STAGED).withColumn("detail_id", F.col("detail_id") + F.lit(offset))
        store.write("line_items", attempt, lines)
        stored_lines = store.batch("line_items", attempt, lines.schema)
        store.write("receipt_details", attempt, I.receipt_details(stored_lines))
        store.write("sales_lines_full", attempt, I.sales_lines_full(stored_lines))
        store.commit(attempt, stored_lines.count())
    return store.table("sales_lines_full", FACT_SCHEMA)


def upsert_points_ledger(ledger: DataFrame, receipts: DataFrame, store_dir: str, version: str) -> DataFrame:
    """Apply the 1% repair to the ledger and store it as version ``version``; returns the stored rows.

    Rows whose member has candidate receipts are updated, all others pass
    unchanged; no row is added or removed.  The source ledger is not touched,
    rerunning rewrites the same version, and repairing the stored version
    again changes nothing.
    """
    repaired = L.repaired_points(ledger, I.distinct_receipts(receipts))
    return materialize_table(repaired, os.path.join(store_dir, f"version={version}"))


def ledger_recheck(stored_ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """The points audit of a stored ledger version."""
    return L.recheck_points(stored_ledger, I.distinct_receipts(receipts))


def points_ledger_upsert(spark: SparkSession, base_dir: str, store_dir: str | None = None, version: str = "1") -> DataFrame:
    """Repair the source ledger of ``base_dir`` to the 1% rule; store it as a new version, with its audit beside it."""
    from tillbook.plans.jobs import default_output_dir
    from tillbook.sources.tables import read_points, read_receipts

    target = store_dir or default_output_dir(spark, "member_points", base_dir)
    receipts = read_receipts(spark, base_dir)
    stored = upsert_points_ledger(read_points(spark, base_dir), receipts, target, version)
    materialize_table(ledger_recheck(stored, receipts), os.path.join(target, "audit", f"version={version}"))
    return stored


def _reference_sql():
    from tillbook.plans.loyalty_queries import REPAIRED_POINTS_SQL
    from tillbook.plans.stages_sql import with_stages

    return with_stages("SELECT * FROM unique_receipts"), REPAIRED_POINTS_SQL


# The receipt store holds each distinct receipt once; the upserted ledger equals the repaired ledger.
RECEIPT_STORE_SQL, POINTS_LEDGER_UPSERT_SQL = _reference_sql()

"""Keeping a stored current-state table in step with arriving version batches.

The stored state holds, per key, the winning row over every row received so
far, including deleted winners (tombstones): a late row with an older
version must not bring a deleted key back.  Merging is a per-key maximum, so
the result does not depend on how rows are split into batches or on their
order, and re-applying a batch is harmless.

Every merge ends with a progress marker naming its batch alone; a restart skips
batches already recorded and completes an interrupted one from its staging folder.  Folders live under
a path the caller chooses (normally below ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .versions import latest_per_key

#: What is noted of a batch: its own ids, and how many buckets the table has from it on.
MARKER = "applied array<string>, buckets int"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def newest_complete(spark: SparkSession, folder: str, upto: str | None = None) -> str | None:
    """Greatest name, up to ``upto``, of the completed folders in ``folder`` (those holding ``_SUCCESS``)."""
    fs, p = _hadoop_fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    for name in sorted(names, reverse=True):
        if (upto is None or name <= upto) and fs.exists(_hadoop_fs(spark, f"{folder}/{name}/_SUCCESS")[1]):
            return name
    return None


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this merge call created itself (its staging area)."""
    fs, p = _hadoop_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


class Rollup:
    """Totals over the present rows of a merged table, kept up to date by deltas.

    ``keys`` group the rows; the rollup holds a row count (``count``) and sums of
    the ``sums`` columns (output name -> input column, NULLs ignored).  A group
    whose count falls to zero disappears.
    """

    def __init__(self, keys: Sequence[str], count: str, sums: dict[str, str]):
        self.keys = list(keys)
        self.count = count
        self.sums = dict(sums)

    def contributions(self, rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*self.keys, F.lit(sign).cast("long").alias(self.count), *[
            (F.coalesce(F.col(src).cast("double"), F.lit(0.0)) * sign).alias(out) for out, src in self.sums.items()])

    def fold(self, previous: DataFrame | None, delta: DataFrame) -> DataFrame:
        parts = delta if previous is None else previous.unionByName(delta)
        totals = parts.groupBy(*self.keys).agg(F.sum(self.count).alias(self.count), *[
            F.sum(out).alias(out) for out in self.sums])
        return totals.where(F.col(self.count) != 0)


class VersionedMerge:
    """A stored table of the newest row per key, updated batch by batch.

    ``order`` ranks rows newest first (e.g. ``updated_at`` desc with NULL
    lowest, then sync time); ``deleted`` names the soft-delete flag.  A key is
    present in ``current()`` iff its winning row has the flag false.

    The state is stored partitioned by a hash bucket of the key.  A merge reads
    and rewrites only the buckets its keys fall into (dynamic partition
    overwrite), so a small late batch costs a small write.  Each merge first
    writes a staging folder with the new rows of those buckets and the old rows
    of the batch's keys; a replay after a stop reuses a complete staging folder,
    so a half-finished overwrite is completed from it rather than recomputed
    from partly updated state.  The progress marker is written last.

    There are ``buckets`` buckets at first, and twice as many whenever they would hold over
    ``bucket_rows`` rows each.  The table is then written anew beside the old buckets, which are
    no longer read; they may be deleted by hand.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[Column],
                 deleted: str | None = "_fivetran_deleted", rollup: Rollup | None = None, buckets: int = 64,
                 bucket_rows: int = 5_000_000):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.deleted = deleted
        self.rollup_spec = rollup
        self.buckets = buckets
        self.bucket_rows = bucket_rows

    def _last(self) -> str | None:
        """Number of the last recorded batch."""
        return newest_complete(self.spark, f"{self.path}/_progress")

    def applied(self) -> DataFrame:
        """(batch_id) of every batch applied so far."""
        if self._last() is None:
            return self.spark.createDataFrame([], "batch_id string")
        markers = self.spark.read.schema(MARKER).json(f"{self.path}/_progress/*")
        return markers.select(F.explode("applied").alias("batch_id")).distinct()

    def applied_batches(self) -> set[str]:
        return {r.batch_id for r in self.applied().collect()}

    def _bucket(self, buckets: int) -> Column:
        """Buckets are numbered from their count on, so that those of a table that has grown are new ones."""
        return (F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(buckets)) + buckets).cast("int")

    def _stored_buckets(self) -> int | None:
        """How many buckets the stored rows are in; None if there are none, or buckets are still numbered from 0."""
        last = self._last()
        return last and self.spark.read.schema(MARKER).json(f"{self.path}/_progress/{last}").first()["buckets"]

    def _stored(self) -> DataFrame | None:
        fs, p = _hadoop_fs(self.spark, f"{self.path}/state")
        if self._last() is None or not fs.exists(p):
            return None
        buckets = self._stored_buckets()
        rows = self.spark.read.parquet(f"{self.path}/state")
        return rows.where(F.col("_bucket").between(buckets, 2 * buckets - 1) if buckets else F.col("_bucket") < self.buckets)

    def _latest_rollup(self) -> str | None:
        """The newest rollup folder recorded by a progress marker."""
        last = self._last()
        done = last and newest_complete(self.spark, f"{self.path}/rollups", last)
        return f"{self.path}/rollups/{done}" if done else None

    def state(self) -> DataFrame | None:
        """All winning rows, tombstones included; None before the first batch."""
        stored = self._stored()
        return None if stored is None else stored.drop("_bucket")

    def merge(self, batch: DataFrame, *batch_ids: str) -> bool:
        """Fold one batch into the state; returns False when all its ids were already applied.

        A batch that an earlier run staged but did not finish is finished first.
        """
        self._finish()
        ids = self.spark.createDataFrame([(i,) for i in batch_ids], "batch_id string")
        if ids.join(self.applied(), "batch_id", "left_anti").isEmpty():
            return False
        if batch.isEmpty():
            self._note(batch_ids, self._stored_buckets(), f"{self.path}/_progress/{self._next()}")
            return True
        seq, buckets = self._next(), self._buckets_for(batch)
        self._note(batch_ids, buckets, f"{self.path}/pending/{seq}")
        self._stage(batch, f"{self.path}/staging/{seq}", buckets)
        self._finish()
        _delete(self.spark, f"{self.path}/staging/{seq}")
        return True

    def _next(self) -> str:
        last = self._last()
        return f"{int(last) + 1 if last else 0:08d}"

    def _finish(self) -> None:
        """Apply the complete staging folder of the next number, if there is one, under its own batch ids."""
        seq = self._next()
        if newest_complete(self.spark, f"{self.path}/staging", seq) != seq:
            return
        staged = self.spark.read.parquet(f"{self.path}/staging/{seq}")
        if self.rollup_spec is not None:
            self._write_rollup(seq, staged)
        (staged.where(F.col("_role") == "new").drop("_role", "_in_batch").repartition("_bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(f"{self.path}/state"))
        pending = self.spark.read.schema(MARKER).json(f"{self.path}/pending/{seq}").first()
        self._note(pending["applied"], pending["buckets"], f"{self.path}/_progress/{seq}")

    def _note(self, batch_ids: Iterable[str], buckets: int | None, path: str) -> None:
        marker = self.spark.createDataFrame([(sorted(batch_ids), buckets)], MARKER)
        marker.coalesce(1).write.mode("overwrite").json(path)

    def _buckets_for(self, batch: DataFrame) -> int:
        """Buckets for the table with ``batch`` in it: twice as many, or more, once they would hold too many rows."""
        stored, buckets = self._stored(), self._stored_buckets() or self.buckets
        rows = batch.count() + (stored.count() if stored is not None else 0)
        while rows > buckets * self.bucket_rows:
            buckets *= 2
        return buckets

    def _stage(self, batch: DataFrame, staging: str, buckets: int) -> None:
        incoming = batch.withColumn("_bucket", self._bucket(buckets))
        batch_keys = incoming.select(*self.keys).distinct().withColumn("_in_batch", F.lit(True))
        stored = self._stored()
        if stored is None:
            new = latest_per_key(incoming, self.keys, self.order)
            old = None
        else:
            if buckets == self._stored_buckets():
                # One value per bucket at most: the list of buckets this batch touches.
                touched = [r[0] for r in incoming.select("_bucket").distinct().collect()]
                before = stored.where(F.col("_bucket").isin(touched))
            else:
                before = stored.withColumn("_bucket", self._bucket(buckets))
            new = latest_per_key(before.unionByName(incoming.select(*before.columns)), self.keys, self.order)
            old = before.join(batch_keys.select(*self.keys), self.keys, "left_semi")
        new = new.join(batch_keys, self.keys, "left").withColumn(
            "_in_batch", F.coalesce(F.col("_in_batch"), F.lit(False))).withColumn("_role", F.lit("new"))
        staged = new if old is None else new.unionByName(
            old.withColumn("_in_batch", F.lit(True)).withColumn("_role", F.lit("old")))
        staged.write.mode("overwrite").parquet(staging)

    def _present(self, rows: DataFrame) -> DataFrame:
        return rows if self.deleted is None else rows.where(F.col(self.deleted).eqNullSafe(False))

    def _write_rollup(self, seq: str, staged: DataFrame) -> None:
        """Fold the change of the keys this batch touched into the stored totals:
        their new present rows count up, their previous present rows count down."""
        spec = self.rollup_spec
        new = self._present(staged.where((F.col("_role") == "new") & F.col("_in_batch")))
        old = self._present(staged.where(F.col("_role") == "old"))
        delta = spec.contributions(new, 1).unionByName(spec.contributions(old, -1))
        latest = self._latest_rollup()
        before = self.spark.read.parquet(latest) if latest else None
        spec.fold(before, delta).write.mode("overwrite").parquet(f"{self.path}/rollups/{seq}")

    def rollup(self) -> DataFrame | None:
        """The stored totals as of the last recorded batch."""
        latest = self._latest_rollup() if self.rollup_spec is not None else None
        return self.spark.read.parquet(latest) if latest else None

    def current(self) -> DataFrame | None:
        """Present keys only: winning rows whose delete flag is false."""
        s = self.state()
        if s is None or self.deleted is None:
            return s
        return s.where(F.col(self.deleted).eqNullSafe(False))

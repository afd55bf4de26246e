"""Time-chunked tables that forget old chunks and keep few files.

Batches land in ``batch=<n>/chunk=<start>`` folders.  Merging writes the rows of
chunks that lie in several folders to ``_merged/batch=<n>/chunk=<start>``, which
stands for all batches up to n.  A merge counts once it is complete, and readers
choose folders by these names, so at any moment they find every row once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.sinks.tables import CHUNK_DAYS, add_chunk, batch_path, few_files, list_versions, write_batch


class ChunkedTable:
    """A table cut into ``days``-long chunks of ``time_col`` and filled batch by batch.

    Storage is freed only of folders that this object wrote.  Those of earlier
    runs are left out of the table just the same; ``left_over`` names them for
    the storage's own expiry rules.
    """

    def __init__(self, spark: SparkSession, path: str, time_col: str, *, days: int = CHUNK_DAYS, sort_within: Sequence[str] = ()):
        self.spark, self.path, self.time_col, self.days, self.sort_within = spark, path.rstrip("/"), time_col, days, list(sort_within)
        self.merged, self.expired = f"{self.path}/_merged", f"{self.path}/_expired"
        self._written: set[str] = set()
        self._schema = None
        self.left_over: list[str] = []

    def _store(self, path: str):
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop

    def _names(self, path: str) -> list[str]:
        store, hadoop = self._store(path)
        return sorted(s.getPath().getName() for s in store.listStatus(hadoop)) if store.exists(hadoop) else []

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add one batch; the same batch written again replaces itself."""
        store, hadoop = self._store(batch_path(self.path, batch_id))
        new = not store.exists(hadoop)
        chunked = add_chunk(rows, self.time_col, self.days)
        write_batch(chunked, self.path, batch_id, partition_by=["chunk"], sort_within=self.sort_within)
        self._schema = chunked.schema
        if new:
            self._written.add(batch_path(self.path, batch_id))

    def _folders(self) -> tuple[dict[str, list[str]], list[str]]:
        """The folders that hold each chunk now, and those that no longer count."""
        current, replaced, gone = defaultdict(list), [], set(self._names(self.expired))
        for root in (self.merged, self.path):
            for n in reversed(list_versions(self.spark, root, "batch=")):
                for chunk in self._names(batch_path(root, n)):
                    if not chunk.startswith("chunk="):
                        continue
                    folder, merges = f"{batch_path(root, n)}/{chunk}", [f for f in current[chunk] if f.startswith(self.merged)]
                    covered = merges and n <= int(merges[0].removeprefix(f"{self.merged}/batch=").split("/")[0])
                    (replaced if covered or chunk in gone else current[chunk]).append(folder)
        return {chunk: folders for chunk, folders in current.items() if folders}, replaced

    def _read(self, folders: list[str]) -> DataFrame:
        parts = []
        for root in (self.path, self.merged):
            own = [f for f in folders if f.startswith(self.merged) == (root == self.merged)]
            if own:
                reader = self.spark.read.schema(self._schema) if self._schema else self.spark.read
                parts.append(reader.option("basePath", root).parquet(*own).drop("batch"))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def read(self) -> DataFrame:
        """Every row of the table once, with its ``chunk``."""
        folders = [f for own in self._folders()[0].values() for f in own]
        if folders:
            return self._read(folders)
        if self._schema is None:
            raise FileNotFoundError(f"no complete batch in {self.path}")
        return self.spark.createDataFrame([], self._schema)

    def expire(self, keep_days: int) -> None:
        """Drop chunks that ended ``keep_days`` or more before the latest row."""
        chunks = list(self._folders()[0])
        if not chunks:
            return
        cutoff = F.max(self.time_col) - F.make_dt_interval(F.lit(keep_days))
        last = self.read().agg(cutoff.alias("cutoff"))
        starts = self.spark.createDataFrame([(c, unquote(c.removeprefix("chunk="))) for c in chunks], "name string, start string")
        ended = F.col("start").try_cast("timestamp_ntz") + F.make_dt_interval(F.lit(self.days)) <= F.col("cutoff")
        for row in starts.join(F.broadcast(last), ended).collect():  # one row per chunk
            store, marker = self._store(f"{self.expired}/{row.name}")
            store.mkdirs(marker)

    def merge_files(self) -> None:
        """Bring each chunk that lies in several folders into files sized by their bytes."""
        scattered = [f for own in self._folders()[0].values() if len(own) > 1 for f in own]
        if not scattered:
            return
        target = batch_path(self.merged, list_versions(self.spark, self.path, "batch=")[-1])
        rows = few_files(self._read(scattered), "chunk").sortWithinPartitions("chunk", *self.sort_within)
        rows.write.mode("overwrite").partitionBy("chunk").parquet(target)
        self._written.add(target)

    def free_storage(self) -> None:
        """Delete replaced and expired folders that this object wrote, once no reader uses them."""
        self.left_over = []
        for folder in self._folders()[1]:
            if folder.rsplit("/", 1)[0] in self._written:
                store, hadoop = self._store(folder)
                store.delete(hadoop, True)
            else:
                self.left_over.append(folder)

"""A folder of named Parquet tables with all-or-nothing writes.

Without a transactional table format on the classpath, replacing a Parquet
folder in place can leave a mix of old and new files when a job stops
midway. The store therefore never changes data files it has written:

- every write puts its rows into a fresh data folder
  (``<root>/<table>/data/<unique>``);
- only after that write has finished is a one-line commit record written
  (``<root>/<table>/_log/v=<version>/``), listing the data folders that make
  up the table at that version;
- readers take the newest commit record, so a stopped job leaves the previous
  version as the table.

Appends list the earlier folders plus the new one, so existing rows are not
rewritten; each append carries a batch id, and a batch already in the log is
not appended again. Merges write a complete new version, or, in a table kept in
buckets, new files for the buckets that changed. One writer per table
at a time is assumed. Old versions stay on disk for readers still using them.

A cluster with Delta Lake or Iceberg would use their MERGE INTO and atomic
overwrite instead; the operations here have the same meaning.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("paths", T.ArrayType(T.StringType())),
        T.StructField("batch_id", T.StringType()),
        T.StructField("batch_ids", T.ArrayType(T.StringType())),
        T.StructField("schema_json", T.StringType()),
        T.StructField("committed_at", T.StringType()),
    ]
)

MODES = ("fail", "replace", "append")


class TableExistsError(RuntimeError):
    """Raised by a ``fail``-mode write to a table that already exists."""


class TableStore:
    """Named tables under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ reading

    def _log_path(self, name: str) -> str:
        return f"{self.root}/{name}/_log"

    def head(self, name: str) -> dict | None:
        """The newest commit record of a table, or None if it was never committed."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).json(self._log_path(name))
        except AnalysisException:
            return None
        rows = log.orderBy(F.desc("version")).limit(1).collect()
        return rows[0].asDict() if rows else None

    def exists(self, name: str) -> bool:
        return self.head(name) is not None

    def read(self, name: str) -> DataFrame:
        """The table at its newest committed version."""
        head = self.head(name)
        if head is None:
            raise KeyError(f"table {name!r} is not in the store at {self.root}")
        return self._read_paths(head)

    def _read_paths(self, head: dict) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(head["schema_json"]))
        paths = list(head["paths"] or [])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def tables(self) -> list[str]:
        """Names of the tables committed under the root (read from the commit logs)."""
        try:
            logs = self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/*/_log")
        except AnalysisException:
            return []
        names = logs.select(
            F.regexp_extract(F.input_file_name(), r"/([^/]+)/_log/", 1).alias("t")
        ).distinct()
        return sorted(r["t"] for r in names.collect())

    # ------------------------------------------------------------ writing

    def _new_data_path(self, name: str) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{self.root}/{name}/data/{stamp}-{uuid.uuid4().hex[:12]}"

    def _commit(self, name: str, head: dict | None, mode: str, paths: Sequence[str], schema: T.StructType,
                batch_id: str | None) -> None:
        version = (head["version"] + 1) if head else 0
        carry = mode in ("append", "merge") or batch_id is not None
        earlier = list((head or {}).get("batch_ids") or []) if carry else []
        batch_ids = earlier + ([batch_id] if batch_id else [])
        record = {
            "version": version,
            "mode": mode,
            "paths": list(paths),
            "batch_id": batch_id,
            "batch_ids": batch_ids,
            "schema_json": schema.json(),
            "committed_at": _dt.datetime.now(_dt.timezone.utc).isoformat(),
        }
        (
            self.spark.createDataFrame([record], LOG_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self._log_path(name)}/v={version:010d}")
        )

    def write(self, df: DataFrame, name: str, mode: str = "replace", batch_id: str | None = None) -> DataFrame:
        """Store ``df`` as table ``name``.

        ``fail`` raises if the table exists; ``replace`` makes ``df`` the whole
        table; ``append`` adds its rows (once per ``batch_id``). Returns the
        table as stored.
        """
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
        head = self.head(name)
        if mode == "fail" and head is not None:
            raise TableExistsError(f"table {name!r} already exists")
        if mode == "append" and head is not None and batch_id and batch_id in (head.get("batch_ids") or []):
            return self._read_paths(head)
        path = self._new_data_path(name)
        df.write.mode("errorifexists").parquet(path)
        paths = [path]
        if mode == "append" and head is not None:
            paths = list(head["paths"] or []) + [path]
        self._commit(name, head, "replace" if mode == "fail" else mode, paths, df.schema, batch_id)
        return self.read(name)

    def replace(self, df: DataFrame, name: str, batch_id: str | None = None) -> DataFrame:
        return self.write(df, name, "replace", batch_id)

    def append(self, df: DataFrame, name: str, batch_id: str) -> DataFrame:
        return self.write(df, name, "append", batch_id)

    # ------------------------------------------------------------ buckets

    def _bucket_paths(self, head: dict | None) -> dict[int, str]:
        return {int(path.rsplit("=", 1)[1]): path for path in (head or {}).get("paths") or []}

    def write_buckets(self, df: DataFrame, name: str, bucket: Column, batch_id: str | None = None) -> DataFrame:
        """Replace those buckets of a table that ``df`` has rows for; the files of all others stay in place.

        ``bucket`` gives each row's bucket number; it is not stored as a column. A
        recorded ``batch_id`` is skipped.
        """
        head = self.head(name)
        if head is not None and batch_id and batch_id in (head.get("batch_ids") or []):
            return self._read_paths(head)
        path = self._new_data_path(name)
        df.withColumn("bucket", bucket).repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(path)
        files = self.spark.read.schema(df.schema).parquet(path).inputFiles()
        written = {"paths": sorted({f.rsplit("/", 1)[0] for f in files})}
        paths = self._bucket_paths(head) | self._bucket_paths(written)
        self._commit(name, head, "merge", [paths[b] for b in sorted(paths)], df.schema, batch_id)
        return self.read(name)

    def read_buckets(self, name: str, buckets: Sequence[int]) -> DataFrame:
        """The rows of some buckets of a table written by :meth:`write_buckets`."""
        head = self.head(name)
        paths = self._bucket_paths(head)
        return self._read_paths(head | {"paths": [paths[b] for b in buckets if b in paths]})

    def upsert_buckets(self, batch: DataFrame, name: str, keys: Sequence[str], buckets: int = 64, bucket_by: Sequence[str] | None = None) -> DataFrame:
        """Put each row of ``batch``, whose keys are unique, in the place of the stored row with its keys, if any.

        Only the buckets that these keys fall into are read and written. ``buckets``, and
        ``bucket_by`` (some of the keys; all by default), must stay the same for a table.
        """
        bucket = hash_bucket(bucket_by or keys, buckets)
        if self.exists(name):
            touched = [r[0] for r in batch.select(bucket).distinct().collect()]
            stored = self.read_buckets(name, touched).withColumn("_src", F.lit(0))
            batch = latest_per_key(stored.unionByName(batch.withColumn("_src", F.lit(1))), keys, ["_src"])
        return self.write_buckets(batch, name, bucket)

    def applied(self, name: str, batch_id: str) -> bool:
        """Whether a batch id is already recorded on the table's newest version."""
        head = self.head(name)
        return bool(head and batch_id in (head.get("batch_ids") or []))

    def merge_latest(
        self,
        batch: DataFrame,
        name: str,
        keys: Sequence[str],
        order_by: str | Sequence[str],
        batch_id: str | None = None,
    ) -> DataFrame:
        """Upsert: per key keep the latest row, existing rows before batch rows.

        ``order_by`` names one or more columns that order rows within the batch
        (later wins), for example file and position; they are not stored. The new version is written whole. Re-merging a batch gives the
        same table, and a recorded ``batch_id`` is skipped.
        """
        head = self.head(name)
        if head is not None and batch_id and batch_id in (head.get("batch_ids") or []):
            return self._read_paths(head)
        order = [order_by] if isinstance(order_by, str) else list(order_by)
        cols = [c for c in batch.columns if c not in order]
        incoming = batch.select(*cols, F.lit(1).alias("_src"), F.struct(*order).alias("_ord"))
        if head is not None:
            current = self._read_paths(head).select(*cols, F.lit(0).alias("_src"), F.lit(None).cast(incoming.schema["_ord"].dataType).alias("_ord"))
            incoming = current.unionByName(incoming)
        latest = latest_per_key(incoming, keys, ["_src", "_ord"]).select(*cols)
        path = self._new_data_path(name)
        latest.write.mode("errorifexists").parquet(path)
        self._commit(name, head, "merge", [path], latest.schema, batch_id)
        return self.read(name)


def hash_bucket(keys: Sequence[str], buckets: int = 64) -> Column:
    """The bucket that a row's keys fall into."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_cols`` (a partial aggregate), without these columns."""
    others = [c for c in df.columns if c not in (*keys, *order_cols)]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order_cols])).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])

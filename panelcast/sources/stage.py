"""Named stage tables with atomic commits and restart reuse.

A stage is written under `<root>/<name>/`:

  data-<attempt>/   the Parquet rows of one write attempt
  commits/          a small JSON log; a row is appended only after the data
                    write of that attempt has fully committed

A reader always resolves the newest committed attempt, so a folder left
behind by an interrupted job is never returned. In mode "keep" an existing
committed stage is returned without recomputation, which lets a restarted
pipeline skip finished stages. Nothing is ever deleted: superseded attempts
stay on storage until an operator removes them.

A stage can also be kept in parts, such as months (`write_parts`). Its commit
names a folder for every part, so an update writes only the parts that it
touches and goes on using the folders of all others.

The root comes from the session setting `spark.checkpoint.dir` (a shared
folder on a cluster), under the sub-folder `panelcast-stages`. Stage names
should carry a fingerprint of their inputs and parameters (see
`fingerprint`), so that different inputs never share a stage.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

STAGE_SUBDIR = "panelcast-stages"


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder for intermediate results, from `spark.checkpoint.dir`.

    Only a local session may lack the setting; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="panelcast-"))
    return context.getCheckpointDir()


def stage_root(spark: SparkSession) -> str:
    """The folder of stage tables, under the session's `spark.checkpoint.dir`."""
    folder = checkpoint_folder(spark)
    base = spark.conf.get("spark.checkpoint.dir", None) or folder
    return f"{base.rstrip('/')}/{STAGE_SUBDIR}"


def _code_version() -> str:
    """Hash of this package's source files, so a code change never reuses an older stage."""
    from importlib import resources
    h = hashlib.sha1()
    stack = [resources.files("panelcast")]
    while stack:
        node = stack.pop()
        for child in sorted(node.iterdir(), key=lambda c: c.name):
            if child.is_dir():
                if not child.name.startswith((".", "__pycache__")):
                    stack.append(child)
            elif child.name.endswith((".py", ".sql")):
                h.update(child.name.encode())
                h.update(child.read_bytes())
    return h.hexdigest()[:12]


CODE_VERSION = _code_version()


def fingerprint(*parts) -> str:
    """Short stable hash of input locations, parameters and the code version, for stage names."""
    text = json.dumps([CODE_VERSION] + [str(p) for p in parts])
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def input_version(paths: list[str]) -> str:
    """A text that changes when a file of these tables is added, removed or rewritten.

    Only the files' names, sizes and times are read.
    """
    files = SparkSession.active().read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    each = F.xxhash64("path", "length", "modificationTime")
    row = files.agg(F.count(F.lit(1)), F.bit_xor(each), F.sum(F.shiftright(each, 32))).first()
    return ":".join(map(str, row))


class StageStore:
    """Write and read named stage tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or stage_root(spark)).rstrip("/")

    def _commits(self, name: str) -> str:
        return f"{self.root}/{name}/commits"

    def latest(self, name: str) -> str | None:
        """Path of the newest committed attempt of `name`, or None."""
        try:
            log = self.spark.read.schema("attempt string, committed_at double").json(self._commits(name))
            row = log.orderBy(log.committed_at.desc(), log.attempt.desc()).limit(1).collect()
        except AnalysisException:
            return None
        return f"{self.root}/{name}/data-{row[0]['attempt']}" if row else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"stage {name!r} has no committed attempt under {self.root}")
        return self.spark.read.parquet(path)

    def write(
        self,
        df: DataFrame,
        name: str,
        mode: str = "overwrite",
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Write `df` as stage `name` and return the committed table read back.

        mode "keep" returns an existing committed stage unchanged and skips
        the write; mode "overwrite" always writes a new attempt.
        """
        if mode not in ("overwrite", "keep"):
            raise ValueError(f"mode must be 'overwrite' or 'keep', not {mode!r}")
        if mode == "keep":
            path = self.latest(name)
            if path is not None:
                return self.spark.read.parquet(path)
        attempt = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"
        target = f"{self.root}/{name}/data-{attempt}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        marker = self.spark.createDataFrame(
            [(attempt, time.time())], "attempt string, committed_at double"
        )
        marker.coalesce(1).write.mode("append").json(self._commits(name))
        return self.spark.read.parquet(target)

    def _last_parts(self, name: str) -> tuple[dict[str, str], T.StructType] | None:
        try:
            log = self.spark.read.schema("committed_at double, parts map<string,string>, fields string").json(self._commits(name))
            row = log.where("parts is not null").orderBy(F.desc("committed_at")).first()
        except AnalysisException:
            return None
        return (row["parts"], T.StructType.fromJson(json.loads(row["fields"]))) if row else None

    def parts(self, name: str) -> dict[str, str] | None:
        """The folder of each part in the newest commit of `name`; None if there is none."""
        found = self._last_parts(name)
        return found[0] if found else None

    def read_parts(self, name: str, only: list[str] | None = None) -> DataFrame:
        """All rows of a stage in parts, or those of some parts; unknown parts have no rows."""
        found = self._last_parts(name)
        if found is None:
            raise FileNotFoundError(f"stage {name!r} has no committed parts under {self.root}")
        folders = [folder for part, folder in sorted(found[0].items()) if only is None or part in only]
        return self.spark.read.schema(found[1]).parquet(*folders) if folders else self.spark.createDataFrame([], found[1])

    def write_parts(self, rows: DataFrame, name: str, by: str, keep: dict[str, str] | None = None) -> DataFrame:
        """Write `rows` as the parts named in the text column `by`, and return the whole stage.

        Parts of `keep` (see `parts`) that `rows` has no row for stay as they are. The commit is one
        record, so readers see either all new parts or none.
        """
        target = f"{self.root}/{name}/data-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"
        # balanced by size, so a large part is written by several tasks and a small one by one
        rows.hint("rebalance", F.col(by)).write.partitionBy(by).parquet(target)
        fields = T.StructType([f for f in rows.schema.fields if f.name != by])
        new = self.spark.read.schema(T.StructType([*fields.fields, T.StructField(by, T.StringType())])).parquet(target)
        parts = (keep or {}) | {r[0]: f"{target}/{by}={r[0]}" for r in new.select(by).distinct().collect()}
        commit = self.spark.createDataFrame([(time.time(), parts, fields.json())], "committed_at double, parts map<string,string>, fields string")
        commit.coalesce(1).write.mode("append").json(self._commits(name))
        return self.read_parts(name)

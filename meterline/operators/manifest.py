"""Tables that change in one step: a manifest names the folders that make up each version.

Rows lie in parts (a pickup month, a bucket of keys). A change writes new
folders for the parts it touches and then adds one manifest file, by a rename that fails if
that version exists. So a stop at any point leaves the old table or the new
one, other parts' files stay as they are, and of two writers that start from
one version only the first succeeds. Folders of earlier versions stay on disk.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "_part"

#: Ids in hexadecimal take about half the space that Spark's usual codec needs for them.
COMPRESSION = "zstd"


class VersionConflict(RuntimeError):
    """Another writer has published the version that a change was to become."""


@dataclass(frozen=True)
class Version:
    """The folders of each part, the table's schema, and facts that its writers keep with it."""

    number: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    schema: dict | None = None
    facts: dict = field(default_factory=dict)


class ManifestTable:
    """A table below the folder ``root``, parted by the value of ``part``, an expression over its columns."""

    def __init__(self, spark: SparkSession, root: str, part: Column):
        self.spark, self.root, self.part = spark, root.rstrip("/"), part.cast("string")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, *names: str):
        return self._hadoop.Path("/".join(names))

    def version(self, number: int | None = None) -> Version:
        """A version by number, or the latest; number 0, without parts, before the first change."""
        folder = self._path(self.root, "_versions")
        names = [x.getPath().getName() for x in self._files.listStatus(folder)] if self._files.exists(folder) else []
        name = max((x for x in names if x.endswith(".json")), default=None) if number is None else f"{number:012d}.json"
        if name is None:
            return Version()
        stream = self._files.open(self._path(self.root, "_versions", name))
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Version(**json.loads(text))

    def read(self, version: Version | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of a version (the latest if none is given), or of some of its parts alone."""
        version = version or self.version()
        if version.schema is None:
            raise FileNotFoundError(f"nothing was written to {self.root} yet")
        wanted = version.parts if parts is None else version.parts.keys() & set(parts)
        folders = [f"{self.root}/{x}" for part in sorted(wanted) for x in version.parts[part]]
        schema = StructType.fromJson(version.schema)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write(self, rows: DataFrame, together: bool = False) -> dict[str, list[str]]:
        """Write rows as new folders that no version names yet; returns them by part.

        Rows are first brought together by part, unless the caller knows that each part's rows lie together.
        """
        name = f"data/{uuid.uuid4().hex}"
        rows = rows.withColumn(PART, self.part)
        (rows if together else rows.hint("rebalance", PART)).write.partitionBy(PART).parquet(
            f"{self.root}/{name}", compression=COMPRESSION)
        found = [x.getPath().getName() for x in self._files.listStatus(self._path(self.root, name)) if x.isDirectory()]
        return {x.removeprefix(f"{PART}="): [f"{name}/{x}"] for x in found}

    def publish(self, base: Version, parts: dict[str, list[str]], schema: StructType, **facts) -> Version:
        """Make ``parts`` the next version after ``base``, in one step; ``facts`` add to those kept before."""
        new = Version(base.number + 1, {k: v for k, v in parts.items() if v}, json.loads(schema.json()), base.facts | facts)
        draft = self._path(self.root, "_versions", f"_{uuid.uuid4().hex}")
        stream = self._files.create(draft)
        try:
            stream.write(json.dumps(vars(new)).encode())
        finally:
            stream.close()
        context = self._hadoop.FileContext.getFileContext(draft.toUri(), self.spark._jsc.hadoopConfiguration())
        final = self._path(self.root, "_versions", f"{new.number:012d}.json")
        try:
            context.rename(draft, final, self.spark.sparkContext._gateway.new_array(
                self.spark._jvm.org.apache.hadoop.fs.Options.Rename, 0))
        except Py4JJavaError as error:
            if "FileAlreadyExists" in str(error.java_exception):
                raise VersionConflict(f"version {new.number} of {self.root} was published by another writer") from error
            raise
        return new

    def replace(self, rows: DataFrame, **facts) -> Version:
        """Replace the whole table."""
        base = self.version()
        return self.publish(base, self.write(rows), rows.schema, **facts)

    def append(self, rows: DataFrame, **facts) -> Version:
        """Add rows; no stored file is read or written again."""
        base = self.version()
        return self.publish(base, joined_parts(base.parts, self.write(rows)), rows.schema, **facts)

    def upsert(self, batch: DataFrame, keys: Sequence[str]) -> list[str]:
        """Delete stored rows whose key is in ``batch``, then insert the batch; returns the parts that changed.

        Parts change that get rows of the batch or hold a row that it replaces,
        even if the new row belongs to another part. Each is written once. NULL
        keys match nothing. A batch without rows changes nothing.
        """
        base = self.version()
        stored = self.read(base)
        batch_keys = batch.select(*keys).distinct()
        touched = [row[0] for row in batch.select(self.part).union(
            stored.join(batch_keys, list(keys), "left_semi").select(self.part)).distinct().collect()]
        if not touched:
            return []
        touched = ["__HIVE_DEFAULT_PARTITION__" if x is None else x for x in touched]
        kept = self.read(base, touched).join(batch_keys, list(keys), "left_anti")
        new = self.write(kept.unionByName(batch.select(*stored.columns)))
        self.publish(base, base.parts | {x: new.get(x, []) for x in touched}, stored.schema)
        return sorted(touched)

    def data_files(self, version: Version | None = None) -> dict[str, list[int]]:
        """The size in bytes of every data file, by part."""
        version = version or self.version()
        return {part: [x.getLen() for folder in folders for x in self._files.listStatus(self._path(self.root, folder))
                       if x.getPath().getName().endswith(".parquet")] for part, folders in version.parts.items()}

    def compact(self, file_bytes: int = 128 << 20) -> list[str]:
        """Merge the files of parts that have more than one for each ``file_bytes`` begun; returns those parts.

        The merged rows are compared with the stored ones before the version
        that names them is published.
        """
        base = self.version()
        merged = {}
        for part, sizes in self.data_files(base).items():
            most = max(1, -(-sum(sizes) // file_bytes))
            if len(sizes) > most:
                rows = self.read(base, [part])
                name = f"data/{uuid.uuid4().hex}"
                (rows.repartition(most) if most > 1 else rows.coalesce(1)).write.parquet(
                    f"{self.root}/{name}", compression=COMPRESSION)
                if _digest(rows) != _digest(self.spark.read.schema(rows.schema).parquet(f"{self.root}/{name}")):
                    raise RuntimeError(f"the merged files of part {part} of {self.root} differ from the stored rows")
                merged[part] = [name]
        if merged:
            self.publish(base, base.parts | merged, StructType.fromJson(base.schema))
        return sorted(merged)


def joined_parts(old: dict[str, list[str]], new: dict[str, list[str]]) -> dict[str, list[str]]:
    """The folders of both, part by part."""
    return {part: old.get(part, []) + new.get(part, []) for part in old.keys() | new.keys()}


def _digest(rows: DataFrame) -> tuple:
    """The number of rows and two sums over their hashes, equal for equal rows in any order."""
    values = [F.xxhash64(F.lit(seed), *map(F.col, rows.columns)).cast("decimal(38,0)") for seed in (1, 2)]
    return tuple(rows.agg(F.count(F.lit(1)), *map(F.sum, values)).first())

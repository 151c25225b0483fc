"""Count tokens per document in flat token files, which hold no index.

A token file is one long run of token ids in which an end-of-document id closes
each document. The file is read in blocks, cut wherever they fall. Every block
is searched for ends on its own; running sums and maxima over the blocks of a
file then stitch together the documents that lie across block boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Token ids take two bytes each, lowest byte first.
TOKEN = np.dtype("<u2")

#: Tokens of a block.
BLOCK_TOKENS = 1 << 20

#: Blocks that a task reads at most, once there are enough for all cores.
TASK_BLOCKS = 64


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of the token files below a path: ``file``, ``block`` (from 0) and ``tokens``.

    Files of any size are read in byte ranges, each by a task of its own. That
    needs a store which Arrow can open, such as a shared folder or HDFS; from
    other stores Spark reads every file whole, up to 2 GB.
    """
    size = BLOCK_TOKENS * TOKEN.itemsize
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    last = F.floor((F.col("length") - 1) / size).cast("int")
    blocks = F.explode(F.sequence(F.lit(0), last)).alias("block")
    example = files.select("path").first()
    if example and not _opens(example["path"]):
        return (files.select(F.col("path").alias("file"), "content", blocks)
                     .select("file", "block", F.substring("content", F.col("block") * size + 1, F.lit(size)).alias("tokens")))
    listed = files.select(F.col("path").alias("file"), blocks)
    count = files.agg(F.coalesce(F.sum(last + 1), F.lit(0))).first()[0]
    tasks = max(1, min(count, max(spark.sparkContext.defaultParallelism, -(-count // TASK_BLOCKS))))
    return listed.repartition(tasks).mapInArrow(_read_blocks, "file string, block int, tokens binary")


def _store(file: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(file, safe=":/@"))


def _opens(file: str) -> bool:
    try:
        store, path = _store(file)
        return store.get_file_info(path).is_file
    except (OSError, pa.ArrowException):
        return False


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = BLOCK_TOKENS * TOKEN.itemsize
    for batch in batches:
        for i, (file, block) in enumerate(zip(*(x.to_pylist() for x in batch.columns))):
            store, path = _store(file)
            with store.open_input_file(path) as source:
                tokens = source.read_at(size, block * size)
            yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, pa.array([tokens])], ["file", "block", "tokens"])


def document_token_counts(blocks: DataFrame, end: int) -> DataFrame:
    """Number of tokens of each document, its end not counted.

    ``blocks`` needs ``file``, ``block`` (orders the blocks of a file) and
    ``tokens`` (binary). Returns ``file``, ``document`` (its place in the file,
    from 0), ``n_tokens`` and ``closed``, which is false for tokens after the
    last end of a file. Null and empty blocks hold no tokens, an odd last byte
    is ignored, and an empty file has no documents.
    """
    scanned = blocks.select("file", "block", "tokens").mapInArrow(
        lambda batches: _ends(batches, end),
        f"file {blocks.schema['file'].dataType.simpleString()}, block {blocks.schema['block'].dataType.simpleString()}, "
        "size long, ends long, first long, last long, between array<int>").checkpoint()
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0)
    # A few numbers per block pass through the windows; the counts between ends stay where they are.
    stitched = (scanned.drop("between")
                       .withColumn("offset", F.coalesce(F.sum("size").over(earlier), none))
                       .withColumn("number", F.coalesce(F.sum("ends").over(earlier), none))
                       .withColumn("closes", F.col("offset") + F.col("last"))
                       .withColumn("previous", F.coalesce(F.max("closes").over(earlier), F.lit(-1))).checkpoint())
    across = F.col("offset") + F.col("first") - F.col("previous") - 1
    closed = (stitched.filter("ends > 0").select("file", "block", "number", across.alias("across"))
                      .join(scanned.select("file", "block", "between"), ["file", "block"])
                      .select("file", "number", F.posexplode(F.concat(
                          F.array("across"), F.col("between").cast("array<bigint>"))).alias("place", "n_tokens"))
                      .select("file", (F.col("number") + F.col("place")).alias("document"), "n_tokens",
                              F.lit(True).alias("closed")))
    rest = F.max(F.col("offset") + F.col("size")) - F.coalesce(F.max("closes"), F.lit(-1)) - 1
    unfinished = (stitched.groupBy("file").agg(F.sum("ends").alias("document"), rest.alias("n_tokens"))
                          .filter("n_tokens > 0").withColumn("closed", F.lit(False)))
    return closed.union(unfinished)


def _ends(batches: Iterator[pa.RecordBatch], end: int) -> Iterator[pa.RecordBatch]:
    """Per block its size, number of ends, places of the first and last, and the tokens between neighbouring ends."""
    for batch in batches:
        for i in range(batch.num_rows):
            content = batch.column("tokens")[i].as_buffer() or pa.py_buffer(b"")
            tokens = np.frombuffer(content, TOKEN, content.size // TOKEN.itemsize)
            ends = np.flatnonzero(tokens == end)
            known = len(ends) > 0
            values = [len(tokens), len(ends), int(ends[0]) if known else None, int(ends[-1]) if known else None]
            yield pa.RecordBatch.from_arrays(
                [*batch.slice(i, 1).columns[:2], *(pa.array([x], pa.int64()) for x in values),
                 pa.array([np.diff(ends) - 1], pa.list_(pa.int32()))],
                ["file", "block", "size", "ends", "first", "last", "between"])

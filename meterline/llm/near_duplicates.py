"""Near-duplicate documents by SuperMinHash signatures, banding, verification and grouping.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold. Copies with equal sets become one class first.
One SuperMinHash signature per class is cut into bands; classes that share a
band form candidate groups, and within each group links are confirmed on the
full sets. Connected components over the links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.membership import MembershipFilter, split_by
from meterline.llm.words import Words, distinct, mix, ranges, text_blocks
from meterline.operators.graph import connected_components

#: Registers of a signature. A prime, so that ``offset + step * rank`` visits every register once.
REGISTERS = 127

#: Registers per band: 31 bands of 4 miss a pair of similarity 0.75 once in 130,000 times, more similar ones less often.
BAND_SIZE = 4

#: Shingles of a candidate group that one task compares; larger groups are cut into blocks.
BLOCK_SHINGLES = 2_000_000

_EMPTY = np.uint64(2**64 - 1)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (the smallest ``doc_id`` reachable through links)
    and ``kept`` (whether it is that document).

    A document of fewer words than a shingle has its whole sequence as its
    only shingle. Null, empty and blank texts have none and link with nothing,
    so each stays. A row with a null ``doc_id`` links with nothing either; its
    ``component_id`` is null and it is kept. Where a ``doc_id`` is repeated
    with different texts, each text is grouped on its own, so such an id may
    have rows in several groups.
    """
    return _grouped_rows(docs, shingle_words, percent).drop("row_id")


def _grouped_rows(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """The rows of :func:`near_duplicates`, with a ``row_id`` that tells the texts of one ``doc_id`` apart.

    A text's node in the graph of links is its ``doc_id``, or the ``row_id`` where that id is repeated.
    """
    texts = docs.select(F.col("doc_id").cast("long"), _row_id("doc_id", "text").alias("row_id"), "text")
    repeated = MembershipFilter.of(_repeated_ids(docs))
    sketches = texts.mapInArrow(
        lambda batches: _sketch(batches, shingle_words, repeated),
        "doc_id long, row_id long, node long, n_shingles long, set_a long, set_b long, bands array<long>").checkpoint()
    classes = (sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
                       .agg(F.min("node").alias("node"), F.min("doc_id").alias("first_id"),
                            F.first("bands").alias("bands")))
    groups = connected_components(_shared_bands(classes)).checkpoint()
    sets = _candidate_sets(texts, groups, shingle_words, repeated)
    links = (_blocks(sets).groupBy("component", "left", "right")
                          .applyInArrow(lambda table: _confirmed_links(table, percent), "src long, dst long"))
    names = classes.select("set_a", "set_b", "node", "first_id").checkpoint()
    found = connected_components(links.checkpoint()).join(names, "node").checkpoint()
    smallest = found.groupBy("component").agg(F.min("first_id").alias("smallest"))
    linked = found.join(smallest, "component").select("node", "smallest")
    labelled = names.join(linked, "node", "left").select(
        "set_a", "set_b", F.coalesce("smallest", "first_id").alias("component"))
    joined = sketches.drop("bands").join(labelled, ["set_a", "set_b"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"), "row_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, all its columns: that of the smallest ``doc_id``.

    Of rows equal in ``doc_id`` and text one stays; different texts under one
    ``doc_id`` are judged each on its own. Rows with a null ``doc_id`` stay.
    """
    dropped = _grouped_rows(docs).filter("not kept").select(
        F.col("doc_id").alias("key"), "row_id").distinct().checkpoint()
    touched = dropped.select("key").union(_repeated_ids(docs)).checkpoint()
    surely_kept, others = split_by(docs, F.col("doc_id"), touched)
    one_each = Window.partitionBy("key", "row_id").orderBy(F.to_json("row"))
    rest = (others.withColumn("row_id", _row_id("key", "row.text"))
                  .join(dropped, ["key", "row_id"], "left_anti")
                  .withColumn("place", F.row_number().over(one_each)).filter("place = 1"))
    return surely_kept.union(rest.select("row.*"))


def _row_id(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id).cast("long"), F.col(text))


def _repeated_ids(docs: DataFrame) -> DataFrame:
    """Each ``doc_id`` of more than one row."""
    return (docs.select(F.col("doc_id").cast("long").alias("key")).dropna()
                .groupBy("key").count().filter("count > 1").select("key"))


def _nodes(batch: pa.RecordBatch, repeated: MembershipFilter) -> pa.Array:
    """Each row's node; an id that only seems repeated gets its ``row_id`` too, which serves as well."""
    ids = pc.fill_null(batch.column("doc_id"), 0)
    return pc.if_else(pa.array(repeated.may_hold(ids.to_numpy())), batch.column("row_id"), ids)


def _shared_bands(classes: DataFrame) -> DataFrame:
    """Link every class to the first class of each band it shares."""
    bands = classes.select("node", F.explode("bands").alias("band"))
    heads = (bands.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("last"))
                  .filter("head < last").select("band", "head"))
    return (bands.join(heads, "band").filter("node <> head")
                 .select(F.col("node").alias("src"), F.col("head").alias("dst")).distinct())


def _candidate_sets(texts: DataFrame, groups: DataFrame, shingle_words: int,
                    repeated: MembershipFilter) -> DataFrame:
    """The full shingle set of each class in a candidate group."""
    wanted = MembershipFilter.of(groups.select("node"))
    sets = texts.filter("doc_id is not null").mapInArrow(
        lambda batches: _shingle_sets(batches, shingle_words, wanted, repeated), "node long, shingles array<long>")
    return sets.join(groups, "node")


def _blocks(sets: DataFrame) -> DataFrame:
    """Deal each candidate group out as pairs of blocks, so that any two of its sets meet in one task."""
    sets = sets.checkpoint()
    blocks = sets.groupBy("component").agg(
        F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = (sets.join(blocks, "component")
                  .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return placed.select("component", F.least("block", "other").alias("left"),
                         F.greatest("block", "other").alias("right"), "block", "node", "shingles")


def _distinct_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, joined, and their numbers."""
    shingles, counts = words.shingles(size)
    ends = np.cumsum(counts)
    sets = [distinct(shingles[a:b]) for a, b in zip(ends - counts, ends)]
    return np.concatenate([*sets, shingles[:0]]), np.array([len(x) for x in sets], np.int64)


def signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures of several sets, one row of ``REGISTERS`` values each.

    Every element ranks the registers in an order of its own and offers them
    random values rank by rank. A register keeps the smallest value of the
    earliest rank that reaches it, so a set is finished, and its elements stop,
    once all its registers are filled.
    """
    filled = np.full(len(counts) * REGISTERS, _EMPTY)
    owner = np.repeat(np.arange(len(counts)), counts)
    order = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    slot = (order % np.uint64(REGISTERS)).astype(np.int64)
    step = ((order >> np.uint64(32)) % np.uint64(REGISTERS - 1)).astype(np.int64) + 1
    for rank in range(REGISTERS):
        place = owner * REGISTERS + slot
        free = filled[place] == _EMPTY
        offered = mix(shingles[free] + np.uint64(rank * 0x9E3779B97F4A7C15 % 2**64))
        np.minimum.at(filled, place[free], offered)
        unfinished = (filled.reshape(-1, REGISTERS) == _EMPTY).any(axis=1)
        going = unfinished[owner]
        if not going.any():
            break
        owner, shingles, step = owner[going], shingles[going], step[going]
        slot = (slot[going] + step) % REGISTERS
    return filled.reshape(-1, REGISTERS)


def _sketch(batches: Iterator[pa.RecordBatch], size: int,
            repeated: MembershipFilter) -> Iterator[pa.RecordBatch]:
    n_bands = REGISTERS // BAND_SIZE
    for batch in text_blocks(batches):
        shingles, counts = _distinct_shingles(Words(batch.column("text")), size)
        starts = np.cumsum(counts) - counts
        some = counts > 0
        sums = np.zeros((2, len(counts)), np.uint64)
        if some.any():
            for row, salt in zip(sums, (1, 2)):
                row[some] = np.add.reduceat(mix(shingles + np.uint64(salt)), starts[some])
        bands = np.zeros((len(counts), n_bands), np.uint64)
        registers = signatures(shingles, counts)[:, : n_bands * BAND_SIZE].reshape(-1, n_bands, BAND_SIZE)
        for i in range(BAND_SIZE):
            bands = mix(bands + registers[:, :, i])
        bands = mix(bands + np.arange(n_bands, dtype=np.uint64))
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(some * n_bands)]).astype(np.int32),
                                         pa.array(bands[some].ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row_id"), _nodes(batch, repeated), pa.array(counts),
             *(pa.array(x.view(np.int64)) for x in sums), lists],
            ["doc_id", "row_id", "node", "n_shingles", "set_a", "set_b", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int, wanted: MembershipFilter,
                  repeated: MembershipFilter) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = pa.RecordBatch.from_arrays([_nodes(batch, repeated), batch.column("text")], ["node", "text"])
        batch = batch.filter(pa.array(wanted.may_hold(batch.column("node").to_numpy())))
        for part in text_blocks(iter([batch])):
            shingles, counts = _distinct_shingles(Words(part.column("text")), size)
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32),
                                             pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("node"), lists], ["node", "shingles"])


def _confirmed_links(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect whatever sets of a pair of blocks are similar enough, directly or by steps.

    Each set is compared with those later in line that no link connects with
    it yet, so a group of many copies takes few comparisons, and no connection
    between different sets is lost.
    """
    table = table.combine_chunks()
    lists = table["shingles"].combine_chunks()
    ids, block = table["node"].to_numpy(), table["block"].to_numpy()
    within = table["left"][0].as_py() == table["right"][0].as_py()
    _, value, often = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    sizes_or_one = np.maximum(sizes, 1)
    starts = np.cumsum(sizes) - sizes
    shared = np.add.reduceat(np.append(often[value], 0), starts) / sizes_or_one
    group, waiting = np.arange(len(ids)), sizes > 0
    member, src, dst = np.zeros(len(often), bool), [], []
    for i in np.argsort(-shared, kind="stable"):  # first those that have most in common with the others
        waiting[i] = False
        others = np.flatnonzero(waiting & (group != group[i]) & (within | (block != block[i]))
                                & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
        if not len(others):
            continue
        mine = value[starts[i] : starts[i] + sizes[i]]
        member[mine] = True
        counts = sizes[others]
        common = np.add.reduceat(member[value[ranges(starts[others], counts)]], np.cumsum(counts) - counts,
                                 dtype=np.int64)
        member[mine] = False
        near = others[100 * common >= percent * (counts + sizes[i] - common)]
        if len(near):
            src += [ids[i]] * len(near)
            dst += ids[near].tolist()
            group[np.isin(group, group[near])] = group[i]
    return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

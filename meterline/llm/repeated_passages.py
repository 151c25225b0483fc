"""Passages that documents share, word for word or with edits, by collinear chaining.

Short word runs are picked as seeds. Each document's seeds, and its pairs of
neighbouring seeds, are matched with the first and the last document that have
them, so a passage of many copies gives two matches per copy, not one per pair.
Matches of a pair of documents that run in the same order are chained, gaps
costing by their length, and the words under each chain are aligned.

A seed's first and last document may hold it in a short phrase only. Runs of
full length that may be shared, yet lie in no passage found so, are therefore
matched as a whole with the first document that has them. Seeds that still lie
in no passage are then matched with every document that has them, unless too few
shared seeds lie around them for a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.membership import MembershipFilter
from meterline.llm.words import RunHash, Words, mix, ranges, text_blocks

#: Words of a seed, and neighbouring runs of which the one of smallest hash is a seed.
SEED_WORDS, SEED_WINDOW = 8, 12

#: Cost of a skipped word in either document, where a seed counts 1, and the longest gap within a passage.
GAP_COST, LONGEST_GAP = 0.01, 40

#: Words around a chain into which a passage may extend.
MARGIN = 64

_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)


def repeated_passages(docs: DataFrame, least_words: int = 50, percent: int = 75) -> DataFrame:
    """Passages of ``least_words`` or more that a document shares with another one.

    ``docs`` needs ``doc_id`` (long) and ``text``; words are runs between white
    space, compared without case of A-Z. Returns ``doc_id``, ``start`` and
    ``end`` (in words, the end exclusive), ``source_id`` (the other document),
    ``source_start``, ``source_end`` and ``same_words``: at least ``percent`` %
    of the longer side are the same words in the same order. All documents of
    a passage are linked with the first or last that has it, and so with each
    other; the first appears as ``source_id`` alone. Passages that occur in the
    first and last documents only as shorter phrases are linked pair by pair.

    Null ids and texts take no part. Rows that repeat an id count as one
    document, with one of their texts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    place = F.struct("doc_id", "at")
    heads = (docs.mapInArrow(_seeds, "seed long, doc_id long, at int").groupBy("seed")
                 .agg(F.min(place).alias("first"), F.max(place).alias("last"))
                 .filter("first.doc_id < last.doc_id").checkpoint())
    repeated = MembershipFilter.of(heads.select("seed"), heads.count())
    matches = (docs.mapInArrow(lambda batches: _seeds(batches, repeated), "seed long, doc_id long, at int")
                   .join(heads, "seed").filter("doc_id <> first.doc_id")
                   .withColumn("source", F.explode(F.array("first", "last"))).filter("doc_id <> source.doc_id"))
    chains = (matches.groupBy("doc_id", F.col("source.doc_id").alias("source_id"))
                     .agg(F.collect_set(F.struct("at", F.col("source.at").alias("source_at"))).alias("matches"))
                     .mapInArrow(_chains, "doc_id long, source_id long, start int, end int, "
                                          "source_start int, source_end int").checkpoint())
    found = _passages(docs, chains, least_words, percent).checkpoint()
    runs = _unmatched_runs(docs, found, repeated, least_words)
    if runs:
        found = found.union(_passages(docs, runs, least_words, percent)).distinct().checkpoint()
    rest = _unmatched_seeds(docs, found, repeated, least_words, percent)
    return found.union(_passages(docs, rest, least_words, percent)).distinct() if rest else found


def _passages(docs: DataFrame, chains: DataFrame, least_words: int, percent: int) -> DataFrame:
    """Align the words under each chain, and keep the passages that are long and alike enough."""
    known = MembershipFilter.of(chains.select("doc_id").union(chains.select("source_id")))
    words = (docs.mapInArrow(lambda batches: _word_codes(batches, known), "doc_id long, words binary")
                 .groupBy("doc_id").agg(F.min("words").alias("words")))
    return (_with_words(_with_words(chains, words, "doc_id", ""), words, "source_id", "source_")
            .mapInArrow(lambda batches: _aligned(batches, least_words, percent),
                        "doc_id long, start int, end int, source_id long, source_start int, source_end int, "
                        "same_words int").distinct())


def _unmatched_runs(docs: DataFrame, found: DataFrame, repeated: MembershipFilter, size: int) -> DataFrame | None:
    """Chains of runs of ``size`` words that documents share outside the passages found, if there may be any."""
    covered = (found.select("doc_id", "start", "end")
                    .union(found.select("source_id", "source_start", "source_end"))
                    .groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("covered")))
    left = (docs.mapInArrow(lambda batches: _stretches(batches, size, repeated), "doc_id long, start int, end int")
                .groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("stretches"))
                .join(covered, "doc_id", "left")
                .mapInArrow(lambda batches: _uncovered(batches, size), "doc_id long, first int, last int").checkpoint())
    if left.isEmpty():
        return None
    schema = "run long, doc_id long, at int"
    owners = MembershipFilter.of(left.select("doc_id"))
    # Runs inside passages are left out: matched again, they would only give parts of what is found.
    runs = (docs.mapInArrow(lambda batches: _full_runs(batches, size, repeated, owners=owners), schema)
                .join(left, "doc_id").filter("at between first and last").select("run").distinct().checkpoint())
    wanted = MembershipFilter.of(runs, runs.count())
    places = (docs.mapInArrow(lambda batches: _full_runs(batches, size, repeated, wanted=wanted), schema)
                  .join(runs, "run", "left_semi").groupBy("run", "doc_id").agg(F.min("at").alias("at")).checkpoint())
    first = places.groupBy("run").agg(F.min(F.struct("doc_id", "at")).alias("first"))
    # Neighbouring runs that two documents share form one chain.
    pair = ["doc_id", "source_id", "shift"]
    return (places.join(first, "run").filter("doc_id <> first.doc_id")
                  .select("doc_id", F.col("first.doc_id").alias("source_id"), "at", (F.col("first.at") - F.col("at")).alias("shift"))
                  .withColumn("island", F.col("at") - F.row_number().over(Window.partitionBy(*pair).orderBy("at")))
                  .groupBy(*pair, "island").agg(F.min("at").alias("start"), (F.max("at") + size).alias("end"))
                  .select("doc_id", "source_id", "start", "end", (F.col("start") + F.col("shift")).alias("source_start"),
                          (F.col("end") + F.col("shift")).alias("source_end")).checkpoint())


def _unmatched_seeds(docs: DataFrame, found: DataFrame, repeated: MembershipFilter, least_words: int,
                     percent: int) -> DataFrame | None:
    """Chains of seeds outside the passages found, over all pairs of documents that share them, if there may be any.

    Seeds inside a copy made word for word are left to its source. A passage reaches less than a window beyond its
    outermost seeds, so seeds are left out where those around them that others share span too few words for one.
    """
    longer = least_words - 2 * (SEED_WINDOW - 1)
    shorter = -(-least_words * percent // 100) - 2 * (SEED_WINDOW - 1)
    length = F.col("end") - F.col("start")
    copied = (F.col("same_words") == length) & (length == F.col("source_end") - F.col("source_start"))
    passages = (found.select("doc_id", "start", "end", F.when(copied, "copy").otherwise("edited").alias("kind"))
                     .union(found.select("source_id", "source_start", "source_end", F.lit("source")))
                     .groupBy("doc_id").agg(F.collect_set(F.struct("start", "end", "kind")).alias("passages")))
    around = F.filter("passages", lambda x: (x["start"] <= F.col("at")) & (x["end"] >= F.col("at") + SEED_WORDS))["kind"]
    places = (docs.mapInArrow(lambda batches: _seeds(batches, repeated), "seed long, doc_id long, at int").distinct()
                  .join(passages, "doc_id", "left").withColumn("around", F.coalesce(around, F.array().cast("array<string>")))
                  .filter(~F.array_contains("around", "copy") | F.array_contains("around", "source"))
                  .select("seed", "doc_id", "at", (F.size("around") == 0).alias("free"), F.lit(longer).alias("span")))
    for _ in range(3):  # each time fewer seeds are shared, and stretches of them get shorter
        shared = (places.groupBy("seed").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                             F.max("free").alias("free"), F.max("span").alias("span"))
                        .filter((F.col("first") < F.col("last")) & F.col("free") & (F.col("span") >= longer)))
        in_order = Window.partitionBy("doc_id").orderBy("at")
        stretch = Window.partitionBy("doc_id", "stretch")
        apart = F.col("at") - F.lag("at", 1, 0).over(in_order) > LONGEST_GAP + SEED_WORDS
        places = (places.join(shared.select("seed"), "seed", "left_semi").withColumn("apart", apart.cast("int"))
                        .withColumn("stretch", F.sum("apart").over(in_order))
                        .withColumn("span", F.max("at").over(stretch) - F.min("at").over(stretch) + SEED_WORDS)
                        .filter(F.col("span") >= shorter).select("seed", "doc_id", "at", "free", "span").checkpoint())
    if places.isEmpty():
        return None
    sources = places.select("seed", *(F.col(x).alias(f"source_{x}") for x in ("free", "span", "at")), F.col("doc_id").alias("source_id"))
    return (places.join(sources, "seed")
                  .filter((F.col("doc_id") > F.col("source_id")) & (F.col("free") | F.col("source_free"))
                          & (F.greatest("span", "source_span") >= longer))
                  .groupBy("doc_id", "source_id").agg(F.collect_set(F.struct("at", "source_at")).alias("matches"))
                  .mapInArrow(_chains, "doc_id long, source_id long, start int, end int, source_start int, source_end int")
                  .filter((F.greatest(length, F.col("source_end") - F.col("source_start")) >= longer)
                          & (F.least(length, F.col("source_end") - F.col("source_start")) >= shorter)).checkpoint())


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of seed length its text and first word, and of the window it begins the smallest hash and its place."""
    counts = np.maximum(words.counts - SEED_WORDS + 1, 0)
    start = ranges(words.bounds[:-1], counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    runs = RunHash(words.hashes).of(start, start + SEED_WORDS)
    # Windows reach over the end of a text only to repeat its last run.
    last = np.repeat(np.cumsum(counts), counts) - 1
    here = np.arange(len(runs))
    lowest, at = runs.copy(), here.copy()
    for i in range(1, SEED_WINDOW):
        other = np.minimum(here + i, last)
        lower = runs[other] < lowest
        lowest[lower], at[lower] = runs[other[lower]], other[lower]
    return owner, start, lowest, at


def _seeds(batches: Iterator[pa.RecordBatch], repeated: MembershipFilter | None = None) -> Iterator[pa.RecordBatch]:
    """Runs with the smallest hash of a window of runs, pairs of such neighbours, and where they start."""
    for batch in text_blocks(batches):
        words = Words(batch.column("text"))
        owner, start, lowest, at = _windows(words)
        fresh = np.append(True, (lowest[1:] != lowest[:-1]) | (owner[1:] != owner[:-1]))[: len(at)]
        seeds, at = lowest[fresh], at[fresh]
        paired = np.flatnonzero(owner[at[1:]] == owner[at[:-1]])
        seeds = np.append(seeds, mix(seeds[paired] * _PAIR + seeds[paired + 1]))
        at = np.append(at, at[paired])
        if repeated:
            known = repeated.may_hold(seeds)
            seeds, at = seeds[known], at[known]
        yield pa.RecordBatch.from_arrays(
            [pa.array(seeds.view(np.int64)), batch.column("doc_id").take(pa.array(owner[at])),
             pa.array((start[at] - words.bounds[owner[at]]).astype(np.int32))], ["seed", "doc_id", "at"])


def _shareable(words: Words, size: int, repeated: MembershipFilter) -> tuple[np.ndarray, np.ndarray]:
    """Text and first word of each run of ``size`` words whose seeds all occur in several documents.

    Seeds of windows inside a run depend on its words alone, so no shared run is left out.
    """
    _, _, lowest, _ = _windows(words)
    unknown = np.append(0, np.cumsum(~repeated.may_hold(lowest)))
    inside = max(size - SEED_WORDS - SEED_WINDOW + 2, 0)
    seeds = np.maximum(words.counts - SEED_WORDS + 1, 0)
    counts = np.maximum(words.counts - size + 1, 0)
    window = ranges(np.cumsum(seeds) - seeds, counts)
    shared = unknown[np.minimum(window + inside, len(lowest))] == unknown[np.minimum(window, len(lowest))]
    return np.repeat(np.arange(len(counts)), counts)[shared], ranges(words.bounds[:-1], counts)[shared]


def _stretches(batches: Iterator[pa.RecordBatch], size: int, repeated: MembershipFilter) -> Iterator[pa.RecordBatch]:
    """Stretches of each text in which every run of ``size`` words may be shared."""
    for batch in text_blocks(batches):
        words = Words(batch.column("text"))
        owner, start = _shareable(words, size, repeated)
        edge = np.flatnonzero((np.diff(start) != 1) | (np.diff(owner) != 0)) + 1
        head, tail = (np.append(0, edge), np.append(edge, len(start)) - 1) if len(start) else (edge, edge)
        before = words.bounds[owner[head]]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(owner[head])), pa.array((start[head] - before).astype(np.int32)),
             pa.array((start[tail] + size - before).astype(np.int32))], ["doc_id", "start", "end"])


def _uncovered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Where runs of ``size`` words begin that lie in a document's stretches but in no passage: first and last places."""
    for batch in batches:
        left = []
        for row in batch.to_pylist():
            passages = sorted((x["start"], x["end"]) for x in row["covered"] or [])
            for stretch in row["stretches"]:
                at, last = stretch["start"], stretch["end"] - size  # at: the first run not known to lie in a passage
                for start, end in passages:
                    if start > last:
                        break
                    if end - size >= at:
                        if start > at:
                            left.append((row["doc_id"], at, start - 1))
                        at = end - size + 1
                if at <= last:
                    left.append((row["doc_id"], at, last))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in left], pa.int32() if i else pa.int64()) for i in range(3)],
                                         ["doc_id", "first", "last"])


def _full_runs(batches: Iterator[pa.RecordBatch], size: int, repeated: MembershipFilter,
               owners: MembershipFilter | None = None, wanted: MembershipFilter | None = None) -> Iterator[pa.RecordBatch]:
    """Runs of ``size`` words that may be shared: those of certain documents, or certain runs of all documents."""
    for whole in batches:
        if owners:
            whole = whole.filter(pa.array(owners.may_hold(whole.column("doc_id").to_numpy())))
        for batch in text_blocks(iter([whole])):
            words = Words(batch.column("text"))
            owner, start = _shareable(words, size, repeated)
            runs = RunHash(words.hashes).of(start, start + size)
            if wanted:
                known = wanted.may_hold(runs)
                owner, start, runs = owner[known], start[known], runs[known]
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs.view(np.int64)), batch.column("doc_id").take(pa.array(owner)),
                 pa.array((start - words.bounds[owner]).astype(np.int32))], ["run", "doc_id", "at"])


def best_chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Split matched places of two documents into chains that rise in both, best first.

    A chain's value is its number of matches less the cost of its gaps. A
    Fenwick tree over places of the second document gives each match the best
    chain that ends before it in both.
    """
    matches = sorted(matches, key=lambda m: (m[0], -m[1]))
    rank = {y: i + 1 for i, y in enumerate(sorted({y for _, y in matches}))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(rank) + 1)
    value, before = [], []
    for i, (x, y) in enumerate(matches):
        best, at = (0.0, -1), rank[y] - 1
        while at:
            best = max(best, tree[at])
            at &= at - 1
        gain = best[0] - GAP_COST * (x + y) if best[1] >= 0 else 0.0
        value.append(1 + max(gain, 0.0))
        before.append(best[1] if gain > 0 else -1)
        entry, at = (value[i] + GAP_COST * (x + y), i), rank[y]
        while at < len(tree):
            tree[at] = max(tree[at], entry)
            at += at & -at
    chains, used = [], [False] * len(matches)
    for i in sorted(range(len(matches)), key=lambda i: -value[i]):
        chain: list[tuple[int, int]] = []
        while i >= 0 and not used[i]:
            used[i] = True
            if chain and max(chain[-1][0] - matches[i][0], chain[-1][1] - matches[i][1]) > LONGEST_GAP + SEED_WORDS:
                chains.append(chain[::-1])
                chain = []
            chain.append(matches[i])
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, source_id, matches in zip(*(batch.column(i).to_pylist() for i in range(3))):
            for chain in best_chains([(m["at"], m["source_at"]) for m in matches]):
                (x, y), (last_x, last_y) = chain[0], chain[-1]
                rows.append((doc_id, source_id, x, last_x + SEED_WORDS, y, last_y + SEED_WORDS))
        names = ["doc_id", "source_id", "start", "end", "source_start", "source_end"]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64() if i < 2 else pa.int32())
                                          for i in range(6)], names)


def _word_codes(batches: Iterator[pa.RecordBatch], known: MembershipFilter) -> Iterator[pa.RecordBatch]:
    """Four bytes per word for each document in question."""
    for whole in batches:
        chosen = whole.filter(pa.array(known.may_hold(whole.column("doc_id").to_numpy())))
        for batch in text_blocks(iter([chosen])):
            words = Words(batch.column("text"))
            codes = (words.hashes >> np.uint64(32)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([codes[a:b].tobytes() for a, b in zip(words.bounds, words.bounds[1:])],
                                                  pa.binary())], ["doc_id", "words"])


def _with_words(chains: DataFrame, words: DataFrame, side_id: str, side: str) -> DataFrame:
    """Add the words under one side of each chain, with its margins, and the place of their first."""
    first = F.greatest(F.col(f"{side}start") - MARGIN, F.lit(0))
    length = F.col(f"{side}end") + MARGIN - first
    return (chains.join(words.toDF(side_id, "all_words"), side_id)
                  .withColumn(f"{side}words", F.substring("all_words", 4 * first + 1, 4 * length))
                  .withColumn(f"{side}first", first).drop("all_words"))


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    everything = (1 << len(a)) - 1
    open_ = everything
    for word in b:
        hit = open_ & places.get(word, 0)
        open_ = ((open_ + hit) | (open_ - hit)) & everything
    return len(a) - open_.bit_count()


def _aligned(batches: Iterator[pa.RecordBatch], least_words: int, percent: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "end", "source_id", "source_start", "source_end", "same_words"]
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            a, b = np.frombuffer(row["words"], np.uint32), np.frombuffer(row["source_words"], np.uint32)
            x, y = row["start"] - row["first"], row["source_start"] - row["source_first"]
            end_x, end_y = row["end"] - row["first"], row["source_end"] - row["source_first"]
            left = _equal_run(a[:x][::-1], b[:y][::-1])
            right = _equal_run(a[end_x:], b[end_y:])
            longer = max(end_x - x, end_y - y) + left + right
            if longer < least_words:
                continue
            same = left + right + common_words(a[x:end_x].tolist(), b[y:end_y].tolist())
            if 100 * same >= percent * longer:
                rows.append((row["doc_id"], row["start"] - left, row["end"] + right, row["source_id"],
                             row["source_start"] - left, row["source_end"] + right, same))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64() if i in (0, 3) else pa.int32())
                                          for i in range(7)], names)


def _equal_run(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values are equal."""
    size = min(len(a), len(b))
    different = np.flatnonzero(a[:size] != b[:size])
    return int(different[0]) if len(different) else size

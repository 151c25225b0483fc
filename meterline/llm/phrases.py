"""Mine phrases: runs of words that occur together far more often than apart.

A phrase can only be frequent if the shorter ones in it are. So hashes of
words, then of pairs, then of longer runs are counted in turn, each only where
the shorter ones proved frequent. By these counts the first phrases of each
language are chosen. They and their parts go to every task as double-array
tries, in which numpy moves all words of a block of texts ahead at once; the
tasks' counts are added up. So the tries stay small however many phrases are
frequent, and counts of the phrases themselves, not of hashes, are returned.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.membership import MembershipFilter
from meterline.llm.trie import DoubleArrayTrie
from meterline.llm.words import LOWER, RunHash, Words, mix, ranges, text_blocks

#: Words of the longest phrases.
LONGEST = 4

#: Bytes of phrases in one trie. More phrases make more tries, each with a pass of its own over the texts.
TRIE_BYTES = 1 << 23

#: Hashes that a task collects before it passes their counts on.
HASHES_AT_ONCE = 1 << 20

#: Occurrences of a phrase in which it is spelt out, at least and on average; what is missed by chance is made good.
OCCURRENCES_SPELT = 4

#: Tells hashes of phrases apart by how often their occurrences are halved.
_HALVING = 0x51ED27

#: Bytes that end a piece of text, which no phrase crosses, and bytes of words.
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORDS = ~_BREAKS
_WORDS[[0x20, 0x09]] = False

_BLANK, _STOP = 0x20, 0x0A
_ENDS_WORD = np.zeros(256, bool)
_ENDS_WORD[[_BLANK, _STOP]] = True


def phrases(docs: DataFrame, least: int = 30, most: int = 2000, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """The strongest phrases of two to ``LONGEST`` words in each language.

    ``docs`` needs ``text`` and ``lang``; a null text is empty, a null language
    is ``und``. A-Z are compared in lower case. Punctuation and line ends part
    a text into pieces, blanks and tabs part these into words, and a phrase lies
    within a piece. Phrases that occur at least ``least`` times are scored: cut in
    two where it is weakest, a phrase scores 2,000,000 times its count ``a`` over the sum
    of its parts' counts ``l`` and ``r``. Of a phrase that mostly (four times in
    five) stands in a longer one, only the longer one stays.

    Returns the first ``most`` phrases of each language by score, count and byte order:
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    chosen = _first(_without_parts(_scored(_candidates(docs, least))), most).select("lang", "phrase").checkpoint()
    counts = count_phrases(docs, _with_parts(chosen), trie_bytes).checkpoint()
    totals = counts.filter("phrase = ''").select("lang", "n")
    scored = _scored(counts.filter(f"phrase <> '' and n >= {least}").withColumnRenamed("n", "a"))
    return _first(scored.join(chosen, ["lang", "phrase"]), most).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _first(scored: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language with their ``rank``."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def _with_parts(phrases: DataFrame) -> DataFrame:
    """``lang`` and ``phrase`` of the phrases and of what cutting them in two leaves."""
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.size(words)))
    return (phrases.select("lang", words.alias("words"), cut.alias("k"))
                   .select("lang", F.explode(F.array(F.slice("words", 1, F.col("k")),
                                                     F.slice("words", F.col("k"), F.size("words")))).alias("part"))
                   .select("lang", F.array_join("part", " ").alias("phrase")).distinct())


class _Pieces(Words):
    """The words of a block of texts, with what follows each: another word of its piece, or none."""

    def __init__(self, batch: pa.RecordBatch):
        super().__init__(batch.column("text"), _WORDS)
        self.text_of = np.repeat(np.arange(batch.num_rows), self.counts)
        piece = np.append(0, np.cumsum(_BREAKS[self.data]))[self.start]
        joined = (piece[1:] == piece[:-1]) & (self.text_of[1:] == self.text_of[:-1])
        self.joined = np.append(joined, False)[: len(piece)]
        self.languages = batch.column("lang").dictionary_encode()
        self.language = self.languages.indices.to_numpy()
        seeds = np.array([zlib.crc32(x.encode()) for x in self.languages.dictionary.to_pylist()], np.uint64)
        self.runs = RunHash(mix(self.hashes + seeds[self.language][self.text_of]))

    def places(self, fits: np.ndarray, size: int) -> np.ndarray:
        """Words from which ``size - 1`` neighbours in a row are joined and marked in ``fits``."""
        fits = np.append(fits & self.joined, np.zeros(size, bool))
        return np.flatnonzero(np.logical_and.reduce([fits[i : i + len(self.start)] for i in range(size - 1)]))

    def hashed(self, places: np.ndarray, size: int) -> np.ndarray:
        return self.runs.of(places, places + size)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """All words in lower case, each with one byte behind it that tells whether its piece goes on; and their starts."""
        lengths = self.end - self.start + 1
        data = LOWER[self.data[ranges(self.start, lengths)]]
        ends = np.cumsum(lengths)
        data[ends - 1] = np.where(self.joined, _BLANK, _STOP)
        return data, ends - lengths


def _counted(docs: DataFrame, found: Callable[[_Pieces], list[np.ndarray]], least: int) -> DataFrame:
    """Hashes that ``found`` returns for the texts at least ``least`` times in all, with their number ``n``."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in text_blocks(batches):
            waiting += found(_Pieces(batch))
            if sum(map(len, waiting)) > HASHES_AT_ONCE:
                yield summed(waiting)
                waiting = []
        yield summed(waiting)

    def summed(waiting: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.sort(np.concatenate([*waiting, np.zeros(0, np.uint64)]))
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
        return pa.RecordBatch.from_arrays(
            [pa.array(hashes[first].view(np.int64)), pa.array(np.diff(np.append(first, len(hashes))))], ["hash", "n"])

    return (docs.mapInArrow(add_up, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
                .filter(F.col("n") >= least))


def _candidates(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and count ``a`` of every run of 2 to ``LONGEST`` words that occurs ``least`` times, and of its parts.

    Runs are counted by their hashes. Should two collide, both get the count of both.
    """
    word_hashes = _counted(docs, lambda x: [x.hashed(np.arange(len(x.start)), 1)], least).checkpoint()
    words = MembershipFilter.of(word_hashes.select("hash"))

    def frequent_words(x: _Pieces) -> np.ndarray:
        known = words.may_hold(x.hashed(np.arange(len(x.start)), 1))
        return known & np.append(known[1:], False)[: len(known)]

    pair_hashes = _counted(docs, lambda x: [x.hashed(x.places(frequent_words(x), 2), 2)], least).checkpoint()
    pairs = MembershipFilter.of(pair_hashes.select("hash"))

    def frequent_pairs(x: _Pieces) -> np.ndarray:
        fits = np.zeros(len(x.start), bool)
        places = x.places(frequent_words(x), 2)
        fits[places[pairs.may_hold(x.hashed(places, 2))]] = True
        return fits

    def longer(x: _Pieces) -> list[np.ndarray]:
        fits = frequent_pairs(x)
        return [x.hashed(x.places(fits, size), size) for size in range(3, LONGEST + 1)]

    hashes = pair_hashes.union(_counted(docs, longer, least)).checkpoint()
    # A frequent phrase is in nearly every task; that each should name it would take tasks times phrases
    # rows. So its occurrences are thinned out, the more the more there are, and the few left out get a second pass.
    thinned = F.greatest(F.floor(F.log2(F.col("n") / OCCURRENCES_SPELT)), F.lit(0)).cast("long")
    spelt = _spelt(docs, frequent_pairs, hashes.select("hash", thinned.alias("halvings"))).checkpoint()
    missed = hashes.select("hash", F.lit(0).cast("long").alias("halvings")).join(spelt, "hash", "left_anti").checkpoint()
    runs = spelt.union(_spelt(docs, frequent_pairs, missed)).select("lang", "phrase")
    parts = runs.select("lang", F.explode(F.split("phrase", " ")).alias("phrase"))
    return (runs.union(parts).distinct().mapInArrow(_hashed, "lang string, phrase string, hash long")
                .join(word_hashes.union(hashes).withColumnRenamed("n", "a"), "hash").select("lang", "phrase", "a").checkpoint())


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each phrase the hash that its occurrences in texts have."""
    for batch in batches:
        x = _Pieces(batch.rename_columns(["lang", "text"]))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(x.runs.of(x.bounds[:-1], x.bounds[1:]).view(np.int64))], ["lang", "phrase", "hash"])


def _spelt(docs: DataFrame, frequent_pairs: Callable[[_Pieces], np.ndarray], hashes: DataFrame) -> DataFrame:
    """``hash``, ``lang`` and ``phrase`` of those ``hashes`` found in every 2**``halvings``-th of their occurrences."""
    wanted = MembershipFilter.of(hashes.select(F.col("hash").bitwiseXOR(F.col("halvings") * _HALVING)))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            x = _Pieces(batch)
            fits = frequent_pairs(x)
            data, starts = x.spaced()
            chance = mix(x.hashes + np.arange(len(x.hashes), dtype=np.uint64))
            for size in range(2, LONGEST + 1):
                places, halvings, found = x.places(fits, size), 0, []
                while len(places):
                    found.append(places[wanted.may_hold(x.hashed(places, size) ^ np.uint64(halvings * _HALVING))])
                    places = places[chance[places] >> np.uint64(halvings) & np.uint64(1) == 0]
                    halvings += 1
                places = np.concatenate([*found, places])
                hashed, first = np.unique(x.hashed(places, size), return_index=True)
                places = places[first]
                last = places + size - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashed.view(np.int64)), x.languages.dictionary.take(pa.array(x.language[x.text_of[places]])),
                     _cut_out(data, starts[places], starts[last] + (x.end - x.start)[last])], ["hash", "lang", "phrase"])

    return docs.mapInArrow(named, "hash long, lang string, phrase string").distinct().join(hashes.select("hash"), "hash")


def _cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts between each start and end."""
    lengths = ends - starts
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(0, np.cumsum(lengths)).astype(np.int32)),
                                       pa.py_buffer(data[ranges(starts, lengths)]))


def count_phrases(docs: DataFrame, wanted: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Count the ``wanted`` phrases (``lang``, ``phrase``) in all texts.

    Returns ``lang``, ``phrase`` and ``n``; the empty phrase stands for all words of a language.
    """
    wanted = wanted.union(wanted.select("lang", F.lit("").alias("phrase")).distinct())
    keyed = wanted.select(F.concat("lang", F.lit("\n"), "phrase").alias("key")).checkpoint()
    size = keyed.agg(F.sum(F.octet_length("key"))).first()[0] or 0
    tries = int(size // trie_bytes) + 1
    counted = None
    for part in range(tries):
        keys = keyed.filter(F.pmod(F.xxhash64("key"), F.lit(tries)) == part).orderBy("key").toArrow()["key"].combine_chunks()
        numbered = docs.sparkSession.createDataFrame(pa.table({"key": keys, "number": pa.array(range(len(keys)), pa.int32())}))
        found = (docs.mapInArrow(_counter(keys), "number int, n long").groupBy("number").agg(F.sum("n").alias("n"))
                     .join(numbered, "number").select("key", "n"))
        found = found.checkpoint()  # so that one trie at a time is held in memory
        counted = found if counted is None else counted.union(found)
    return counted.select(F.expr("substring_index(key, '\\n', size(split(key, '\\n')) - 1)").alias("lang"),
                          F.substring_index("key", "\n", -1).alias("phrase"), "n")


def _counter(keys: pa.Array) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count keys (a language, a line end and a phrase) in batches of texts: each one's number and count, once a task."""
    keys = keys.cast(pa.large_string())
    offsets = np.frombuffer(keys.buffers()[1], np.int64)[keys.offset : keys.offset + len(keys) + 1]
    data = np.frombuffer(keys.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    trie = DoubleArrayTrie(data, offsets[1:] - offsets[0])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(trie.size + 1, np.int64)  # the last one is for languages that are no key here
        for batch in text_blocks(batches):
            x = _Pieces(batch)
            begin = np.array([trie.walk(f"{lang}\n".encode()) for lang in x.languages.dictionary.to_pylist()], np.int32)
            state = begin[x.language][x.text_of]
            spaced, starts = x.spaced()
            known = state >= 0
            counts[:-1] += trie.count(spaced, starts[known], state[known], _ENDS_WORD)
            np.add.at(counts, np.where(begin >= 0, trie.key[begin] - 1, -1)[x.language], x.counts)
        some = np.flatnonzero(counts[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some])], ["number", "n"])

    return count


def _scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words and more with the score and parts' counts of their weakest cut."""
    words = F.split("phrase", " ")
    part = counts.withColumnRenamed("phrase", "part")
    cuts = (counts.withColumn("words", words).filter(F.size("words") > 1)
                  .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
                  .withColumn("first", F.array_join(F.slice("words", 1, F.col("k")), " "))
                  .withColumn("rest", F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")))
    both = (cuts.join(part.select("lang", F.col("part").alias("first"), F.col("a").alias("l")), ["lang", "first"])
                .join(part.select("lang", F.col("part").alias("rest"), F.col("a").alias("r")), ["lang", "rest"]))
    # Decimals, as products may pass 64 bits.
    score = F.expr("(cast(a as decimal(20)) * 2000000) div (cast(l as decimal(20)) + r)")
    return (both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
                .select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r"))


def _without_parts(scored: DataFrame) -> DataFrame:
    """Leave out phrases of which one longer phrase holds four fifths."""
    words = F.split("phrase", " ")
    inside = (scored.select("lang", "a", words.alias("words")).filter(F.size("words") > 2)
                    .withColumn("size", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
                    .withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
                    .groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("phrase"))
                    .agg(F.max("a").alias("longer")))
    mostly_inside = F.expr("100 * cast(longer as decimal(20)) >= 80 * cast(a as decimal(20))")
    return scored.join(inside, ["lang", "phrase"], "left").filter(~F.coalesce(mostly_inside, F.lit(False))).drop("longer")

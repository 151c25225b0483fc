"""Group spelling variants: words that differ from a much more frequent word by one letter.

Two words one edit apart share one of two disjoint bigrams, and on one side of
it they are equal. So every word chooses two disjoint rare bigrams, its
pivots, and meets the words that have such a pivot among their own rarest
bigrams, at a position and length one edit can explain. An equality join on
pivot, length and the equal side finds these pairs; edit distance confirms them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import LOWER

_RUN = re.compile("[A-Za-zÀ-ÿ]+")

#: Different words counted in a task before their counts are passed on.
COUNTED_WORDS = 500_000

#: Doublings that follow any chain of forms: each step multiplies a 64-bit count by ``RATIO``, so 27 steps at most.
ROUNDS, RATIO = 5, 5


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Group the words of all texts with the frequent words that they may be misspellings of.

    ``docs`` needs ``text``; a null text has no words. A word is an unbroken
    run of the letters A-Z and U+00C0 to U+00FF, A-Z in lower case, of at least
    ``least_length`` letters that occurs ``least_count`` times or more. Two
    words are near if one letter inserted, deleted or replaced turns one into
    the other. Returns one row per word: ``word``, its occurrences ``n``,
    ``form`` (its most frequent near word, the first in order among equals, if
    that occurs ``RATIO`` times as often; else null) with its occurrences
    ``form_n``, ``root`` (the word reached by following forms to the last; the
    word itself if it has no form) and ``n_near`` (its number of near words).
    """
    words = count_words(docs, least_length, least_count).checkpoint()
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    is_form = -F.col("best.less") >= RATIO * F.col("n").cast("decimal(20,0)")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.other")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = _roots(found.filter("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def count_words(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """Words of enough letters and occurrences, with their number ``n``; tasks add up before the shuffle."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(_RUN.findall(text.encode().translate(LOWER.tobytes()).decode()))
            if len(found) > COUNTED_WORDS:
                yield _rows(found, least_length)
                found.clear()
        yield _rows(found, least_length)

    return (docs.select("text").dropna().mapInArrow(counted, "word string, n long")
                .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))


def _rows(found: Counter[str], least_length: int) -> pa.RecordBatch:
    kept = {word: n for word, n in found.items() if len(word) >= least_length}
    return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """Every ``word`` with each ``other`` word one edit away, both ways round, without repeats.

    ``words`` has one column of different words of four letters or more.
    """
    # How many words have each bigram: at most one row per pair of the 90 letters.
    rarity = {row.gram: row.n for row in words.select(F.explode(F.array_distinct(F.expr(
        "transform(sequence(1, char_length(word) - 1), i -> substring(word, i, 2))"))).alias("gram"))
        .groupBy("gram").agg(F.count(F.lit(1)).alias("n")).collect()}

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(word, key, pivot) for word in batch.column(0).to_pylist() for key, pivot in index_keys(word, rarity)]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.string(), pa.bool_()))], ["word", "key", "pivot"])

    keys = words.mapInArrow(indexed, "word string, key string, pivot boolean").checkpoint()
    pairs = (keys.filter("pivot").select("key", "word").join(
        keys.filter("not pivot").select("key", F.col("word").alias("other")), "key")
        .filter(F.levenshtein("word", "other", 1) == 1)
        .select(F.least("word", "other").alias("word"), F.greatest("word", "other").alias("other")).distinct())
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other")))


def index_keys(word: str, rarity: dict[str, int]) -> list[tuple[str, bool]]:
    """Keys under which a word looks for others (``True``) and is found by them (``False``).

    A key holds a length, and the word up to the end of a bigram or from its start.
    """
    grams = rarest_bigrams(word, rarity)
    length = len(word)
    found = [(key, False) for at in grams for key in (f"{length}<{word[:at + 2]}", f"{length}>{word[at:]}")]
    return found + [(key, True) for at in pivots(word, grams, rarity) for other in (length - 1, length, length + 1)
                    for key in (f"{other}<{word[:at + 2]}", f"{other}>{word[at:]}")]


def rarest_bigrams(word: str, rarity: dict[str, int]) -> list[int]:
    """Positions of the word's three rarest bigrams, and of any that repeat the third.

    Of two near words, one's last such bigram is no rarer than the other's, so
    all pivots that survive the edit are among the bigrams found for it.
    """
    rank = [(rarity[word[i : i + 2]], word[i : i + 2]) for i in range(len(word) - 1)]
    last = sorted(rank)[2]
    return [i for i, x in enumerate(rank) if x <= last]


def pivots(word: str, grams: list[int], rarity: dict[str, int]) -> tuple[int, int]:
    """The two bigrams without a common letter that fewest words have, by dynamic programming from left to right."""
    cheapest: list[tuple[int, int]] = []  # by place in ``grams``, the cheapest single bigram so far
    best = None
    for place, at in enumerate(grams):
        cost = rarity[word[at : at + 2]]
        apart = sum(earlier <= at - 2 for earlier in grams[:place])
        if apart:
            before = cheapest[apart - 1]
            best = min(best or (before[0] + cost, before[1], at), (before[0] + cost, before[1], at))
        cheapest.append(min([(cost, at), *cheapest[-1:]]))
    return best[1:]


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last, doubling the distance in every round."""
    for _ in range(ROUNDS):
        forms = forms.checkpoint()
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms

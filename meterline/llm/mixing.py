"""Mix sources to target weights by Efraimidis-Spirakis sampling within token budgets.

Each source gets a budget of words. Complete passes over the source come
first; what is left of the budget goes to a weighted sample without
replacement: every document draws an exponential key, divided by its quality
weight, and documents are taken by rising key until the budget is spent. All
of it is built-in expressions.

No source is sorted as a whole, however large: keys fall into bins, sums per
bin show in which one the budget ends, and only that bin is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weights of the sources in order of their names, repeated as often as needed.
SOURCE_WEIGHTS = (3, 1, 2)

#: Words of the mix over words of all documents, and the most passes over one source.
MIX_SHARE, MOST_PASSES = 1.5, 2

#: Bins of keys in a source.
BINS = 4096

#: Sources whose cuts (a few numbers each) may be sent to every task; more are joined by shuffle.
BROADCAST_SOURCES = 100_000


def mix_sources(docs: DataFrame) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Returns one row per
    input row: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words
    wanted from the source) and ``taken`` (words taken, repeats counted). The
    last document of a source's sample is taken in part, so the taken words
    meet the target to the word. Null texts have no words, a null source is a
    source of its own, sorted last; equal rows at the end of the budget share
    it. The draw depends on ids and texts alone, so reruns agree.
    """
    sized = _drawn(docs.select(F.col("doc_id").cast("long"), "source", "text")).drop("text").checkpoint()
    return _taken(sized, _cuts(sized)).select(
        "doc_id", F.col("_size").alias("size"), F.coalesce("_source_size", F.lit(0)).alias("source_size"),
        F.col("_target").alias("target"), "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, all their columns, one row per pass over a document.

    ``taken`` has the words to take in that pass, from the start: all of them,
    but for one document of a source, in which its budget ends. A column
    ``taken`` of the input is replaced.
    """
    drawn = _drawn(docs)
    mixed = _taken(drawn, _cuts(drawn.select("source", "_size", "_key", "_bin").checkpoint())).filter("taken > 0")
    whole = F.floor(F.col("taken") / F.col("_size")).cast("int")
    passes = F.filter(F.concat(F.array_repeat("_size", whole), F.array(F.col("taken") % F.col("_size"))), lambda n: n > 0)
    return mixed.select(*(c for c in docs.columns if c.lower() != "taken"), F.explode(passes).alias("taken"))


def _drawn(docs: DataFrame) -> DataFrame:
    """Add each document's size, sampling key and the bin of its key."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return (docs.withColumn("_size", words)
                .withColumn("_key", -F.log(_uniform(F.col("doc_id"), F.col("text"))) / quality_weight("text", "_size"))
                .withColumn("_bin", F.floor((1 - F.exp(-F.col("_key"))) * BINS).cast("int")))


def _uniform(*columns: Column) -> Column:
    """A number above 0 and up to 1 that depends on the columns alone."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + 1) / F.lit(2.0**53)


def quality_weight(text: str, size: str) -> Column:
    """1 for plain prose, falling to 0.1 with the number of symbols per word."""
    symbols = F.regexp_count(text, F.lit(r"[!#$%&*<=>@|{}~^]"))
    return F.greatest(F.lit(0.1), 1 - F.coalesce(symbols / F.greatest(size, F.lit(1)), F.lit(0.0)))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Split the mix among sources by weight, with no source above ``MOST_PASSES`` times its size.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources
    are taken by rising ratio of limit to weight; as long as an even split of
    what is left exceeds the limit, the source stops there, and the rest is
    shared by weight. The windows run over one row per source.
    """
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*(F.lit(float(w)) for w in SOURCE_WEIGHTS))
    left = F.col("_total") - F.coalesce(
        F.sum("_limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("_full")
    level = ((F.col("_total") - F.sum(F.when(full, F.col("_limit")).otherwise(0.0)).over(everything))
             / F.sum(F.when(~full, F.col("_weight"))).over(everything))
    return (sizes.withColumn("_weight", F.get(weights, (position % len(SOURCE_WEIGHTS)).cast("int")))
                 .withColumn("_limit", F.col("source_size") * F.lit(float(MOST_PASSES)))
                 .withColumn("_total", F.sum("source_size").over(everything) * F.lit(MIX_SHARE))
                 .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
                 .withColumn("_full", left / weight_left >= F.col("_ratio"))
                 .withColumn("target", F.when(full, F.col("_limit")).otherwise(level * F.col("_weight")))
                 .select("source", "source_size", "target"))


def _cuts(sized: DataFrame) -> DataFrame:
    """Per source its target, its complete passes, and the key at which its sample ends."""
    bins = sized.groupBy("source", "_bin").agg(F.sum("_size").alias("_bin_size"))
    targets = source_targets(bins.groupBy("source").agg(F.sum("_bin_size").alias("source_size")))
    wanted = F.round("target").cast("long")  # rounded first, so that what remains is less than a pass
    passes = F.coalesce(F.floor(F.try_divide(wanted, F.col("source_size"))), F.lit(0))
    targets = targets.select(
        F.col("source").alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
        passes.alias("_passes"), (wanted - passes * F.col("source_size")).alias("_budget")
    ).checkpoint()

    def last_within(rows: DataFrame, order: str, size: str) -> DataFrame:
        """Of rows in order within their source, the one in which the budget ends; ``_before`` counts earlier words."""
        before = F.sum(size).over(Window.partitionBy("source").orderBy(order)) - F.col(size)
        return rows.withColumn("_before", before + F.col("_start")).filter(
            (F.col("_before") <= F.col("_budget")) & (F.col("_budget") < F.col("_before") + F.col(size)))

    ending = last_within(bins.join(targets, F.col("source").eqNullSafe(F.col("_source")))
                             .withColumn("_start", F.lit(0)), "_bin", "_bin_size")
    ending = ending.select(F.col("source").alias("_in"), F.col("_bin").alias("_last"), "_budget",
                           F.col("_before").alias("_start"))
    keys = (sized.join(ending, F.col("source").eqNullSafe(F.col("_in")) & (F.col("_bin") == F.col("_last")))
                 .groupBy("source", "_key", "_budget", "_start")
                 .agg(F.sum("_size").alias("_key_size"), F.count(F.lit(1)).alias("_rows")))
    last = last_within(keys, "_key", "_key_size").select(
        F.col("source").alias("_in"), F.col("_key").alias("_cut"),
        F.floor((F.col("_budget") - F.col("_before")) / F.col("_rows")).alias("_part"))
    return (targets.join(last, F.col("_source").eqNullSafe(F.col("_in")), "left")
                   .select("_source", "_source_size", "_target", "_passes", "_cut", "_part"))


def _taken(drawn: DataFrame, cuts: DataFrame) -> DataFrame:
    cuts = cuts.checkpoint()
    if cuts.count() <= BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    sampled = (F.when(F.col("_key") < F.col("_cut"), F.col("_size"))
                .when(F.col("_key") == F.col("_cut"), F.least("_part", "_size")).otherwise(0))
    return (drawn.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
                 .withColumn("taken", (F.col("_passes") * F.col("_size") + sampled).cast("long")))

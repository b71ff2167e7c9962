"""Mix document sources to target shares of words.

Every document gets a hash-random place in its source. The running word count
in that order tells which documents fit into the source's budget, so the cut
is exact to the word, and a budget above the source's size starts the order
again (a further epoch).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslens.llm.text import has_word, words
from saleslens.sources.tables import read_table
from saleslens.workspace import stored

_KEY_SPAN = float(2**63)


def source_targets(sources: DataFrame, weights: Sequence[float], share: float,
                   max_epochs: float) -> DataFrame:
    """Add ``target`` words to a table of (source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words. No target exceeds ``max_epochs`` times its
    source; what is cut off goes to the others by weight. That is one common
    rate of words per weight: sources are sorted by the rate at which they are
    full, and the rate is the one that the sources not yet full can take.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))).cast("int")
    by_rate = Window.orderBy("full_at", "source_id")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(by_rate.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_rate.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("source_id", F.row_number().over(order))
        .withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn])
        .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("rate", (F.sum("source_size").over(everything) * F.lit(float(share)) - before) / open_weight)
        .withColumn("rate", F.max(F.when(F.col("rate") <= F.col("full_at"), F.col("rate"))).over(everything))
        .withColumn("target", F.coalesce(F.least("most", F.col("rate") * F.col("weight")), F.col("most")))
        .drop("weight", "most", "full_at", "rate")
    )


def _size(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def _key(seed: int) -> Column:
    """A document's hash-random place in its source."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source"), 1)


def _placed(docs: DataFrame, weights: Sequence[float], share: float, max_epochs: float, seed: int) -> DataFrame:
    """Every document's size, key and ``start`` (words of its source before
    it), with its source's size and target, the ``epochs`` that take the source
    whole, and the ``rest`` of words that a further one takes."""
    sized = stored(docs.select("doc_id", "source", _size(F.col("text")).alias("size"), _key(seed).alias("key")), "mix")
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    # A source is cut into as many key ranges as a range has documents, so that
    # neither the ranges of a source nor the documents of a range get many.
    plan = stored(
        source_targets(per_source, weights, share, max_epochs)
        .withColumn("n_ranges", F.ceil(F.sqrt("n_docs"))).drop("n_docs"), "mix")
    at = F.least(F.floor(F.col("key") / F.lit(_KEY_SPAN) * F.col("n_ranges")), F.col("n_ranges") - 1)
    placed = (sized.withColumnRenamed("source", "own_source")
              .join(plan, F.col("own_source").eqNullSafe(F.col("source"))).drop("own_source")
              .withColumn("range", at))
    earlier_ranges = Window.partitionBy("source_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy("source_id", "range").agg(F.sum("size").alias("words"))
              .select("source_id", "range", F.coalesce(F.sum("words").over(earlier_ranges), F.lit(0)).alias("offset")))
    earlier = (Window.partitionBy("source_id", "range").orderBy("key", "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    return (placed.join(ranges, ["source_id", "range"])
            .withColumn("start", F.col("offset") + F.coalesce(F.sum("size").over(earlier), F.lit(0)))
            .withColumn("epochs", epochs).withColumn("rest", budget - F.col("epochs") * F.col("source_size")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per document: doc_id, source, size (words), source_size,
    target (words wanted from its source) and taken (words the mix takes,
    repeats counted). The words taken from a source add up to its target,
    rounded; the document at the cut gives only part of its words. Documents
    without words take none; a null source is a source; rows that repeat are
    separate documents; an empty table gives an empty one.
    """
    last = F.greatest(F.lit(0), F.least(F.col("rest") - F.col("start"), F.col("size")))
    taken = F.col("epochs") * F.col("size") + last
    return _placed(docs, weights, share, max_epochs, seed).select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                    max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: each as often as
    the mix takes it whole, and the one at each source's cut once more with
    only its first words. Documents of which the mix takes nothing go.

    A document's own key tells on which side of its source's cut it lies, so
    texts are not shuffled; only rows with the very key of the cut are put in
    order.
    """
    placed = _placed(docs, weights, share, max_epochs, seed)
    # The last key that the partial epoch reaches, and the words before it.
    reached = F.when((F.col("start") < F.col("rest")) & (F.col("size") > 0), F.struct("key", (-F.col("start")).alias("start")))
    cuts = stored(placed.groupBy("source").agg(F.max("epochs").alias("epochs"), F.max("rest").alias("rest"),
                                               F.max(reached).alias("cut"))
                  .select(F.col("source").alias("_source"), "epochs", F.col("cut.key").alias("cut"),
                          (F.col("rest") + F.col("cut.start")).alias("left")), "mix")
    with_key = docs.where(has_word(F.col("text"))).select(F.struct("*").alias("doc"), "source", _key(seed).alias("key"))
    rows = with_key.join(cuts, F.col("source").eqNullSafe(F.col("_source"))).withColumn("text", F.col("doc.text"))

    whole = F.col("epochs") + F.when(F.col("key") < F.col("cut"), 1).otherwise(0)
    apart = rows.where("cut is null or key <> cut").withColumn("texts", F.array_repeat("text", whole.cast("int")))
    earlier = (Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1))
    at_cut = rows.where("key = cut").withColumn("size", _size(F.col("text")))
    part = F.greatest(F.lit(0), F.least(F.col("left") - F.coalesce(F.sum("size").over(earlier), F.lit(0)), F.col("size")))
    at_cut = at_cut.withColumn("part", part.cast("int"))
    more = F.when(F.col("part") == F.col("size"), F.array("text")).when(
        F.col("part") > 0, F.array(F.array_join(F.slice(words(F.col("text")), 1, F.col("part")), " "))).otherwise(
        F.array().cast("array<string>"))
    at_cut = at_cut.withColumn("texts", F.concat(F.array_repeat("text", F.col("epochs").cast("int")), more))
    taken = apart.select("doc", "texts").union(at_cut.select("doc", "texts")).select("doc", F.explode("texts").alias("text"))
    return taken.select(F.col("doc").withField("text", F.col("text")).alias("doc")).select("doc.*")


def document_mix(spark, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mix_sources(read_table(spark, data_dir, "documents"))

"""Quality rules whose cutoffs limit the good documents they reject.

A fixed severity score joins several simple signs of junk. Labelled good
documents, never used to build the score, are the holdout: per language, each
candidate cutoff is tested against the exact binomial tail, and the strictest
one is used that rejects more than the allowed share of good documents with
no more than the allowed error probability over all tests together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslens.llm.text import SPACES, bound, count_matches, has_word, words
from saleslens.sources.tables import read_table
from saleslens.workspace import stored

SYMBOLS = "[#*$%&|<>]+"
N_CUTOFFS = 20


def _repeated_words(w: Column) -> Column:
    """Words that lie in a window of three which the text holds twice or more."""
    hashes = F.when(F.size(w) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2])))

    def covered(s: Column) -> Column:
        again = F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))
        return F.size(F.array_distinct(F.flatten(
            F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    def count(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(bound(placed, covered))

    return F.coalesce(bound(hashes, lambda h: F.when(h.isNotNull(), count(h))), F.lit(0))


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang and counts over each whole text: n_words, word_chars,
    n_symbols, n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words, n_exclaims and n_lines."""
    text = F.coalesce("text", F.lit(""))
    of_words = bound(words(text), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("again")))
    of_lines = bound(F.filter(F.split(text, "\n"), has_word),
                     lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("unlike")))
    return (docs.select("doc_id", "lang", of_words.alias("w"), of_lines.alias("l"),
                        F.length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
                        count_matches(text, SYMBOLS).cast("long").alias("n_symbols"),
                        count_matches(text, "!+").cast("long").alias("n_exclaims"))
            .select("doc_id", "lang", F.col("w.n").cast("long").alias("n_words"), "word_chars", "n_symbols",
                    (F.col("l.n") - F.col("l.unlike")).cast("long").alias("n_dup_lines"),
                    F.col("w.again").cast("long").alias("n_repeat_words"), "n_exclaims",
                    F.col("l.n").cast("long").alias("n_lines")))


def severity() -> Column:
    """0 for no sign of junk, 1 for the worst: symbols or exclamation marks
    among the characters, repeated lines, repeated windows of words."""
    share = lambda part, whole, times: F.coalesce(
        F.least(F.lit(1.0), times * F.col(part) / F.when(F.col(whole) > 0, F.col(whole))), F.lit(0.0))
    return F.greatest(share("n_symbols", "word_chars", 4.0), share("n_exclaims", "word_chars", 4.0),
                      share("n_dup_lines", "n_lines", 1.0), share("n_repeat_words", "n_words", 1.0))


def log_binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Logarithm of the probability of at most k events among n of
    probability p, summed term by term in logarithms."""
    odds = math.log(p / (1 - p))
    first = n * F.lit(math.log(1 - p))

    def step(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + F.lit(odds)
        high = F.greatest(term, acc["total"])
        return F.struct(term.alias("term"),
                        (high + F.log1p(F.exp(F.least(term, acc["total"]) - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), step, lambda acc: acc["total"])


def certified_cutoffs(good: DataFrame, max_rejected: float, error: float) -> DataFrame:
    """Per language the lowest severity cutoff that is safe.

    ``good`` holds lang and severity of good documents. A cutoff is safe if so
    few of a language's documents exceed it that a true rejection share of
    ``max_rejected`` would show so few with a probability of at most ``error``
    divided by the number of tests. Languages with too few documents get no
    cutoff.
    """
    level = F.greatest(F.lit(0), F.ceil(F.col("severity") * N_CUTOFFS) - 1).cast("int")
    counts = good.groupBy("lang", level.alias("level")).agg(F.count("*").alias("n"))
    per_lang = counts.groupBy("lang").agg(
        F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("level", "n"))).alias("at"))
    # A severity in (level/20, (level+1)/20] exceeds every cutoff up to level/20.
    beyond = F.aggregate(F.sequence(F.col("cut"), F.lit(N_CUTOFFS - 1)), F.lit(0).cast("long"),
                         lambda acc, i: acc + F.coalesce(F.col("at")[i], F.lit(0)))
    tests = per_lang.crossJoin(F.broadcast(per_lang.agg(F.count("*").alias("n_langs")))).withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(N_CUTOFFS - 1)))).withColumn("k", beyond)
    limit = F.log(F.lit(error) / (F.col("n_langs") * (N_CUTOFFS - 1)))
    return (tests.where(F.col("k") <= max_rejected * F.col("n"))
            .where(log_binomial_tail(F.col("n"), F.col("k"), max_rejected) <= limit)
            .groupBy("lang").agg((F.min("cut") / N_CUTOFFS).alias("cutoff")))


def judge_quality(docs: DataFrame, labels: DataFrame, max_rejected: float = 0.01, error: float = 0.05,
                  min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """One row per document: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, and the severity and
    cutoff behind the verdict.

    ``labels`` gives doc_id and quality (1 good). Texts under ``min_words``
    words, or with more than ``max_repeat_percent`` of them in repeated
    windows, fail outright. A language without a certified cutoff rejects
    nothing else. Null texts have no words; a null language is a language of
    its own; labels without a document, or null, are ignored.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = stored(text_measures(docs).withColumn("base_failed", failed).withColumn("severity", severity()),
                      "quality")
    is_good = labels.where("quality = 1").select("doc_id").distinct()
    good = measured.where("not base_failed").select("doc_id", "lang", "severity").join(is_good, "doc_id")
    cutoffs = stored(certified_cutoffs(good, max_rejected, error), "quality").withColumnRenamed("lang", "of_lang")
    judged = measured.join(cutoffs, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    kept = ~F.col("base_failed") & F.coalesce(F.col("severity") <= F.col("cutoff"), F.lit(True))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", kept.alias("kept"), "severity", "cutoff")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

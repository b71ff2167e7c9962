"""Drop lines that a site repeats on a large part of its pages.

Lines are counted relative to the size of their site: a line goes when the
share of the site's pages that contain it exceeds a limit. Navigation, notices
and footers go; a line that several sites share by chance stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslens.llm.text import bound, has_word
from saleslens.sources.tables import read_table
from saleslens.workspace import stored


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def boilerplate_lines(pages: DataFrame, site: str, max_ratio: float, min_pages: int) -> DataFrame:
    """Per site, the hashes of the lines on more than ``max_ratio`` of its
    pages and on ``min_pages`` pages at least. A site has at most its mean
    number of lines per page divided by ``max_ratio`` such lines, however many
    pages it has."""
    marks = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), has_word), lambda x: F.xxhash64(x)))
    # A null among a page's marks stands for the page itself.
    counted = (pages.select(F.col(site).alias("site"),
                            F.explode(F.concat(marks, F.array(F.lit(None).cast("long")))).alias("line"))
               .groupBy("site", "line").agg(F.count("*").alias("n_pages")))
    counted = stored(counted.where((F.col("n_pages") >= min_pages) | F.col("line").isNull()), "lines")
    totals = counted.where("line is null").select(F.col("site").alias("of_site"), F.col("n_pages").alias("site_pages"))
    return (counted.where("line is not null").join(totals, F.col("site").eqNullSafe(F.col("of_site")))
            .where(F.col("n_pages") > max_ratio * F.col("site_pages"))
            .groupBy("site").agg(F.collect_list("line").alias("boilerplate")))


def drop_boilerplate_lines(pages: DataFrame, site: str = "source", max_ratio: float = 0.1,
                           min_pages: int = 5) -> DataFrame:
    """All columns of ``pages`` with the boilerplate lines taken out of
    ``text``, plus ``n_lines`` and ``n_dropped``.

    Every copy of such a line goes, the first included. Lines without a word
    stay. Pages keep their row, even with no line left; a null text stays
    null; a null site is a site; rows that repeat count as pages of their own.
    """
    found = stored(boilerplate_lines(pages, site, max_ratio, min_pages), "lines").select(
        F.col("site").alias("_site"), F.col("boilerplate").alias("_boilerplate"))
    rows = pages.drop("n_lines", "n_dropped").join(found, F.col(site).eqNullSafe(F.col("_site")), "left")
    kept = F.when(F.col("_boilerplate").isNull(), _lines(F.col("text"))).otherwise(
        F.filter(_lines(F.col("text")), lambda x: ~F.array_contains("_boilerplate", F.xxhash64(x))))
    clean = bound(kept, lambda x: F.struct(F.array_join(x, "\n").alias("text"), F.size(x).alias("n")))
    rows = rows.withColumn("_clean", F.when(F.col("text").isNotNull(), clean))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(_lines(F.col("text"))))
    return (rows.withColumn("n_lines", n_lines)
            .withColumn("n_dropped", F.col("n_lines") - F.coalesce("_clean.n", F.lit(0)))
            .withColumn("text", F.col("_clean.text"))
            .drop("_site", "_boilerplate", "_clean"))


def documents_without_boilerplate(spark, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs)

"""Prepare a training corpus from the documents table.

Stages, each written as Parquet and read again by the next one:

1. language: documents whose language cannot be told go.
2. lines: lines that a source repeats on many of its documents go.
3. near_duplicates: of documents that share most of their word runs one stays.
4. mix: sources are brought to their target shares of words.
5. encode: texts become SentencePiece ids.

A stage takes (spark, docs, data_dir) and all but the last return the columns
of ``docs``. Only the last one's rows can differ in shape.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.jaccard import link_similar
from saleslens.llm.language import identify_languages, train_languages
from saleslens.llm.line_dedup import drop_boilerplate_lines
from saleslens.llm.mixing import mixed_documents
from saleslens.llm.pieces import encode_documents
from saleslens.sources.tables import read_table
from saleslens.workspace import stored


def packed(docs: DataFrame) -> DataFrame:
    """What the operators look at, and the whole row in ``document``, where
    columns that an operator adds can't replace the row's own."""
    return docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("document"))


def with_text(rows: DataFrame) -> DataFrame:
    """The packed rows' documents with the text that they have now. ``n_chars``,
    where there is such a column, is set to its length."""
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in rows.schema["document"].dataType.names:
        document = document.withField("n_chars", F.length("text").cast("long"))
    return rows.select(document.alias("document")).select("document.*")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones among them know."""
    found = identify_languages(packed(docs), train_languages(docs))
    return found.where("not rejected").select("document.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats."""
    return with_text(drop_boilerplate_lines(packed(docs)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of linked documents, the one with the smallest doc_id.
    Documents without a doc_id can't be told apart and stay."""
    gone = link_similar(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their targets."""
    return with_text(mixed_documents(packed(docs)))


def vocabulary() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_documents(docs, vocabulary())


STAGES = [
    ("language", known_language),
    ("lines", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("mix", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    if not os.path.exists(vocabulary()):
        raise FileNotFoundError(f"no vocabulary at {vocabulary()}; TOKENIZER_DIR names its folder")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)

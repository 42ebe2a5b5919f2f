"""Turn a raw document table into encoded training data, stage by stage.

    spark-submit --py-files panelforge.zip corpus_pipeline.py /path/to/tables

Each stage reads all that the one before kept. All but the last return the columns of
`documents`: `doc_id`, `text`, `lang`, `source` and `n_chars`.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.fair_mix import mixed_documents
from panelforge.llm.ngram_join import one_per_group
from panelforge.llm.prefix_bpe import encode_documents, tokenizer_definition
from panelforge.llm.repeated_lines import without_repeated_lines
from panelforge.llm.staging import read_table, staged
from panelforge.llm.zstd_language import identify_languages, learn_dictionaries


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a clear language. `lang` keeps its value where it has one."""
    known = identify_languages(docs, learn_dictionaries(docs)).where("not rejected")
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of earlier documents out of later ones."""
    cut = without_repeated_lines(docs)
    changed = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed.cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return one_per_group(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source up to its target, some of them more than once."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document of the mix."""
    return encode_documents(docs, tokenizer_definition("word_bpe_49k.json")).select("doc_id", "source", "ids")


STAGES = [
    ("language", keep_known_languages),
    ("repeated_passages", cut_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table of `folder`."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy("source").agg(F.sum(F.size("ids"))).show()

"""From raw documents to token files: quality rules, near duplicates, decontamination, mixing, tokens.

Each stage reads what the one before it has written. All but the last keep the columns of ``documents``.

    run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.llm import decontamination, mixing, ngram_join, quality, queries, token_files
from leadflow.llm.vocabulary import default_path, tokenizer_spec
from leadflow.sources.tables import new_run_dir, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.remove_contaminated(docs, queries.benchmark(spark, tables_dir))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, repeated as often as their source's target asks for."""
    return mixing.mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with its place among all ids."""
    path = f"{new_run_dir(spark, 'tokens')}/ids"
    token_files.write_tokens(docs, path, tokenizer_spec(default_path("word_bpe_49k.json")), queries.END_OF_DOCUMENT)
    return token_files.read_tokens(spark, path)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's rows."""
    out = new_run_dir(spark, "corpus_pipeline")
    docs = queries.documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, tables_dir), f"{out}/{number}")
    return docs

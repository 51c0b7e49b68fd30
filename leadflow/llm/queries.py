"""Corpus jobs over a folder of tables: each applies one operator to all ``documents``.

Every function takes the session and the folder, and returns one row for each document
unless it says otherwise.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import (
    chat_format, decontamination, line_dedup, mixing, ngram_join, personal_data, quality, secret_scan, sharding, spans, token_counts,
    token_alignment, token_files, vector_codes,
)
from leadflow.llm.small_joins import join_listed
from leadflow.llm.vocabulary import default_path, model_content, tokenizer_spec
from leadflow.sources.tables import new_run_dir, table_path, write_table

END_OF_DOCUMENT = 1
TOKEN_LIMIT = 1024


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "benchmark"))


def token_file_checksums(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token ids, read the files back, and give each document's place and checksum."""
    path = f"{new_run_dir(spark, 'tokens')}/ids"
    spec = tokenizer_spec(tokenizer or default_path("word_bpe_49k.json"))
    token_files.write_tokens(documents(spark, tables_dir), path, spec, END_OF_DOCUMENT)
    return token_files.token_checksums(token_files.read_tokens(spark, path))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    sizes = write_table(mixing.sized(documents(spark, tables_dir)), f"{new_run_dir(spark, 'mixing')}/sizes")
    mixed = mixing.with_copies(sizes, mixing.mixing_plan(sizes))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    spec = tokenizer_spec(tokenizer or default_path("byte_bpe_50k.json"))
    return token_counts.token_counts(documents(spark, tables_dir), spec, TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of five-word shingles, and the smallest id of its group of near duplicates."""
    found = ngram_join.near_duplicates(documents(spark, tables_dir))
    return found.select("doc_id", F.col("n_grams").alias("n_shingles"), "component_id")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without runs of lines that an earlier document has."""
    return line_dedup.delete_repeated_runs(documents(spark, tables_dir))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard of 16 with nearly equal bytes, and its slot there."""
    placed = sharding.assign_shards(documents(spark, tables_dir))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each document and benchmark item found in it."""
    return decontamination.find_benchmark(documents(spark, tables_dir), benchmark(spark, tables_dir))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found, kinds = personal_data.find_personal_data(documents(spark, tables_dir)), personal_data.KINDS
    return found.select(
        "doc_id", *[spans.count_kind(k).alias(f"n_{k}") for k in kinds],
        F.sha2(spans.written(kinds, by_kind=True, fixed_only=True), 256).alias("base_sha256"),
        spans.written(kinds, by_kind=True, fixed_only=False).alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in each document."""
    found, kinds = secret_scan.find_secrets(documents(spark, tables_dir)), secret_scan.KINDS
    return found.select(
        "doc_id", *[spans.count_kind(k).alias(f"n_{k}") for k in kinds[:3]],
        F.sha2(spans.written(kinds, by_kind=False, fixed_only=True), 256).alias("base_sha256"),
        spans.written(kinds, by_kind=False, fixed_only=False).alias("spans"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document, and whether the quality rules keep it."""
    measured = quality.with_measures(documents(spark, tables_dir), keep=["doc_id"])
    return measured.select("doc_id", *[F.col(f"quality.{c}") for c in quality.MEASURES[:5]],
                           quality.base_failed().alias("base_failed"), quality.is_kept().alias("kept"))


def tokenizer_overlaps(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                       model: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, and how common the overlapping pairs are."""
    out = new_run_dir(spark, "token_alignment")
    aligned = write_table(token_alignment.align_tokenizers(
        documents(spark, tables_dir), tokenizer_spec(tokenizer or default_path("byte_bpe_50k.json")),
        model_content(model or default_path("piece_bpe_32k.model"))), f"{out}/aligned")
    counts = write_table(token_alignment.pair_counts(aligned), f"{out}/pairs")
    return token_alignment.describe_alignment(aligned, counts)


def vector_code_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's code of eight entries, its error, the error of all embeddings with its label, and a digest
    of the codebooks."""
    out = new_run_dir(spark, "vector_codes")
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    codebooks = vector_codes.learn_codebooks(vectors, f"{out}/parts")
    coded = write_table(vector_codes.encode_vectors(vectors, codebooks, ["vec_id", "label"]), f"{out}/codes")
    by_label = write_table(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")),
                           f"{out}/labels")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = join_listed(coded, by_label, F.col("label").eqNullSafe(F.col("of_label")), "left")
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                         F.lit(digest).alias("codebooks_sha256"))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv in batch.to_pylist():
            text = conv["formatted"]
            turns = chat_format.read_turns(text)
            learned = [chat_format.unescape(text[s["text_start"]:s["text_end"]]) for s in conv["spans"] if s["learned"]]
            written = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((conv["conv_id"], len(turns), hashlib.sha256(written.encode()).hexdigest(), sum(map(len, learned)),
                         hashlib.sha256("".join(learned).encode()).hexdigest(), len(text)))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), READ_BACK.types)], schema=READ_BACK)


READ_BACK = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                       ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read its turns and the text to be learned back from the result, and digest both."""
    return chat_format.format_conversations(turns).select("conv_id", "formatted", "spans").mapInArrow(
        _read_back, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                    "formatted_chars bigint")

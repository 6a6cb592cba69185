"""One function per corpus job: reads a table of the folder it is given and returns the job's compact report.

The operators return texts, ids and spans.  These jobs return counts and digests of them, which are small
enough to keep and to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.bpe import decode_ids, encode_texts
from tideline.llm.exact_dedup import exact_duplicates
from tideline.llm.filter_audit import audit_filters
from tideline.llm.licences import find_licences
from tideline.llm.mixing import mix_sources
from tideline.llm.near_dedup import near_duplicates
from tideline.llm.personal_data import KINDS as PERSONAL
from tideline.llm.personal_data import find_personal_data
from tideline.llm.quality import judge_quality
from tideline.llm.secrets import KINDS as SECRET
from tideline.llm.secrets import find_secrets
from tideline.llm.spans import describe
from tideline.llm.substring_dedup import remove_repeated_words
from tideline.llm.suffix_dedup import remove_repeated_bytes
from tideline.llm.top_k import top_products


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near copies (two-word shingles, similarity 0.8) and whether it is the one kept."""
    return near_duplicates(table(spark, root, "documents"), shingle_words=2, percent=80)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document because a passage of 35 words occurs elsewhere, and a digest of the rest."""
    kept = remove_repeated_words(table(spark, root, "documents"), window_words=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, root: str, ranks_file: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of what they decode to."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = decode_ids(encode_texts(table(spark, root, "documents").select("doc_id", "text"), ranks_file).drop("text"), ranks_file)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed from each document because 100 bytes in a row have occurred before, and a digest of the rest."""
    kept = remove_repeated_bytes(table(spark, root, "documents"), size=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document states, and the known licence sentences found in it."""
    found = find_licences(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("sentences").cast("bigint").alias("n_sentences"), F.array_join("sentences", ",").alias("sentences"), F.array_join("licences", ",").alias("licences"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight 5, 2, 1 takes, with its source's size and target."""
    mixed = mix_sources(table(spark, root, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Counts of repetition and symbols, how well a public vocabulary fits, and whether the document is kept."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    judged = judge_quality(table(spark, root, "documents").select("doc_id", "text", "lang"), model_file)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "chars_per_token", "fallback_share", "token_entropy")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed personal data of each document by kind, with a digest, and all spans that were judged personal."""
    found = find_personal_data(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(_count("base", k) for k in PERSONAL), F.sha2(describe(F.col("base")), 256).alias("base_sha256"), describe(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials of each document by kind, with a digest, and all spans, linked weak candidates included."""
    found = find_secrets(table(spark, root, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("secrets", lambda s: s["kind"] != "linked")
    return found.select("doc_id", *(_count("secrets", k) for k in SECRET[:3]), F.sha2(describe(base), 256).alias("base_sha256"), describe(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth vector, the five other vectors with the largest inner product."""
    found = top_products(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", "vec_id", "score")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each language in every order of applying them, with the good and toxic documents lost."""
    return audit_filters(table(spark, root, "documents"), table(spark, root, "labels"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of texts that are equal but for white space, and which row of it stays."""
    found = exact_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))

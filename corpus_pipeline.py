"""From raw documents to token ids, in five stages that are each written before the next one starts.

Every stage takes the documents its predecessor kept and returns documents with the same columns; the last
one returns their token ids instead of texts.  A failed run can go on from the last stage written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.bpe import encode_texts
from tideline.llm.mixing import mix_sources
from tideline.llm.near_dedup import near_duplicates
from tideline.llm.quality import judge_quality
from tideline.llm.secrets import find_secrets
from tideline.llm.spans import redact
from tideline.llm.storage import materialise

SECRET_MARK = "[SECRET]"


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs, _vocabulary("piece_bpe_32k.model")).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, similarity 0.8), the one with the smallest id.

    Of rows that repeat one id, one stays; rows without an id all do.
    """
    kept = near_duplicates(docs).where("kept").select("doc_id")
    twice = materialise(kept.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "shared-ids")
    left = docs.join(kept.distinct(), docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
    if twice.isEmpty():
        return left
    again = left.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return left.join(twice, "doc_id", "left_anti").select(docs.columns).unionByName(again)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    clean = redact(F.col("text"), F.col("secrets"), SECRET_MARK)
    found = find_secrets(docs).withColumn("text", clean)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them; one taken twice is two rows."""
    return mix_sources(docs).select(F.inline(F.array_repeat(F.struct(*docs.columns), F.col("copies"))))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    return encode_texts(docs, _vocabulary("byte_bpe_multi_50k.tiktoken")).drop("text", "n_chars")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", keep_one_of_each_group),
    ("secret scan", redact_secrets),
    ("source mix", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs

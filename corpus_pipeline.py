"""Turns a table of documents into packed training sequences.

Each stage reads what the one before it wrote, so a lost executor costs at most
the stage it worked on. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import contamination, language, packing, quality
from sluice.llm.jobs import LANGUAGES, SEQUENCE, word_tokenizer
from sluice.llm.near_duplicates import without_near_duplicates
from sluice.llm.storage import stored

#: Least quality score of a document that is kept.
LEAST_QUALITY = 0.5


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled good more than those labelled bad."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(model, F.col("text"), docs) >= LEAST_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages to train on."""
    text, declared = F.col("text"), F.lower("lang")
    model = language.fit_languages(docs, LANGUAGES, text, declared)
    found, sure = _free_name(docs, "found_language"), _free_name(docs, "found_certainty")
    named = language.with_language(docs, model, LANGUAGES, text, F.col("source"), declared, language=found, certainty=sure)
    return named.where(F.col(found) != language.UNKNOWN).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly equal ones."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    hits = _free_name(docs, "benchmark_hits")
    found = contamination.with_benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), hits)
    return found.where(F.size(F.col(hits)["spans"]) == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    pieces = packing.token_pieces(docs, word_tokenizer(), 2, SEQUENCE)
    spans = pieces.select("key", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(spans, SEQUENCE).withColumnRenamed("key", "doc_id")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("language identification", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, longer if ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name

"""One function per query: ``job(spark, tables_dir) -> DataFrame``.

Each reads the tables it needs from ``tables_dir`` and returns an operator's
result for every row, as short columns that are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import contamination, language, licenses, packing, quality, token_files, warc
from sluice.llm.conversations import conversation_digests, repair_conversations
from sluice.llm.language_model import fit_language_model, score_texts
from sluice.llm.near_duplicates import near_duplicate_groups
from sluice.llm.repeats import strongest_run, with_runs
from sluice.llm.sharding import shard_documents
from sluice.llm.storage import new_folder
from sluice.llm.vectors import nearest_vectors as search

#: Ids of a training sequence.
SEQUENCE = 4096
#: Shards that documents are dealt to.
SHARDS = 16
#: Languages that texts are told apart in.
LANGUAGES = ("de", "en", "es", "fr")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document stands in training sequences of 4096 ids."""
    docs = _table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer or word_tokenizer(), 2, SEQUENCE)
    digests = pieces.select("key", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(digests, SEQUENCE).withColumnRenamed("key", "doc_id")


def token_id_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes every document's token ids to binary files and reads them back."""
    docs = _table(spark, tables_dir, "documents")
    files = token_files.write_token_files(docs, new_folder(spark, "ids"), tokenizer or word_tokenizer(), 1)
    return token_files.read_token_files(files).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.with_benchmark_hits(docs, _table(spark, tables_dir, "benchmark"), "hits")
    return found.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        contamination.hit_words(F.col("hits")).alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"),
        (F.size("hits.spans") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which group of nearly equal texts each document belongs to."""
    groups = near_duplicate_groups(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return groups.select(F.col("key").alias("doc_id"), "group_id", "group_rows", "kept")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each text is, learned from two thirds of the labelled documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = _table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = quality.fit_quality(docs.where(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, F.col("text"), docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    html, url = F.col("html"), F.col("url")
    text, declared = language.page_text(html), language.markup_language(html)
    model = language.fit_languages(pages, LANGUAGES, text, declared)
    found = language.with_language(
        pages, model, LANGUAGES, text, language.address_host(url), declared, language.address_language(url)
    )
    return found.select("page_id", "language", "certainty")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each text is, learned from six sevenths of the documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    scores = score_texts(docs, model).withColumnRenamed("key", "doc_id")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences' notices each document holds."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return licenses.with_licenses(docs).select("doc_id", "licenses")


def web_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every page to web archives, equal contents once, and reads these back."""
    archives = warc.write_archives(_table(spark, tables_dir, "pages"), new_folder(spark, "warc"))
    return warc.read_archives(archives).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return search(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0).withColumnRenamed("key", "vec_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document and its place there; all shards have nearly the same size."""
    placed = shard_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"), SHARDS)
    return placed.select(
        F.col("key").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The repeating stretches of every text: their number, the strongest, and digests of all of them and of the shortened text."""
    found = with_runs(docs.select("doc_id", "text"), "found")
    runs, best = F.col("found.runs"), F.col("best")
    line = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", strongest_run(runs)).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        *(best[c].alias(c) for c in ("start", "length", "period")),
        F.floor(best["length"] * 1000 / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("found.collapsed"), 256).alias("collapsed_sha256"),
    )


def conversation_repairs(rows: DataFrame) -> DataFrame:
    """Faults of every conversation, the cheapest repair, and a digest of its result."""
    turns, summary = repair_conversations(rows)
    digests = conversation_digests(turns)
    return summary.join(digests, "conversation", "left").select(
        F.col("key").alias("conv_id"),
        *("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )

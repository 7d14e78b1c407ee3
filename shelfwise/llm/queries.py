"""Ready-made runs of the corpus operators over a folder of tables.

Each function takes (spark, folder) and returns a DataFrame with one row per document,
page, vector or piece. Token ids and texts are returned as checksums, which are enough
to compare two runs; the operators themselves return them in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (bpe, chat_repair, embeddings, exact_duplicates, packing, personal_data, quality_rules, secret_scan,
                           simhash, spelling, token_alignment, warc_zip)
from shelfwise.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, and SHA-256 of its ids and of their text."""
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return bpe.encode_documents(table(spark, folder, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    return packing.pack(table(spark, folder, "documents")).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of near duplicates of every embedding."""
    return embeddings.near_duplicate_vectors(table(spark, folder, "embeddings"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages into packaged web archives, reads them back, and lists their records.

    Length and digest are those of the payload that was read; a revisit has none of its
    own and states those of the page it refers to.
    """
    packages = warc_zip.write_packages(table(spark, folder, "pages"), scratch_path(spark, "web-archives"))
    number = lambda urn: F.expr(f"try_cast(substring_index({urn}, ':', -1) AS bigint)")
    return warc_zip.read_packages(packages).select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "declared_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.expr("substring_index(declared_digest, ':', -1)")).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document, by rules learned from the labels."""
    counted = quality_rules.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return counted.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: number of each fixed kind, their places, and those of all findings."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s.kind.isin(secret_scan.BASE))
    number = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, secret_scan.BASE), F.sha2(secret_scan.written(base), 256).alias("base_sha256"),
                        secret_scan.written(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s.live)).cast("long").alias("n_live"))


def repair_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations rendered turn by turn, with their roles in legal order."""
    return chat_repair.repair_conversations(table(spark, folder, "conversations"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: number of each kind that patterns find, their places, and those of all findings."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    names = F.array(*map(F.lit, personal_data.KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")
    number = lambda i: F.size(F.filter("base", lambda s: s.kind == i)).cast("long")
    return found.select("doc_id", *[number(i).alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS)],
                        F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))


def align_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document, and how usual its links are in the corpus."""
    aligned = token_alignment.align_documents(table(spark, folder, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def exact_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those whose texts are equal but for white space."""
    return exact_duplicates.exact_duplicates(table(spark, folder, "documents"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every word that occurs three times or more, with one in 97 words misspelt on purpose."""
    words = spelling.count_words(table(spark, folder, "documents")).where("n >= 3")
    return spelling.group_variants(words).select("word", "form", "root", "n", "n_near", "form_n")

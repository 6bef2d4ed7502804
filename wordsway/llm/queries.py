"""Built-in reports, each applying one operator to a full table in a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsway.execution import spread
from wordsway.llm.columns import text_or_empty
from wordsway.llm.jaccard_join import assign_similarity_clusters
from wordsway.llm.line_dedup import drop_common_lines
from wordsway.llm.mixing import Source, mix_sources
from wordsway.llm.neighbours import nearest_neighbours
from wordsway.llm.packing import pack_documents
from wordsway.llm.pii import detect_pii
from wordsway.llm.pii_patterns import PATTERN_KINDS
from wordsway.llm.quality import evaluate_quality
from wordsway.llm.sharding import shard_documents
from wordsway.llm.suffix_dedup import remove_duplicate_substrings
from wordsway.llm.warc import PAGE_ID, REFERS_TO_PAGE_ID, read_warc, write_warc
from wordsway.sources.storage import new_work_folder
from wordsway.sources.tables import read_table, table_path

TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the built-in jobs' tokenizer path in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def rotating_weights(sources: Sequence[Source]) -> list[int]:
    """Return the source weights for the built-in mix, cycling through 1, 2, 3."""
    return [1 + i % 3 for i in range(len(sources))]


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and report each chunk's position and checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    docs = _read_documents(spark, data_dir)
    return pack_documents(docs, tokenizer_file(), END_OF_DOCUMENT, payload=checksum)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix the same size as the corpus."""
    return mix_sources(_read_documents(spark, data_dir), rotating_weights).usage()


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; report line counts and each result's digest."""
    cleaned = drop_common_lines(_read_documents(spark, data_dir))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's signals and filter result under thresholds certified per language."""
    results = evaluate_quality(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *signals, "base_failed", "kept", failed_rules)


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating duplicate texts."""
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    sharded = shard_documents(
        _read_documents(spark, data_dir), 16, keep=["doc_id", checksum]
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return assign_similarity_clusters(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of pattern matches, plus all detected spans."""

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each embedding whose id is divisible by 50."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=5).matches


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC, read them back and report each record's metadata."""

    def get_header(name: str) -> Column:
        return F.try_element_at("fields", F.lit(name.lower()))

    warc_dir = new_work_folder(spark, "warc")
    write_warc(spark.read.parquet(table_path(data_dir, "pages")), warc_dir)
    has_payload = get_header("WARC-Type") == "response"
    declared_size = F.regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    declared_digest = F.substring_index(get_header("WARC-Payload-Digest"), ":", -1)
    size = F.when(has_payload, F.length("payload")).otherwise(declared_size)
    digest = F.when(has_payload, F.sha2("payload", 256)).otherwise(declared_digest)
    return read_warc(spark, warc_dir).select(
        get_header(PAGE_ID).cast("long").alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        get_header("WARC-Type").alias("record_type"),
        get_header(REFERS_TO_PAGE_ID).cast("long").alias("refers_to"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings; report removal counts and each result's digest."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

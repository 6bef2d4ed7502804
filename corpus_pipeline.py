"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and
is materialized as Parquet before the next one starts. All but the last return the ``documents``
schema and drop any extra columns. See the operators' docstrings for how null and empty values,
ties and duplicate rows are handled. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsway.execution import spread
from wordsway.llm.jaccard_join import drop_near_duplicates
from wordsway.llm.line_dedup import drop_common_lines
from wordsway.llm.mixing import mix_sources
from wordsway.llm.packing import pack_documents
from wordsway.llm.quality import drop_low_quality
from wordsway.llm.queries import END_OF_DOCUMENT, rotating_weights, tokenizer_file
from wordsway.llm.staging import scratch, stage_table
from wordsway.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base rules and the thresholds certified on ``labels``."""
    return drop_low_quality(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "labels")
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in at least ten documents and update ``n_chars``. No rows are dropped."""
    cleaned_df = drop_common_lines(docs.select(DOCUMENT_COLUMNS))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ``doc_id`` in each cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents by source weight. Each appears 0 to 3 times with its original id."""
    return mix_sources(docs.select(DOCUMENT_COLUMNS), rotating_weights).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences. Return one row per chunk with its token ``ids``."""
    chunks_df = pack_documents(docs, tokenizer_file(), END_OF_DOCUMENT)
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ["sequence_id", "offset"]
    return chunks_df.select(
        "doc_id", "piece", "start", "length", checksum, *position_cols, "ids"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Only the final output table is retained."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with scratch(spark, "corpus-pipeline") as materialize:
        for _, apply_stage in intermediate_stages:
            docs = materialize(apply_stage(spark, spread(docs, "doc_id"), sf_dir))
        return stage_table(last_stage(spark, spread(docs, "doc_id"), sf_dir), last_name)

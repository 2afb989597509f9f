"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `labels` and `benchmark` tables. Every stage but
the last preserves its input columns. The first stage drops null and empty texts, and the second drops duplicate rows;
see each operator's docstring for how it handles them when used alone. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from corater import llm
from corater.llm.corpus import read_corpus_table
from corater.llm.frames import checkpoint
from corater.llm.jobs import PACKING_TOKENIZER, with_checksums


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules."""
    return llm.filter_quality(
        docs, llm.learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each connected component of SimHash fingerprints within Hamming distance 3."""
    return llm.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings, drop documents left empty, and recompute `n_chars`."""
    return llm.remove_repeats(docs, min_bytes=100).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return llm.drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, split them into chunks, and pack the chunks into 2,048-token sequences."""
    return with_checksums(
        llm.pack_documents(docs, llm.read_tokenizer(PACKING_TOKENIZER), length=2048)
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeats),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs

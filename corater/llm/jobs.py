"""Jobs that run each corpus operator on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    transform,
)

from corater.llm.chunks import read_tokenizer
from corater.llm.corpus import read_corpus_table
from corater.llm.decontamination import find_leaks
from corater.llm.digests import EMPTY_SHA256, sha256_by_key
from corater.llm.frames import checkpoint
from corater.llm.identifiers import IDENTIFIER_KINDS
from corater.llm.language import identify_languages, train_language_classifier
from corater.llm.licenses import scan_licenses
from corater.llm.packing import pack_documents
from corater.llm.personal_data import find_personal_data
from corater.llm.prefix_trie import build_prefix_trie
from corater.llm.quality import judge_quality, learn_quality_rules
from corater.llm.repair import (
    repair_conversations,
    repaired_messages,
    summarise_repairs,
)
from corater.llm.repeats import find_repeats
from corater.llm.simhash import near_duplicates
from corater.llm.threads import format_chats, thread_messages
from corater.llm.token_counts import count_tokens
from corater.llm.urls import SiteRule, judge_urls, mine_block_rules, split_url

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_checksums(
        pack_documents(docs, read_tokenizer(PACKING_TOKENIZER, tokenizer_dir))
    ).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to packed pieces so that consumers can verify the token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license phrases and notices found in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(
    spark: SparkSession, data_dir: str, reports: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using the site rules, falling back to rules mined from labelled pages.

    Pages are joined to labels on the document id at the end of their path. A page is labelled as blocked if its
    document is toxic or low quality, and as allowed if it has other labels. `reports` supplies additional labels as
    `url` and `blocked` columns.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    doc_id = regexp_extract(split_url(col("url"))[1], r"/([0-9]+)[^0-9]*$", 1).try_cast(
        "bigint"
    )
    page_labels = pages.withColumn("doc_id", doc_id).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    url_labels = page_labels.selectExpr("url", "toxic = 1 OR quality = 0 AS blocked")
    if reports is not None:
        url_labels = url_labels.union(reports.select(*url_labels.columns))
    return judge_urls(pages, SITE_RULES, mine_block_rules(url_labels))


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return byte and token counts per document, flagging documents with more than 512 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, read_tokenizer(COUNTING_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. `held_out` flags the 20% of documents excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(
        docs, train_language_classifier(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its verdict from fixed rules and rules learned from the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return judge_quality(
        docs, learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier 100-byte substrings, with a digest of the remaining text."""
    return find_repeats(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents, with one row per document and matching benchmark item."""
    return find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as chats in reply order, with quoted text removed."""
    return format_chats(
        thread_messages(read_corpus_table(spark, data_dir, "conversations"))
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of validated identifiers, a digest of their spans, and all `spans` as a string."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_identifiers(kind: str) -> Column:
        return (
            size(F.filter(validated, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    validated = F.filter("spans", lambda span: span.is_proven)
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_identifiers, IDENTIFIER_KINDS),
        sha2(format_spans(validated), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def prefix_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return the prefix trie's nodes, each with a digest of the ids of the conversations that end at that node."""
    nodes, terminals, _ = build_prefix_trie(messages, conversations)
    node_key = ["conv_id", "depth"]
    member_ids = array_join(col("members").cast("array<string>"), ",")
    digests = sha256_by_key(terminals, node_key, [col("members")[0]], member_ids, ",")
    report = nodes.join(digests, node_key, "left").withColumn(
        "ends_sha256", coalesce("sha256", lit(EMPTY_SHA256))
    )
    return report.drop("turn_id", "sha256")


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return the errors, edits and a digest of the repaired `role:text` lines for each `conv_id` in `conversations`."""
    edits = checkpoint(repair_conversations(messages), "edits")
    line = concat_ws(":", "role", "text")
    digests = sha256_by_key(
        repaired_messages(edits), ["conv_id"], ["piece", "step"], line, "\n"
    )
    report = (
        conversations.select("conv_id")
        .distinct()
        .join(summarise_repairs(edits), "conv_id", "left")
    )
    report = report.join(
        digests.withColumnRenamed("sha256", "repaired_sha256"), "conv_id", "left"
    )
    return report.fillna({"audit": "", "repaired_sha256": EMPTY_SHA256}).fillna(
        0, report.columns[1:]
    )

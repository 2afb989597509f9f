"""Redact personal data detected by the bootstrapping algorithm, replacing it with placeholders."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    isnotnull,
    make_valid_utf8,
    size,
    spark_partition_id,
    struct,
    when,
)

from corater.llm.corpus import document_key
from corater.llm.frames import checkpoint
from corater.llm.personal_data import Trust, find_personal_data
from corater.operators.partitioning import lookup_join


def redact_personal_data(
    docs: DataFrame, seeds: DataFrame | None = None, trust: Trust = Trust()
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder, chosen by earliest start, then longest span, then kind in
    alphabetical order. Texts without spans, including null and empty texts, are unchanged. Cost is linear in text
    length. Returns one row per input row and preserves all other columns regardless of name. Empty input produces
    empty output. `docs` is scanned more than once, so it should be materialized.
    """
    keyed_docs = docs.select(struct("*").alias("row"), document_key().alias("doc_id"))
    detections = find_personal_data(
        keyed_docs.select("doc_id", "row.text"), seeds, trust
    ).filter(size("spans") > 0)
    detections = checkpoint(detections.dropDuplicates(["doc_id"]), "spans")
    # Salt the join with the partition ID, since nothing else distinguishes duplicate rows.
    rows = keyed_docs.withColumn("partition", spark_partition_id())
    joined = lookup_join(
        rows,
        detections,
        ["doc_id"],
        ["partition"],
        "left",
        size_of=detections.select(explode("spans")),
    )

    @arrow_udf("string")
    def redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_replace_with_placeholders, texts.to_pylist(), spans.to_pylist()),
            pa.string(),
        )

    text_to_redact = when(isnotnull("spans"), make_valid_utf8("row.text"))
    text = coalesce(redact_texts(text_to_redact, "spans"), "row.text")
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _replace_with_placeholders(
    text: str | None, spans: list[dict] | None
) -> str | None:
    if not spans:
        return None
    parts, cursor = [], 0
    for span in sorted(
        spans, key=lambda span: (span["start"], -span["end"], span["kind"])
    ):
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])

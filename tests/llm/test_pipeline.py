"""Test that each pipeline stage consumes the previous stage's output and handles the cases injected for it."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from corater.llm.corpus import CORPUS_COLUMNS, read_corpus_table
from corater.llm.frames import checkpoint
from tests.comparison import rows
from tests.llm.corpora import random_text, with_conflicting_columns


def write_tables(output_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        schema = to_arrow_schema(
            StructType.fromDDL(", ".join(map(" ".join, CORPUS_COLUMNS[name].items())))
        )
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = {doc_id: random_text(doc_id, 600) for doc_id in range(20)} | {
        20: random_text("long", 40_000),
        None: random_text("no id", 60),
    }
    low_quality = {
        doc_id: random_text(doc_id, 80).replace(" ", "### ") for doc_id in range(30, 45)
    }
    low_quality |= {45: None, 46: "", 47: "brief"}
    duplicates = {
        50: clean[1],
        51: clean[2].replace(" ", "  "),
        52: f"{clean[20]} more",
    }
    unique_prefix = f"{random_text('own', 90)}:"
    item = random_text("item", 15)
    overlapping = {
        60: unique_prefix + clean[3][:400],
        70: f"{random_text('leak', 90)} {item}",
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in (*range(15), *range(30, 42))]
    records = [*(clean | low_quality | duplicates | overlapping).items(), (0, clean[0])]
    data_dir = write_tables(
        tmp_path, documents=records, labels=labels, benchmark=[(1, item), (2, None)]
    )

    docs = input_docs = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents")
    )
    outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_docs.dtypes
        outputs.append(rows(docs, "doc_id", "text"))
    trimmed = {60: unique_prefix}
    assert list(map(dict, outputs)) == [
        clean | duplicates | overlapping,
        clean | overlapping,
        clean | overlapping | trimmed,
        clean | trimmed,
    ]
    assert len(outputs[0]) == len(dict(outputs[0])) + 1 and len(outputs[1]) == len(
        dict(outputs[1])
    )
    assert docs.where("n_chars = length(text)").count() == len(outputs[-1])

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert rows(pieces.where("start = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in outputs[-1]
    ]
    assert rows(corpus_pipeline.run(spark, data_dir)) == rows(pieces)


def test_empty_tables_produce_no_pieces(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(tmp_path))) == []

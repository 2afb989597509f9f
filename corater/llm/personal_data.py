"""Detect personal data (PII) by pattern bootstrapping, based on Snowball (Agichtein and Gravano, 2000).

Identifiers that can be validated by format are the seeds. The context words around each seed and each identifier-like
candidate are patterns, which form a bipartite graph with the distinct values. A pattern whose values are mostly known
is trusted and used to label the rest. The new labels make more patterns trusted, until no new values are found. The
corpus is scanned once; all iterations run on the graph.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    mode,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from corater.llm.corpus import map_texts, select_texts
from corater.llm.frames import checkpoint, checkpoint_with_row_id
from corater.llm.identifiers import (
    IDENTIFIER_KINDS,
    PREFILTER_PATTERN,
    find_mentions,
    normalise,
)
from corater.operators.partitioning import lookup_join

# Confidences are stored as integer millionths so that their sums do not depend on row order.
_CONFIDENCE_SCALE = 1_000_000

_MENTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value": pa.string(),
            "patterns": pa.list_(pa.string()),
        }
    )
)


@dataclass(frozen=True)
class Trust:
    """Thresholds a pattern must meet before it is used to label new values."""

    # Pattern confidence = sum of its distinct values' confidences / (number of distinct values + 1).
    min_confidence: float = 0.8
    # Minimum number of known values the pattern must match.
    min_support: int = 4


def find_personal_data(
    docs: DataFrame, seeds: DataFrame | None = None, trust: Trust = Trust()
) -> DataFrame:
    """Return `doc_id` and the `spans` of personal data in each document's full text, sorted by kind and start.

    Each span has a `kind` and `start` and `end` offsets in code points. `is_proven` is true for a well-formed email
    address, IPv4 address, card number or international phone number. Other spans are mentions of discovered values in
    any context, with the `confidence` and text of the value's best trusted `pattern`; ties go to the pattern that sorts
    last. A discovered value takes the kind of the seeds with the same shape, falling back to the pattern's dominant
    kind. `seeds` optionally supplies additional known identifiers of any kind, as `kind` and `value` columns.

    Null or empty texts have no spans, and cost is linear in text length. Each input row produces one output row, even
    if it is a duplicate or has a null id, but duplicate mentions add no evidence. Seeds containing nulls and extra
    columns are ignored. Empty input produces empty output.
    """
    scanned = map_texts(
        select_texts(docs),
        _scan,
        f"mentions {from_arrow_type(_MENTIONS_TYPE).simpleString()}",
    )
    scanned = checkpoint_with_row_id(scanned, "mentions")
    mentions = scanned.select("row_id", inline("mentions"))
    all_seeds = (
        mentions.select("kind", "value")
        if seeds is None
        else mentions.select("kind", "value").union(_normalize_seeds(seeds))
    )
    all_seeds = checkpoint(
        all_seeds.dropna().groupBy("value").agg(F.min("kind").alias("kind")), "seeds"
    )
    edges = checkpoint(
        mentions.select("value", explode("patterns").alias("pattern")).distinct(),
        "edges",
    )
    discovered = _infer_kind_from_shape(_bootstrap(edges, all_seeds, trust), all_seeds)
    values = all_seeds.withColumn("confidence", lit(_CONFIDENCE_SCALE)).unionByName(
        discovered, allowMissingColumns=True
    )

    inferred = lookup_join(
        mentions.where("kind IS NULL").drop("kind"),
        checkpoint(values, "values"),
        ["value"],
        ["row_id"],
    )
    span = _build_span(
        struct("kind", "start", "end"),
        False,
        col("confidence") / _CONFIDENCE_SCALE,
        col("pattern"),
    )
    inferred = inferred.groupBy("row_id").agg(collect_list(span).alias("added"))
    validated = F.filter("mentions", lambda mention: mention["kind"].isNotNull())
    validated = transform(
        validated,
        lambda mention: _build_span(mention, True, lit(1.0), lit(None).cast("string")),
    )
    joined = scanned.select("row_id", "doc_id", validated.alias("proven")).join(
        inferred, "row_id", "left"
    )
    spans = sort_array(concat("proven", coalesce("added", array())))
    return joined.select(
        "doc_id",
        transform(spans, lambda span: span.dropFields("kind_no")).alias("spans"),
    )


def _scan(strings: pa.Array) -> dict:
    mentions = [()] * len(strings)
    for row_idx in np.flatnonzero(
        pc.match_substring_regex(strings, PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    ):
        mentions[row_idx] = find_mentions(strings[row_idx].as_py())
    return {"mentions": pa.array(mentions, _MENTIONS_TYPE)}


def _normalize_seeds(seeds: DataFrame) -> DataFrame:
    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(map(normalise, batch["value"].to_pylist()), pa.string())
            yield pa.record_batch({"kind": batch["kind"], "value": values})

    return (
        seeds.select("kind", "value")
        .dropna()
        .mapInArrow(normalize_batches, "kind string, value string")
    )


def _bootstrap(edges: DataFrame, seeds: DataFrame, trust: Trust) -> DataFrame:
    """Return `value`, `confidence`, `pattern` and `kind` for the values discovered through trusted patterns.

    Confidences never decrease, so the loop stops once an iteration finds no new values. Seed evidence is aggregated
    once per pattern, and iterations only process patterns that could become trusted and match a non-seed value.
    """
    edges = checkpoint(
        lookup_join(edges, seeds, ["value"], ["pattern"], "left"), "labelled-edges"
    )
    kind_counts = edges.groupBy("pattern", "kind").agg(count("*").alias("n_values"))
    patterns = kind_counts.groupBy("pattern").agg(
        collect_list(struct("kind", "n_values")).alias("kinds"),
        (bool_or(isnull("kind")) & (F.sum("n_values") > trust.min_support)).alias(
            "is_open"
        ),
    )
    patterns = checkpoint(patterns.where("is_open"), "patterns")
    n_seeds = when(isnotnull("kind"), col("n_values")).otherwise(0)
    seed_evidence = patterns.select("pattern", inline("kinds"))
    seed_evidence = seed_evidence.withColumns(
        {"n_known": n_seeds, "weight": n_seeds * _CONFIDENCE_SCALE}
    )
    unlabelled = edges.where("kind IS NULL").select("value", "pattern")
    unlabelled = checkpoint(
        lookup_join(
            unlabelled, patterns.select("pattern"), ["pattern"], ["value"], "left_semi"
        ),
        "unproven",
    )

    evidence, n_discovered = seed_evidence, 0
    while True:
        matches = lookup_join(
            unlabelled,
            checkpoint(_find_trusted_patterns(evidence, trust), "trusted"),
            ["pattern"],
            ["value"],
        )
        best_matches = matches.groupBy("value").agg(
            F.max(struct("confidence", "pattern", "kind")).alias("best")
        )
        discovered = checkpoint(best_matches.select("value", "best.*"), "found")
        if n_discovered == (n_discovered := discovered.count()):
            return discovered
        votes = lookup_join(
            unlabelled, discovered.drop("pattern"), ["value"], ["pattern"]
        )
        evidence = seed_evidence.union(
            votes.selectExpr(
                "pattern", "kind", "0 AS n_values", "1 AS n_known", "confidence"
            )
        )


def _find_trusted_patterns(evidence: DataFrame, trust: Trust) -> DataFrame:
    """Return the patterns that meet the trust thresholds, with their `confidence` and highest-weighted `kind`."""
    sums = [F.sum(name).alias(name) for name in ("n_values", "n_known", "weight")]
    dominant_kind = F.max(struct("weight", "kind"))["kind"].alias("kind")
    scored = (
        evidence.groupBy("pattern", "kind")
        .agg(*sums)
        .groupBy("pattern")
        .agg(dominant_kind, *sums)
    )
    scored = scored.where(col("n_known") >= trust.min_support)
    scored = scored.selectExpr(
        "pattern", "kind", "weight div (n_values + 1) AS confidence"
    )
    return scored.where(
        col("confidence") >= round(trust.min_confidence * _CONFIDENCE_SCALE)
    )


def _infer_kind_from_shape(discovered: DataFrame, seeds: DataFrame) -> DataFrame:
    """Assign each value the most common kind among seeds with the same shape (letter runs, digits, symbols), if any."""
    shape = regexp_replace(regexp_replace("value", "[a-z]+", "a"), "[0-9]", "0").alias(
        "shape"
    )
    kind_by_shape = checkpoint(
        seeds.groupBy(shape).agg(mode("kind", deterministic=True).alias("usual_kind")),
        "shapes",
    )
    joined = lookup_join(
        discovered.select("*", shape), kind_by_shape, ["shape"], ["value"], "left"
    )
    return joined.withColumn("kind", coalesce("usual_kind", "kind")).select(
        *discovered.columns
    )


def _build_span(
    mention: Column, is_proven: bool, confidence: Column, pattern: Column
) -> Column:
    """Build a span struct with a leading `kind_no` sort key. User-defined kinds sort last."""
    kind_no = coalesce(
        nullif(array_position(lit(list(IDENTIFIER_KINDS)), mention["kind"]), lit(0)),
        lit(len(IDENTIFIER_KINDS) + 1),
    )
    return struct(
        kind_no.alias("kind_no"),
        *(mention[name].alias(name) for name in ("kind", "start", "end")),
        lit(is_proven).alias("is_proven"),
        confidence.alias("confidence"),
        pattern.alias("pattern"),
    )

"""Required columns and schema validation for the service's Parquet tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

RATING_TYPES = {"user_id": "bigint", "item_id": "bigint", "rating": "double"}
_LINE_COLUMNS = {"line_no": "bigint", "line": "string"}

TABLE_COLUMNS = {
    "rating_events": {
        "event_id": "bigint",
        **RATING_TYPES,
        "rated_at": "timestamp",
        "received_at": "timestamp",
        "review": "string",
    },
    "rating_changes": {
        "change_id": "bigint",
        **RATING_TYPES,
        "removed": "boolean",
        "changed_at": "timestamp",
        "batch_no": "int",
    },
    "impressions": {
        "impression_id": "bigint",
        "user_id": "bigint",
        "item_id": "bigint",
        "slot": "int",
        "shown_at": "timestamp",
        "opened": "boolean",
    },
    "members": {
        "user_id": "bigint",
        "joined_at": "timestamp",
        "muted_genres": "array<string>",
    },
    "list_requests": {
        "request_id": "bigint",
        "user_id": "bigint",
        "top_k": "int",
        "basket": "array<bigint>",
    },
    "titles": {
        "item_id": "bigint",
        "genres": "array<string>",
        "available": "boolean",
        "featured": "boolean",
    },
    "rating_lines": {"file_name": "string", **_LINE_COLUMNS},
    "catalog_lines": _LINE_COLUMNS,
    "stage_lines": {"folder": "string", **_LINE_COLUMNS},
    "model_lines": {"folder": "string", **_LINE_COLUMNS},
    "orders": {"o_orderkey": "bigint", "o_custkey": "bigint"},
    "lineitem": {"l_orderkey": "bigint", "l_partkey": "bigint"},
}

# Narrower types that can be losslessly upcast to each declared type.
_WIDENS_FROM = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("tinyint", "smallint"),
    "double": ("float", "int"),
}


class SchemaError(ValueError):
    """A required input column is missing or has an incompatible type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `data_dir/name.parquet` and enforce its declared schema."""
    return enforce_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLE_COLUMNS[name]
    )


def table_schema(name: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_COLUMNS[name].items()
    )


def enforce_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select `columns` and cast them to their declared types, or raise a `SchemaError` listing every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in columns.items()
        if actual_types.get(name)
        not in (expected_type, "void", *_WIDENS_FROM.get(expected_type, ()))
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return df.selectExpr(
        *(
            f"CAST({name} AS {expected_type}) AS {name}"
            for name, expected_type in columns.items()
        )
    )

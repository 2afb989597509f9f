"""Convert between Arrow record batches and rows, for the few algorithms that need row-by-row processing."""

from collections import namedtuple
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the batches as a named tuple."""
    for batch in batches:
        record_cls = namedtuple("Record", batch.schema.names)
        yield from map(record_cls, *(column.to_pylist() for column in batch.columns))


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from tuples whose values are in schema field order."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )

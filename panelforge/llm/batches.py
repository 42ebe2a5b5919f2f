"""Run Python text code over Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

ROWS_AT_ONCE = 512
BYTES_AT_ONCE = 1 << 22


def text_parts(
    batch: pa.RecordBatch, text: str, most_rows: int = ROWS_AT_ONCE, most_bytes: int = BYTES_AT_ONCE
) -> Iterator[pa.RecordBatch]:
    """`batch` in parts of up to `most_rows` rows, fewer where texts are long."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
    upto, at = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)), 0
    while at < batch.num_rows:
        before = int(upto[at - 1]) if at else 0
        end = int(np.searchsorted(upto, before + most_bytes, "right"))
        end = min(max(end, at + 1), at + most_rows)
        yield batch.slice(at, end - at)
        at = end


def with_text_columns(
    docs: DataFrame,
    fields: Sequence[T.StructField],
    start: Callable[[], Callable[[list[str | None]], Sequence[Sequence]]],
    text: str = "text",
) -> DataFrame:
    """`docs` plus the columns `fields`, computed from whole texts.

    `start` runs once per task, where it can load a model, and returns a function
    from a list of texts to one list of values per field. Texts are handed over a
    few hundred or a few million bytes at a time, whatever the size of the batch. Columns of `docs` that
    carry the name of a new one are replaced.
    """
    names = {f.name.lower() for f in fields}
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in names])
    types = [to_arrow_type(f.dataType) for f in fields]
    new = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = start()
        for batch in batches:
            for part in text_parts(batch, text):
                values = convert(part.column(part.schema.get_field_index(text)).to_pylist())
                added = [pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, *new])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *fields]))

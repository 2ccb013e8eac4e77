"""Running a function over the texts of a table in small Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 18
SLICE_ROWS = 256


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about 256 KB together; one longer text is a range alone."""
    begin, held = 0, 0
    for row, size in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if row > begin and (held + size > SLICE_BYTES or row - begin >= SLICE_ROWS):
            yield begin, row
            begin, held = row, 0
        held += size
    if begin < len(texts):
        yield begin, len(texts)


def map_texts(
    docs: DataFrame,
    keep: Sequence[str],
    text: str,
    fields: Sequence[StructField],
    compute: Callable[[list[str | None]], list[pa.Array]],
) -> DataFrame:
    """Columns ``keep`` of ``docs`` followed by ``fields``, which ``compute`` makes from a slice of whole texts.

    Only the named columns are read, so other columns of ``docs`` may have any name.
    """
    schema = StructType([*(StructField(c, docs.schema[c].dataType) for c in keep), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(len(keep))):
                part = batch.slice(begin, end - begin)
                made = compute(part.column(len(keep)).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *made], names=schema.names)

    return docs.select(*keep, docs[text].alias("_text")).mapInArrow(run, schema)

"""Apply vectorised functions to the texts of a table, a bounded piece at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text one call of a batch function gets, unless a single text is longer.
PIECE_BYTES = 1 << 19


def pieces(batch: pa.RecordBatch, column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes, and of one row for each 512 bytes of it at most."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = held = 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and (held + size > limit or i - start >= limit >> 9):
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    yield batch.slice(start)


def map_texts(docs: DataFrame, function: Callable[[list, pa.Array], dict], schema: str,
              keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """One output row per document: the columns ``keep`` plus what ``function`` returns.

    ``function`` gets an Arrow array of texts (NULL for a missing one) and
    returns a dict of equally long columns in the order of ``schema``. Only
    ``keep`` and ``text`` are read, so other columns can have any name.
    """
    names = list(keep)
    narrow = docs.select(*[F.col(f"`{c}`") for c in names], F.col(f"`{text}`").cast("string").alias("__text"))
    schema = ", ".join([*(f"`{c}` {narrow.schema[c].dataType.simpleString()}" for c in names), schema])

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "__text"):
                made = function(piece.column("__text"))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(c) for c in names] + [x if isinstance(x, pa.Array) else pa.array(x) for x in made.values()],
                    names=names + list(made))

    return narrow.mapInArrow(run, schema)

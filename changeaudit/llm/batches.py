"""Run a plain function over the texts of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text that a function gets at once, unless a single text is longer.
TEXT_BYTES = 4_000_000

_kept: dict[tuple, object] = {}


def kept(make: Callable, *arguments: Hashable):
    """What ``make`` returns for the arguments, kept by a Python worker until it needs another such object.

    Workers outlive tasks, so tables built for one task serve the next. Only
    one object is kept, as those of several operators wouldn't fit together;
    so it goes before the next one is made.
    """
    wanted = (make, *arguments)
    if wanted not in _kept:
        _kept.clear()
        _kept[wanted] = make(*arguments)
    return _kept[wanted]


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``TEXT_BYTES`` of text, its second column."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = [0, *(np.flatnonzero(np.diff(size // TEXT_BYTES)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:]):
        yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    schema: str,
    function: Callable[[list[str]], Iterable[tuple]],
    keep_text: bool = False,
) -> DataFrame:
    """One output row per row of ``docs``: its id, then what the function returns for its text.

    ``function`` takes a list of texts and returns a tuple for each, in the
    order of the columns that ``schema`` names after the id. Only the id and
    the text reach Python, a batch is worked off in parts of bounded size, and
    a null text is handed over as the empty text. With ``keep_text`` the text
    follows the id in the output, as it was.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    text = f"`{text_column}` string, " if keep_text else ""
    out = f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, {text}{schema}"
    arrow = to_arrow_schema(StructType.fromDDL(out))
    through = 1 + keep_text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch) if batch.num_rows else ():
                columns = zip(*function(pc.fill_null(part.column(1), "").to_pylist()))
                same = [c.cast(f.type) for c, f in zip(part.columns[:through], arrow)]
                results = [pa.array(c, f.type) for c, f in zip(columns, list(arrow)[through:])]
                yield pa.RecordBatch.from_arrays([*same, *results], schema=arrow)

    return rows.mapInArrow(run, out)

"""Running Python over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def map_columns(
    df: DataFrame,
    schema: str | T.StructType,
    compute: Callable[[], Callable[[list[list]], dict[str, object]]],
    rows: int = 256,
) -> DataFrame:
    """Map every row of ``df`` to one row of ``schema``.

    ``compute`` is called once per task and returns a function from the input columns, as
    Python lists of at most ``rows`` values, to the output columns by name.
    """
    out = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = compute()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                made = step([c.to_pylist() for c in part.columns])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[f.name], type=f.type) for f in arrow], schema=arrow
                )

    return df.mapInArrow(run, out)

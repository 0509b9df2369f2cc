"""Row-wise text work in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Rows in one Arrow batch of whole texts.  Texts run to hundreds of kilobytes,
# so the default of 10,000 rows could need gigabytes in a Python worker.
TEXT_ROWS_PER_BATCH = 500


def limit_batches(spark: SparkSession) -> None:
    """Keep the session's Arrow batches small enough for whole texts.

    Only lowers the batch size; a smaller value stays as it is.
    """
    rows = int(spark.conf.get(BATCH_SETTING))
    if rows <= 0 or rows > TEXT_ROWS_PER_BATCH:
        spark.conf.set(BATCH_SETTING, str(TEXT_ROWS_PER_BATCH))


def map_texts(frame: DataFrame, keep: list[str], text: str, fields: list[StructField],
              start: Callable[[], Callable[[str], tuple]]) -> DataFrame:
    """One output row per input row: the columns ``keep`` and what ``start()``'s
    function returns for the text, as ``fields``.

    ``start`` runs once per task and may load models.  A null text is read as
    the empty string.  Other columns of ``frame`` are ignored, so their names
    cannot clash with ``fields``.
    """
    limit_batches(frame.sparkSession)
    schema = StructType([frame.schema[c] for c in keep] + fields)
    arrow = to_arrow_schema(schema)
    kept = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describe = start()
        for batch in batches:
            rows = [describe(t or "") for t in batch.column(kept).to_pylist()]
            columns = list(zip(*rows)) if rows else [()] * len(fields)
            arrays = [batch.column(i).cast(arrow.field(i).type) for i in range(kept)]
            arrays += [pa.array(c, arrow.field(kept + i).type) for i, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return frame.select(*keep, frame[text]).mapInArrow(run, schema)


def filter_texts(frame: DataFrame, text: str, keeps: Callable[[str], bool]) -> DataFrame:
    """The rows, with all their columns, whose text ``keeps`` accepts."""
    limit_batches(frame.sparkSession)
    at = frame.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([keeps(t or "") for t in batch.column(at).to_pylist()],
                                        pa.bool_()))

    return frame.mapInArrow(run, frame.schema)

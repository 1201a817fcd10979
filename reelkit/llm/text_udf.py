"""Arrow UDFs that turn one text into several columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

RESULT = "_text_result"


def with_text_columns(
    rows: DataFrame, column: str | Column, make: Callable[[], Callable], fields: str
) -> DataFrame:
    """``rows`` with the columns of ``fields`` (DDL) computed from ``column``.

    ``make`` runs once per task and returns the function that maps one value
    to a tuple in the order of ``fields``.  Texts are handed over one at a
    time, so a task holds one Arrow batch and one text's results.  Existing
    columns named like a result are replaced.
    """
    schema = T.StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = make()
        for batch in batches:
            yield pa.array([of(value.as_py()) for value in batch], arrow_type)

    # Marked non-deterministic so that filters on the results are not pushed
    # below the UDF, which would run it twice.
    udf = F.arrow_udf(run, schema).asNondeterministic()
    out = rows.withColumn(RESULT, udf(column))
    return out.withColumns({f.name: F.col(RESULT)[f.name] for f in schema}).drop(RESULT)

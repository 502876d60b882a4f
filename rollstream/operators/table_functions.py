"""User functions that SQL calls on whole tables.

``register_selection`` turns a rule over the rows of one group, in order, into a
table function.  SQL says what the groups and the order are::

    SELECT * FROM moved(TABLE(readings) PARTITION BY sensor_id ORDER BY reading_id)

and may join the result with other tables or call the function in a lateral join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def register_selection(
    spark: SparkSession, name: str, keep: Callable[[Row | None, Row], bool], schema: str | T.StructType
) -> None:
    """Register a table function that keeps some rows of its table argument.

    ``keep(last, row)`` decides for each row; ``last`` is the row of its group that
    was kept last, None at first.  Rows come out with the columns of ``schema``."""
    columns = (T._parse_datatype_string(schema) if isinstance(schema, str) else schema).fieldNames()

    class Selection:
        """Spark makes one instance for each group."""

        def __init__(self):
            self.last = None

        def eval(self, row: Row):
            if keep(self.last, row):
                self.last = row
                yield tuple(row[c] for c in columns)

    spark.udtf.register(name, F.udtf(Selection, returnType=schema))

"""Predefined queries over a data directory.

Each takes ``(spark, data_dir)``, reads the Parquet tables it needs from that directory, and returns
a DataFrame. They wrap the operators and jobs with default dates and labels; call those directly to
use other values. Queries that persist tables write to a new directory under
``spark.checkpoint.dir``, never to the data directory.

Where a result can be computed exactly, a ``.sql`` file of the same name next to the query holds a
DuckDB reference implementation, and the tests compare the two.
"""

from datetime import date

# Reference date and default dashboard user for the predefined queries.
AS_OF = date(2025, 4, 16)
HOUSE_USER = "head_office"

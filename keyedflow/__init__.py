"""keyedflow: keyed event processing on Spark.

Reads text lines and sensor readings from files, landing folders or a
message topic; splits, parses, filters, merges and repartitions them; keeps
per-key rolling aggregates that emit one row for every input row; and writes
to text folders, a message topic or a key/value hash.  Every operator is a
plain function from DataFrame to DataFrame, usable with ``df.transform``, and
each order-sensitive operator takes explicit ``order_by`` columns because a
DataFrame has no row order of its own.
"""

from keyedflow.functions.readings import READING_SCHEMA, parse_reading, reading_json
from keyedflow.functions.numbers import strict_int

__all__ = [
    "READING_SCHEMA",
    "parse_reading",
    "reading_json",
    "strict_int",
]

"""Predefined queries. Each takes a session and a directory of input tables and returns a DataFrame.

Their docstrings share these conventions:

- A reading is *valid*, and a line *passes cleaning*, if it has a timestamp, a sensor and at least
  one speed, with all speeds above zero. Null and NaN speeds are invalid. A speed event is *usable*
  if it is also finite.
- Duplicate rows are all counted, unless a query states that it deduplicates them.
- *Windows* are epoch-aligned, start-inclusive and end-exclusive, unless they are anchored. Means
  are in km/h and unrounded, and all speeds have equal weight in a sensor's mean.
- A sensor's speeds are ordered by millisecond, arrival sequence number and index in the reading. A
  speed's *frame* is itself and the preceding speeds that are less than 30 seconds older.

Queries that write output use a new directory under ``spark.checkpoint.dir``; to choose the path,
call the underlying job directly. The ``..._SQL`` constant next to each query is a minimal reference
implementation in DuckDB SQL, which the tests compare the query against.
"""

"""rollstream: keyed analytics on Spark tables and streams.

Operators are plain functions from DataFrame to DataFrame.  The same call
works on a stored table and on a streaming DataFrame wherever the semantics
allow it; rolling (per-record) aggregates pick a cumulative window on tables
and keyed Python state on streams.

Subpackages:

* ``functions`` -- Column builders: tokenisers, record rendering, Kafka value
  decoding and parsing.
* ``operators`` -- tokenising, grouped and rolling aggregates, routing
  (tag, select, connect, union) and user-function wrappers.
* ``sources`` -- text, Kafka, literal and replayed-readings sources.
* ``sinks`` -- text, console, Kafka, hash (Redis), search index
  (Elasticsearch) and JDBC-style upsert sinks.
* ``streaming`` -- per-record keyed state for streams and helpers that run a
  streaming query to completion.
* ``plans`` -- the jobs: word counts and sensor roll-ups end to end.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]

"""stratalog: a Spark-native log-structuring pipeline.

Raw log lines land in an append-only *bronze* table (``raw_logs``) with dense ids
and provenance; each bronze row is then parsed into ``timestamp / level /
service / message`` and appended to the *silver* table (``structured_logs``).
Everything is expressed as Spark DataFrame jobs so that it scales with the
cluster: the regex parser is a native expression, model calls are batched in
``mapInPandas`` tasks, and every report on the two tables is a declarative plan.

Sub-packages:

* ``functions`` - column expressions (white space, regex fields, strict JSON,
  event-time reading, fence stripping).
* ``sources`` - table layout, table reads and appends, landing-file reads.
* ``operators`` - DataFrame-to-DataFrame building blocks (id assignment,
  envelope unwrapping, parsing, model replies, ranking, sketches, graph and
  text-similarity jobs).
* ``plans`` - the jobs and reports, each a function of a session and a folder
  of tables.
* ``streaming`` - Structured Streaming versions of ingest and parse jobs.
"""

__version__ = "0.1.0"

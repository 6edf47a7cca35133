"""tallyflow: text, log, stream and taxi-trip analytics as Spark DataFrame jobs.

The package is organised by layer:

- ``functions``  column expressions (tokenizing, strict parsing, point-in-polygon)
- ``sources``    table schemas and batch/stream readers
- ``operators``  DataFrame -> DataFrame transforms (counts, top-k, cleansing, zones, ...)
- ``streaming``  Structured Streaming pipelines and stateful functions
- ``sinks``      idempotent, restart-safe table writers
- ``plans``      ready-made jobs that read a folder of tables and return a DataFrame
"""

__version__ = "0.1.0"

"""urna: Spark jobs that turn municipal election records into audited panels and models.

Layers:

* ``sources``   - reading the landed tables and raw delimited files, decoding boundaries.
* ``functions`` - column expressions (null tokens, number parsing, composite keys, indicators).
* ``operators`` - generic, skew-aware DataFrame operators (dedup, ranking, group stats,
  ordered lag, size-checked joins, regression on aggregated sufficient statistics).
* ``plans``     - the election jobs composed from the operators: ingest, audit, panel,
  geography, models, race reports and current-state tables.
* ``streaming`` - Structured Streaming ingestion of landing vote rows.
"""

__version__ = "0.1.0"

"""ledgerline: metadata-driven ingestion, data quality and reconciliation on Spark.

Finance tables move from landing files through bronze, silver and gold layers,
steered by rows in control tables (pipeline config, quality rules, lineage
rules, audit log). Every operator here is a plain ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst can push filters to the
scans, prune columns and plan the shuffles; only stages and sources do I/O.

Packages:

- ``functions``: column expressions (fingerprints, text normalising, padding,
  SQL template filling).
- ``operators``: row-level and set-level operators (quality rules, columns,
  de-duplication, hierarchy labelling, watermarks, change feeds, dimension
  history, reconciliation, audit).
- ``sources``: file, table and JDBC readers and writers, and the run workspace.
- ``streaming``: checkpointed incremental stages built on Structured Streaming.
- ``plans``: the named jobs that compose operators over a folder of tables.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]

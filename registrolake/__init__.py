"""Spark jobs that turn raw company-registry records into bronze, silver and gold tables.

The package is organised by role:

* ``functions``  column expressions (null tokens, text cleaning, parsing, codes, stamps)
* ``operators``  DataFrame-to-DataFrame steps (layout, filters, dedup, joins, aggregates)
* ``sources``    readers (raw tables, delimited lines, ZIP members, stored layers, JDBC)
* ``sinks``      writers (monthly append, append-if-absent, checked append, JDBC)
* ``plans``      the layer jobs, the stored warehouse run and the quality reports
* ``streaming``  continuous bronze ingestion with Structured Streaming
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]

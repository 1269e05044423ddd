"""widthwise: fixed-width extract ingestion and curation on Apache Spark.

Landed text lines are framed by record length, decoded under declared layouts
with native column expressions, loaded into typed tables with rejects
quarantined, and curated into type-2 history or latest-state tables, in batch
or as Structured Streaming jobs.
"""

__version__ = "0.1.0"

"""reelsync: relational-to-document denormalization and incremental index sync on Spark.

The library turns a normalized film catalogue (films, people, genres and the two
many-to-many bridges between them) into one nested search document per film,
validates the documents, exports them as bulk index actions and keeps an index
current as the source tables change, in batch or with Structured Streaming.

Layout:
    sources/    declared-schema readers for tables, JDBC and the change feed
    functions/  column expressions (text normalisation, timestamps, JSON documents)
    operators/  DataFrame -> DataFrame building blocks (nesting, validation, changes, ...)
    sinks/      document index, watermark store, quarantine and bulk delivery
    plans/      the named queries and sync jobs over a table folder
    streaming/  change-feed stream readers and the continuous sync
"""

__version__ = "0.1.0"

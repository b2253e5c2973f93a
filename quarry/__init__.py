"""quarry: batch and streaming data jobs for text, tables, event logs and file listings on Spark.

Every job is a composition of the public DataFrame and SQL APIs, so Catalyst plans it and the
work runs on the executors. Sub-packages:

- ``functions``: column expressions (word extraction, path handling, event parsing).
- ``operators``: DataFrame-to-DataFrame building blocks (grouping, top-k, row changes, graphs).
- ``sources``: readers and writers (text files, catalog tables, delimited text, versioned tables).
- ``plans``: the end-to-end jobs, each runnable as ``job(spark, data_dir)`` over a folder of tables.
- ``streaming``: Structured Streaming versions of the jobs that must run incrementally.
"""

__version__ = "0.1.0"

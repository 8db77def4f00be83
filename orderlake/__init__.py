"""orderlake: batch and streaming analytics of retail order feeds on Apache Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst can prune columns, push filters into the Parquet
scan and plan partial aggregation. Only the writers and the end-to-end jobs
trigger Spark actions.
"""

__version__ = "0.1.0"

"""tidemark: hourly weather ingestion and marketing-channel analytics on Apache Spark.

The library is a set of DataFrame -> DataFrame operators (``tidemark.operators``),
column-expression builders (``tidemark.functions``), table readers and writers
(``tidemark.sources``), whole jobs that read a folder of tables
(``tidemark.plans``) and restartable Structured Streaming jobs
(``tidemark.streaming``).  Every city, run, brand and channel is a row of one
DataFrame, so no job loops on the Spark driver.
"""

__version__ = "0.1.0"

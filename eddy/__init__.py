"""eddy: stream and table analytics for a live-streaming shop, built on Spark SQL.

The package is a set of ``DataFrame -> DataFrame`` operators (``eddy.operators``),
column functions (``eddy.functions``), readers and writers (``eddy.sources``),
streaming runners (``eddy.streaming``) and named jobs over the shop's tables
(``eddy.plans``).  Every job is declared with the DataFrame API so that Catalyst
can prune columns, push filters into the Parquet scan and plan the shuffles.
"""

__version__ = "0.1.0"

"""Named jobs over the shop's tables.

Every public job takes ``(spark, base)``, where ``base`` is the folder holding the
tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that also write
output (files, catalog tables, streams) place it below ``spark.checkpoint.dir``.
Where a job's result can be stated in plain SQL, a constant ending in ``_SQL``
beside it states it over views named like the tables; the tests compare the two.
"""

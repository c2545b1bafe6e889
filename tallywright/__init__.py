"""Accounting, data warehousing and reporting on PySpark for businesses that manufacture and sell goods.

Every job is a function ``job(spark, source_dir, ...)`` that returns a DataFrame. ``source_dir`` contains the
operational tables. Jobs that persist data also take ``store_dir``; if it is omitted, they use a new directory
under the session's ``spark.checkpoint.dir``.
"""

__version__ = "0.1.0"

"""Prebuilt jobs over a directory of capture tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write data also take ``output``, a new directory. By default they create one under ``spark.checkpoint.dir``.
"""

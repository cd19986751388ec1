"""Job entry points that run on a folder of raw tables. Each is a function ``(spark, data_dir) -> DataFrame``.

Jobs use the default policy. A job that writes tables puts them in a new folder under
``spark.checkpoint.dir``, then reads the output back and returns it. ``sql/`` contains the equivalent SQL queries.
"""

"""Named queries over a folder of tables.

Every function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame.  Functions that run
a streaming job keep their checkpoints and outputs below the session's
``spark.checkpoint.dir``.
"""

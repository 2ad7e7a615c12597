"""Jobs: read warehouse tables from a folder, compose operators, write results.

Each job function takes ``(spark, root)`` where ``root`` is the warehouse
folder holding the input tables as Parquet. Jobs that write put their output
in a fresh folder under the session's shared folder (``spark.checkpoint.dir``)
and return what they read back.
"""

"""Jobs that run on a directory of input tables.

Each job takes ``(spark, data_dir)`` and returns its result. Jobs that write output also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The files in ``sql``
are independent reference queries in DuckDB SQL; the tests compare job results against them.
"""

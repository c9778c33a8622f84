"""Jobs: ``job(spark, tables_dir, **params) -> DataFrame``.

A job reads its input tables from ``tables_dir`` with explicit schemas, runs the operators and, for
refresh jobs, writes its result below the session's shared job folder before returning it.
"""

"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a ``DataFrame``.

Queries that run a job use dedicated directories under ``spark.checkpoint.dir``. To keep a job's output, call the
job directly from :mod:`driftline.jobs`.
"""

"""Predefined pipelines that run on a directory of Parquet tables.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Plans that persist
data write to a new directory under ``spark.checkpoint.dir``. To choose the output location,
call the underlying job in ``reeldex.jobs`` or ``reeldex.streaming`` directly.
"""

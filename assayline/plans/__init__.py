"""Predefined plans that run on an export: each takes ``(spark, data_dir)`` and returns a DataFrame.

Exports are read-only. A plan that writes tables or checkpoints stores them in ``work_dir``, by
default a new directory under ``spark.checkpoint.dir``. When rerun with the same ``work_dir``, a
streaming plan resumes and processes only the files added to the export since the last run.
"""

"""Runnable jobs. Each takes a SparkSession and a directory of input tables, and returns its result.

Jobs that write output also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. When rerun with the same `output_dir`, a batch job replaces its previously
published output and a streaming job resumes.
"""

"""Jobs over a dataset folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the Parquet tables (``task_usage``,
``task_events``, ``feature_sets``, ``forecasts``, ...).  The functions
compose the operators of :mod:`effcast.operators` into the end-to-end
jobs a data team runs.
"""

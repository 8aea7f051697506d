"""Code that runs inside Python workers travels with the task.

The per-job learners, kernel densities, ADF tests and batch scorers run in
Python workers through ``applyInPandas`` / ``mapInPandas``.  Spark pickles
those functions; by default a function defined in an importable module is
pickled by name, so every executor would need this package installed and
on its path.  Registering the few modules that hold task code "by value"
makes their functions travel as code, so executors need only NumPy and
pandas, whatever folder or node the job runs from.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of an already imported module with their code."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

"""Ship this package's Python functions to executors by value.

Pandas UDFs defined in this package reference helper functions in it.  By
default those are pickled by reference, which needs the package installed on
every executor; pickling the package by value makes the jobs runnable on any
cluster that has PySpark, pandas and NumPy.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_registered = False


def ship_package() -> None:
    global _registered
    if not _registered:
        cloudpickle.register_pickle_by_value(sys.modules["ohlcflow"])
        _registered = True

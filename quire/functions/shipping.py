"""Make the Python functions of a module travel with the job.

Grouped pandas functions run in executor Python workers. Registering their
module for pickling by value ships the function code with each task, so the
workers need pyspark and pandas but not this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_module(name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[name])

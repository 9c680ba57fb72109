"""Make Python code that runs inside Spark tasks portable to any executor.

Modules holding Pandas UDFs or ``mapInPandas`` functions register themselves
here so their functions are pickled by value: executors then need no
installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of the named module by value when sent to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

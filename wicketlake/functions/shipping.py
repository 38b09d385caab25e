"""Allow executors to run the Python helpers without having this package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the module's functions by value instead of by reference when a task uses them."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

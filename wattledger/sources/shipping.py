"""Distribution of this package's Python code to the executors."""

from pyspark import cloudpickle

import wattledger


def register_pickle_by_value() -> None:
    """Serialize this package's functions with the tasks that use them, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(wattledger)

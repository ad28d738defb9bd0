"""Column expressions shared by the operators; all run inside the JVM."""

from types import ModuleType


def ship_by_value(module: ModuleType) -> None:
    """Serialise functions of ``module`` by value when they are sent to Python workers.

    UDF code then runs on executors where this package is not installed.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)

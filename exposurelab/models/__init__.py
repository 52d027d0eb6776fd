"""Models of the download outcome: design matrix, logistic fits, mixed models and checks.

Fits run as Spark aggregations over the model frame: each Newton step is one pass that sums
gradients and curvature on the executors; only fixed-size vectors and matrices reach the
driver, which solves the small linear system.
"""


def _ship_task_code_by_value() -> None:
    """Serialise the vectorised task code of the fits by value.

    Executors then run it without having this package installed; only NumPy and pandas are
    needed there.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    import importlib

    for name in ("exposurelab.models.laplace", "exposurelab.models.checks"):
        cloudpickle.register_pickle_by_value(importlib.import_module(name))


_ship_task_code_by_value()

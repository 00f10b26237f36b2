"""Makes this package's functions usable in Python workers.

Functions run by ``mapInPandas`` are pickled by value, so executors need not
have the package installed or on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done: set[str] = set()


def ship_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` (and its submodules) by value."""
    if module_name in _done:
        return
    module = sys.modules.get(module_name)
    if module is None:
        return
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
    _done.add(module_name)


def ship_package() -> None:
    ship_by_value(__name__.split(".")[0])

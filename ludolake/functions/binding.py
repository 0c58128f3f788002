"""Let-bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, using a single-element array to evaluate ``value`` only once."""
    return transform(array(value), lambda bound: func(bound))[0]

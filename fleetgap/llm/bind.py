"""Naming an intermediate value within one column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it.

    Inside a function over an array, an outer expression would be computed again
    for every element.
    """
    return F.transform(F.array(value), body)[0]

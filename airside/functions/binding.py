"""Let-binding for reusing an expensive subexpression within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a branch or lambda uses it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]

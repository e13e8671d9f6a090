"""Let-binding for column expressions: evaluate a subexpression once and reuse it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Return ``expression(value)`` without inlining ``value`` at every reference.

    The enclosing projection skips whole-stage codegen and is compiled into small methods. This
    benefits wide projections, because the JVM does not JIT-compile methods over 8 KB.
    """
    return F.transform(F.array(value), expression)[0]

"""Reuse of lazily built DataFrames while one building block is put together.

Composed jobs use the same blocks several times (the cleaned table feeds
events, linking and histories), and analysing each plan takes time on Spark's
driver.  Blocks that a block is made of are built once and then forgotten: a
DataFrame keeps the list of files it was made from, so a later call has to
build it anew to see what has landed since.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_LOCAL = threading.local()


def memo(name: str, spark: SparkSession, root: str, build: Callable[[], DataFrame]) -> DataFrame:
    built = getattr(_LOCAL, "built", None)
    outermost = built is None
    if outermost:
        built = _LOCAL.built = {}
    key = (name, id(spark), root.rstrip("/"))
    try:
        if key not in built:
            built[key] = build()
        return built[key]
    finally:
        if outermost:
            _LOCAL.built = None

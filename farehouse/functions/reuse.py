"""Memoization for column expressions, since each step of building one takes several JVM calls."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")


def reused(func: Callable[..., T]) -> Callable[..., T]:
    """Memoize the columns returned by `func`, scoped to the active SparkContext."""

    @lru_cache(maxsize=256)
    def cached_call(_context: SparkContext, *args: Hashable) -> T:
        return func(*args)

    @wraps(func)
    def wrapper(*args: Hashable) -> T:
        return cached_call(SparkContext.getOrCreate(), *args)

    return wrapper

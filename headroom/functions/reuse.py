"""Memoization of column expressions."""

import functools
from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(func: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the expressions that a function builds from column names and constants.

    Every column operation makes several JVM calls, which would add about a second to each
    micro-batch. Expressions are immutable and remain valid for the lifetime of that JVM.
    """
    cached_func = functools.lru_cache(maxsize=256)(lambda _gateway, *args: func(*args))

    @functools.wraps(func)
    def wrapper(*args, **kwargs) -> Built:
        if kwargs or not all(isinstance(arg, Hashable) for arg in args):
            return func(*args, **kwargs)
        return cached_func(SparkContext._gateway, *args)

    return wrapper

"""Cache long lists of column expressions so they are built once per process."""

from collections.abc import Callable, Iterable
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import col

Columns = Iterable[Column | str]


def built_once(build: Callable[[], Columns]) -> Callable[[], tuple[Column, ...]]:
    """Memoize the columns returned by ``build``.

    Each function call and operator in an expression makes several JVM calls, adding up to seconds
    for the models behind one report. Columns are safe to cache because they hold no data and are
    not tied to a session.
    """

    @cache
    @wraps(build)
    def wrapper() -> tuple[Column, ...]:
        return tuple(
            col(column) if isinstance(column, str) else column for column in build()
        )

    return wrapper

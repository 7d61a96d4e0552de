"""General-purpose column expressions."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.schemas import TIMESTAMP

ColumnOrName = Column | str

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return F.transform(F.array(value), body)[0]


def all_not_null(*names: str) -> Column:
    """Return true where all named columns are non-null.

    Unlike `dropna`, this predicate is pushed down to the file scan.
    """
    return reduce(and_, (F.col(name).isNotNull() for name in names))


def floor_to(column: ColumnOrName, step: int) -> Column:
    """Round an integer column down to a multiple of `step`."""
    return as_column(column) - F.pmod(column, F.lit(step))


def floor_div(column: ColumnOrName, divisor: int) -> Column:
    """Floor-divide an integer column. The result is exact even beyond double precision."""
    return F.call_function("div", floor_to(column, divisor), F.lit(divisor))


def digest(schema: StructType) -> Column:
    """Return a null-safe, 32-byte SHA-256 hash of the columns in `schema`.

    Used in shuffles and state stores in place of the full message and its items array.
    """
    values = (
        (
            F.unix_micros(field.name).alias(field.name)
            if field.dataType == TIMESTAMP
            else field.name
        )
        for field in schema
    )
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def latency_quantiles(latency_ms: ColumnOrName) -> list[Column]:
    """Return the `p50_ms`, `p95_ms` and `p99_ms` aggregates, computed from one mergeable sketch."""
    sketch = F.percentile_approx(
        latency_ms, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return [sketch[index].alias(name) for index, name in enumerate(_QUANTILES)]

"""Nested records: flattening structs, exploding child arrays, spreading
arrays into numbered columns, name/value lookups, current records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ingestry.functions.columns import q


def _leaves(schema: StructType, prefix: tuple[str, ...] = ()):
    for f in schema.fields:
        path = prefix + (f.name,)
        if isinstance(f.dataType, StructType):
            yield from _leaves(f.dataType, path)
        else:
            yield path


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Struct fields become top-level columns named by their path joined
    with ``sep``; arrays and maps stay whole.  A NULL struct gives NULL in
    every column below it.  One projection, no data movement."""
    cols = []
    for path in _leaves(df.schema):
        c = q(path[0])
        for part in path[1:]:
            c = c.getField(part)
        cols.append(c.alias(sep.join(path)))
    return df.select(*cols)


def explode_with_parent(df: DataFrame, array_col: str, parent_cols: dict[str, Column]) -> DataFrame:
    """One row per element of ``array_col`` with the element's fields and
    chosen parent fields (named by the dict keys); parents with NULL or
    empty arrays give no rows."""
    return df.select(*[c.alias(n) for n, c in parent_cols.items()], F.inline(q(array_col)))


def widen_array(arr: Column, width: int, field=None, name: str = "item_{i}") -> list[Column]:
    """Columns ``name.format(i=1..width)`` holding element i (by array
    position) or its ``field``; NULL past the end."""
    out = []
    for i in range(width):
        e = F.get(arr, i)
        if field is not None:
            for part in (field if isinstance(field, (list, tuple)) else [field]):
                e = e.getField(part)
        out.append(e.alias(name.format(i=i + 1)))
    return out


def max_array_size(df: DataFrame, arr: Column) -> int:
    """Length of the longest array (0 when none); one small aggregate."""
    v = df.agg(F.max(F.size(arr))).first()[0]
    return max(int(v or 0), 0)


def lookup_by_name(arr: Column, name: str, name_field: str = "name",
                   value_field: str = "value") -> Column:
    """Value of the first ``{name, value}`` element whose name equals
    ``name`` exactly; NULL when the list is NULL or lacks it."""
    hit = F.filter(arr, lambda x: x[name_field] == F.lit(name))
    return F.get(hit, 0)[value_field]


def current_records(df: DataFrame, key: str, order: Sequence[tuple[Column, bool]]) -> DataFrame:
    """One row per ``key``: the first row by ``order`` (pairs of column and
    ascending flag; descending columns must be numeric or timestamps).

    Written as ``min(struct(order..., row))`` per key -- an aggregate with a
    map-side partial step -- so a key with a huge number of rows is reduced
    inside each task before anything is shuffled, unlike a window sort.
    """
    ranks = []
    for i, (c, asc) in enumerate(order):
        if asc:
            ranks.append(c.alias(f"o{i}"))
        else:
            ranks.append((-_micros(c) if _is_ts(df, c) else -c).alias(f"o{i}"))
    row = F.struct(*[q(c) for c in df.columns])
    best = df.groupBy(q(key).alias("__key")).agg(F.min(F.struct(*ranks, row.alias("r"))).alias("__b"))
    return best.select("__b.r.*")


def _micros(c: Column) -> Column:
    """Microseconds since 1970 of a timestamp, without any zone shift."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            c.cast("timestamp_ntz"))


def _is_ts(df: DataFrame, c: Column) -> bool:
    from pyspark.sql.types import TimestampNTZType, TimestampType
    t = df.select(c).schema.fields[0].dataType
    return isinstance(t, (TimestampType, TimestampNTZType))

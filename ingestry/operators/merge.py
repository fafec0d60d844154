"""Merging one batch into a target table.

With target ``T`` and batch ``B`` every merge computes
``(T minus deleted rows) UNION ALL B``; the merges differ only in which rows
are deleted.  Whole rows are replaced, the batch is not de-duplicated, and a
NULL key or date never matches anything.  When a tenant is given the delete
only touches target rows of that tenant or with a NULL tenant.

Deletes are written as anti joins or as ``NOT coalesce(cond, false)``
filters so that rows whose condition is NULL survive, as SQL ``DELETE``
leaves them.  Range bounds are taken from the batch in one small aggregate
and inlined as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestry.functions.columns import q

TENANT = "tenant_id"


@dataclass(frozen=True)
class MergeSpec:
    """Which rows a load replaces.

    kind is one of 'upsert_by_key', 'replace_date_range',
    'replace_range_and_keys', 'replace_by_value_sets' (see the functions of
    the same names).  ``keys`` are the id columns, ``date_col`` the range
    column, ``value_cols`` the columns of a value-set replace.
    """

    kind: str
    keys: tuple[str, ...] = ()
    date_col: str | None = None
    value_cols: tuple[str, ...] = ()
    tenant: str | None = None
    bounds: tuple | None = None
    extra: dict = field(default_factory=dict)


def tenant_scope(tenant: str | None, col: str = TENANT) -> Column:
    """True for target rows a load of ``tenant`` may delete."""
    if tenant is None:
        return F.lit(True)
    return (q(col) == F.lit(tenant)) | q(col).isNull()


def batch_bounds(batch: DataFrame, date_col: str) -> tuple:
    """(lo, hi): minimum and maximum non-NULL value of the date column
    found in the batch; (None, None) when there is none."""
    row = batch.agg(F.min(q(date_col)).alias("lo"),
                    F.max(q(date_col)).alias("hi")).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def bounds_by_group(batch: DataFrame, group_cols: Sequence[str],
                    date_col: str) -> DataFrame:
    """Minimum, maximum and row count of a date column per group."""
    return batch.groupBy(*[q(c) for c in group_cols]).agg(
        F.min(q(date_col)).alias("lo"), F.max(q(date_col)).alias("hi"),
        F.count(F.lit(1)).alias("rows"))


def _append(remaining: DataFrame, batch: DataFrame) -> DataFrame:
    return remaining.unionByName(batch.select(*[q(c) for c in remaining.columns]))


def delete_by_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                   tenant: str | None = None) -> DataFrame:
    """Target rows whose key tuple is not in the batch (within scope)."""
    keys = list(keys)
    bk = (batch.select(*[q(k) for k in keys])
          .where(F.lit(True) if not keys else
                 F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
          .distinct())
    bk = bk.toDF(*[f"__k{i}" for i in range(len(keys))])
    cond = None
    for i, k in enumerate(keys):
        c = target[f"`{k}`"] == bk[f"__k{i}"]
        cond = c if cond is None else cond & c
    if tenant is not None:
        cond = cond & ((target[TENANT] == F.lit(tenant)) | target[TENANT].isNull())
    return target.join(bk, cond, "left_anti")


def delete_by_range(target: DataFrame, date_col: str, lo, hi,
                    tenant: str | None = None) -> DataFrame:
    """Target rows outside [lo, hi] on the date column, or out of scope.
    NULL dates and NULL bounds never match."""
    if lo is None or hi is None:
        return target
    hit = q(date_col).between(F.lit(lo), F.lit(hi)) & tenant_scope(tenant)
    return target.where(~F.coalesce(hit, F.lit(False)))


def delete_by_value_sets(target: DataFrame, batch: DataFrame,
                         cols: Sequence[str], tenant: str | None = None) -> DataFrame:
    """Target rows not matched on every column separately: a row goes when
    each of its values occurs somewhere in the batch's column of that name
    (a cross product of the value sets, not a tuple match)."""
    out = target
    flags = []
    for i, c in enumerate(cols):
        flag = f"__seen{i}"
        vals = (batch.select(q(c).alias(f"__v{i}")).where(F.col(f"__v{i}").isNotNull())
                .distinct().withColumn(flag, F.lit(True)))
        out = out.join(vals, out[f"`{c}`"] == vals[f"__v{i}"], "left").drop(f"__v{i}")
        flags.append(F.col(flag))
    hit = F.lit(True)
    for f_ in flags:
        hit = hit & F.coalesce(f_, F.lit(False))
    hit = hit & F.coalesce(tenant_scope(tenant), F.lit(False))
    return out.where(~hit).drop(*[f"__seen{i}" for i in range(len(cols))])


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str] | str,
                  tenant: str | None = None) -> DataFrame:
    """Replace target rows whose key (one column or a tuple) is in the
    batch, then add the batch."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _append(delete_by_keys(target, batch, keys, tenant), batch)


def upsert_by_composite_key(target: DataFrame, batch: DataFrame,
                            keys: Sequence[str], tenant: str | None = None) -> DataFrame:
    """Same as :func:`upsert_by_key`, matching all key columns together."""
    return upsert_by_key(target, batch, list(keys), tenant)


def replace_date_range(target: DataFrame, batch: DataFrame, date_col: str,
                       tenant: str | None = None, bounds: tuple | None = None) -> DataFrame:
    """Replace target rows with ``lo <= date <= hi``, keys ignored.
    ``lo``/``hi`` come from the batch unless given."""
    lo, hi = bounds if bounds is not None else batch_bounds(batch, date_col)
    return _append(delete_by_range(target, date_col, lo, hi, tenant), batch)


def replace_range_and_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str] | str,
                           date_col: str, tenant: str | None = None,
                           bounds: tuple | None = None) -> DataFrame:
    """Replace target rows in the batch's date range or with a batch key:
    catches rows removed at the source and rows whose date moved."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    lo, hi = bounds if bounds is not None else batch_bounds(batch, date_col)
    kept = delete_by_range(target, date_col, lo, hi, tenant)
    kept = delete_by_keys(kept, batch, keys, tenant)
    return _append(kept, batch)


def replace_by_value_sets(target: DataFrame, batch: DataFrame, cols: Sequence[str],
                          tenant: str | None = None) -> DataFrame:
    """Replace target rows whose columns each hold a value seen in the
    batch, then add the batch."""
    return _append(delete_by_value_sets(target, batch, list(cols), tenant), batch)


def apply_merge(target: DataFrame, batch: DataFrame, spec: MergeSpec) -> DataFrame:
    """Dispatch on ``spec.kind``."""
    if spec.kind == "upsert_by_key":
        return upsert_by_key(target, batch, spec.keys, spec.tenant)
    if spec.kind == "replace_date_range":
        return replace_date_range(target, batch, spec.date_col, spec.tenant, spec.bounds)
    if spec.kind == "replace_range_and_keys":
        return replace_range_and_keys(target, batch, spec.keys, spec.date_col,
                                      spec.tenant, spec.bounds)
    if spec.kind == "replace_by_value_sets":
        return replace_by_value_sets(target, batch, spec.value_cols, spec.tenant)
    raise ValueError(f"unknown merge kind {spec.kind!r}")


def update_on_conflict(target: DataFrame, batch: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Update matched target rows in place and insert new keys.

    Columns the batch carries overwrite the stored value (a batch NULL
    wins); target-only columns keep theirs, and inserted rows get NULL in
    them.  Batch keys must be unique.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    shared = [c for c in target.columns if c in batch.columns and c not in keys]
    b = batch.select(*[q(k) for k in keys],
                     *[q(c).alias(f"__b_{c}") for c in shared],
                     F.lit(True).alias("__in_batch"))
    t = target.select(*[q(c) for c in target.columns])
    j = t.join(b, on=keys, how="full_outer")
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(q(c))
        elif c in shared:
            cols.append(F.when(F.col("__in_batch"), F.col(f"`__b_{c}`"))
                        .otherwise(q(c)).alias(c))
        else:
            cols.append(q(c))
    return j.select(*cols)


def union_by_name(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack two frames by column name, NULL where one side lacks a column."""
    return a.unionByName(b, allowMissingColumns=True)


def latest_rows(df: DataFrame, n: int, order: Sequence[Column],
                rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based rank.

    ``limit`` after ``orderBy`` plans as a top-k: each partition keeps its
    own best ``n`` and only those are merged.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias(rank_col), *[q(c) for c in df.columns])

"""Column-level table rules: stamping, conforming, renaming, id repair."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, DoubleType, FloatType,
                               IntegralType, MapType, StringType, StructType)

AUDIT_COLUMN = "_etl_update_datetime_utc"

# The ten money columns of the jobs report that get a "jobs_" prefix.
JOBS_MONEY_COLUMNS = (
    "subtotal", "total", "payments", "po_by_bill_costs",
    "estimate_sales_subtotal", "estimate_sales_installed", "total_costs",
    "total_revenue", "gross_margin", "gross_margin_pct",
)


def q(name: str) -> Column:
    """A column by its exact name; names may hold spaces and dots."""
    return F.col(f"`{name}`")


def prefixed_name(name: str, prefix: str = "jobs_",
                  names: Iterable[str] = JOBS_MONEY_COLUMNS) -> str:
    return prefix + name if name in set(names) else name


def prefix_columns(df: DataFrame, prefix: str = "jobs_",
                   names: Iterable[str] = JOBS_MONEY_COLUMNS) -> DataFrame:
    """Prefix the named columns where present; others keep their names."""
    wanted = set(names)
    return df.withColumnsRenamed(
        {c: prefix + c for c in df.columns if c in wanted})


def prefixed_name_col(c: Column, prefix: str = "jobs_",
                      names: Iterable[str] = JOBS_MONEY_COLUMNS) -> Column:
    return F.when(c.isin(list(names)), F.concat(F.lit(prefix), c)).otherwise(c)


def sort_columns(df: DataFrame) -> DataFrame:
    """Columns in ascending code-point order of their names."""
    return df.select(*[q(c) for c in sorted(df.columns)])


def stamp_batch(df: DataFrame, constants: Mapping[str, str] | None = None,
                tenant_id: str | None = None,
                load_time: Column | None = None) -> DataFrame:
    """Set spec constants (overwriting same-named columns), the tenant and
    the load time, which is added as the last column."""
    out = df
    if constants:
        out = out.withColumns({k: F.lit(v) for k, v in constants.items()})
    if tenant_id is not None:
        out = out.withColumn("tenant_id", F.lit(tenant_id))
    if load_time is not None:
        out = out.drop(AUDIT_COLUMN).withColumn(AUDIT_COLUMN, load_time)
    return out


def _cast(c: Column, src: DataType, dst: DataType) -> Column:
    if src == dst:
        return c
    if isinstance(dst, IntegralType) and isinstance(src, (DoubleType, FloatType)):
        # PostgreSQL rounds doubles stored into integers; Spark truncates.
        return F.rint(c).cast(dst)
    if isinstance(dst, IntegralType) and isinstance(src, StringType):
        # '1.0' cannot be cast to bigint directly; go through decimal.
        return F.rint(c.cast("decimal(38,6)")).cast(dst)
    return c.cast(dst)


def conform_to_schema(batch: DataFrame, target: StructType,
                      mode: str = "shared", keep: Sequence[str] = ()) -> DataFrame:
    """Cast the batch to the target's columns and types, by name.

    Extra batch columns are dropped.  In 'shared' mode a target column the
    batch lacks is NULL; in 'strict' mode it is an error, raised before
    anything is written.  Columns named in ``keep`` ride along at the end.
    """
    have = {f.name: f.dataType for f in batch.schema.fields}
    missing = [f.name for f in target.fields if f.name not in have]
    if mode == "strict" and missing:
        raise ValueError(f"batch lacks target columns: {missing}")
    if mode not in ("shared", "strict"):
        raise ValueError(f"unknown conform mode {mode!r}")
    cols = []
    for f in target.fields:
        if f.name in have:
            cols.append(_cast(q(f.name), have[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return batch.select(*cols, *[q(k) for k in keep])


def fill_null_ids(df: DataFrame, id_columns: Iterable[str]) -> DataFrame:
    """NULL ids become 0 and values are truncated to integers, for the id
    columns that are present."""
    present = [c for c in id_columns if c in df.columns]
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for c in present:
        target = types[c] if isinstance(types[c], IntegralType) else "bigint"
        out[c] = F.coalesce(q(c), F.lit(0)).cast(target)
    return df.withColumns(out)


def drop_columns_deep(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named top-level columns together with any flattened
    children ('name.x', 'name_x' style paths)."""
    names = list(names)

    def gone(col: str) -> bool:
        return any(col == n or col.startswith(n + ".") or col.startswith(n + "_")
                   for n in names)

    return df.select(*[q(c) for c in df.columns if not gone(c)])


# National identifiers never stored.
SENSITIVE_COLUMNS = ("social_security", "national_id_numbers")


def drop_sensitive_columns(df: DataFrame,
                           names: Iterable[str] = SENSITIVE_COLUMNS) -> DataFrame:
    return drop_columns_deep(df, names)


def is_nested(dt: DataType) -> bool:
    return isinstance(dt, (StructType, ArrayType, MapType))

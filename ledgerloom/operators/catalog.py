"""Catalog rules: stored types, per-table column lists and the defects that stop a load."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DateType, DecimalType, StringType, StructField, StructType, TimestampNTZType,
)

from ledgerloom.functions import types as T
from ledgerloom.sources.catalog import strip_leading


def resolve_types(scanned: DataFrame) -> DataFrame:
    """Scanned catalog rows with their resolved stored type."""
    return scanned.select(
        "line_no", "table_name", "column_name", "data_type",
        T.resolve_type(F.col("data_type")).alias("resolved_type"),
    )


def resolve_catalog_types(catalog: DataFrame) -> DataFrame:
    """Catalog rows with names cleaned as by the scan, the declared type exactly as written
    in the catalog, and its resolved stored type."""
    return catalog.select(
        F.col("line_no").cast("int").alias("line_no"),
        strip_leading(F.col("table_name")).alias("table_name"),
        strip_leading(F.col("column_name")).alias("column_name"),
        F.col("data_type"),
        T.resolve_type(F.col("data_type")).alias("resolved_type"),
    )


def table_columns(scanned: DataFrame) -> DataFrame:
    """One row per table: column names and resolved types in line order."""
    typed = resolve_types(scanned).where(F.col("table_name").isNotNull())
    ordered = typed.groupBy("table_name").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "column_name", "resolved_type"))).alias("cols")
    )
    return ordered.select(
        "table_name",
        F.transform("cols", lambda c: c["column_name"]).alias("columns"),
        F.transform("cols", lambda c: c["resolved_type"]).alias("types"),
        F.size("cols").cast("int").alias("n_columns"),
    )


def catalog_check(scanned: DataFrame) -> DataFrame:
    """Catalog rows that must stop a load, one row per (row, problem)."""
    p, s = T.declared_precision_scale(F.col("data_type"))
    base = scanned.select("line_no", "table_name", "column_name", p.alias("p"), s.alias("s"))
    by_name = Window.partitionBy("table_name", "column_name").orderBy("line_no")
    by_folded = Window.partitionBy("table_name", F.lower("column_name")).orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = base.select(
        "line_no", "table_name", "column_name",
        F.array_compact(F.array(
            F.when(F.col("p") > T.MAX_PRECISION, F.lit("precision_over_38")),
            F.when(F.col("s") > F.col("p"), F.lit("scale_over_precision")),
            F.when(F.col("table_name").isNull() | F.col("column_name").isNull(), F.lit("missing_name")),
            F.when(
                F.col("table_name").isNotNull() & F.col("column_name").isNotNull()
                & (F.row_number().over(by_name) > 1),
                F.lit("duplicate_column"),
            ),
            F.when(
                F.col("table_name").isNotNull() & F.col("column_name").isNotNull()
                & F.exists(F.collect_list("column_name").over(by_folded), lambda x: x != F.col("column_name")),
                F.lit("case_collision"),
            ),
        )).alias("problems"),
    )
    return flagged.select(
        "line_no", "table_name", "column_name", F.explode("problems").alias("problem")
    )


@dataclass(frozen=True)
class TableDef:
    """A catalog table as the loader needs it on the driver: names and resolved types."""

    name: str
    columns: tuple[str, ...]
    types: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, spark_type(t), True) for c, t in zip(self.columns, self.types)])

    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t.upper()}" for c, t in zip(self.columns, self.types))


def spark_type(type_name: str) -> DataType:
    """Spark type of a resolved type name."""
    if type_name == "string":
        return StringType()
    if type_name == "date":
        return DateType()
    if type_name == "timestamp_ntz":
        return TimestampNTZType()
    m = re.match(r"^decimal\((\d+),(\d+)\)$", type_name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unsupported resolved type {type_name!r}")


def tables_frame(spark, defs: list[TableDef]) -> DataFrame:
    """The catalog tables as a small literal DataFrame ``(table_name, columns, types)``."""
    return spark.createDataFrame(
        [(d.name, list(d.columns), list(d.types)) for d in defs],
        "table_name string, columns array<string>, types array<string>",
    )


class CatalogError(ValueError):
    pass


def table_defs(scanned: DataFrame, check: bool = True) -> list[TableDef]:
    """Catalog tables collected to the driver.

    Creating and writing a table takes its column list on the driver.  With ``check`` (required before creating or loading tables) any catalog
    defect stops the job; without it, as for read-only inspection of received files, the
    tables are taken as declared.
    """
    problems = catalog_check(scanned).collect() if check else []
    if problems:
        listed = ", ".join(f"line {r.line_no}: {r.problem}" for r in problems)
        raise CatalogError(f"catalog is not loadable: {listed}")
    defs = []
    for r in table_columns(scanned).orderBy("table_name").collect():
        defs.append(TableDef(r.table_name, tuple(r.columns), tuple(r.types)))
    lowered = {}
    for d in defs if check else []:
        if d.name.lower() in lowered:
            raise CatalogError(f"table names {lowered[d.name.lower()]!r} and {d.name!r} differ only by case")
        lowered[d.name.lower()] = d.name
    return defs


RESOLVE_TYPES_SQL = r"""
WITH s AS (
  SELECT line_no,
         NULLIF(regexp_replace(table_name, '^[ \t]+', ''), '') AS table_name,
         NULLIF(regexp_replace(column_name, '^[ \t]+', ''), '') AS column_name,
         NULLIF(regexp_replace(data_type, '^[ \t]+', ''), '') AS data_type,
         data_type AS raw_type
  FROM catalog_columns),
t AS (SELECT *, lower(regexp_replace(COALESCE(data_type, ''), '^\s+|\s+$', '', 'g')) AS n FROM s)
SELECT line_no, table_name, column_name, raw_type AS data_type,
       CASE
         WHEN starts_with(n, 'numeric') AND regexp_matches(n, 'numeric\((\d+)\s*,\s*(\d+)\)')
           THEN 'decimal(' || CAST(CAST(regexp_extract(n, 'numeric\((\d+)\s*,\s*(\d+)\)', 1) AS HUGEINT) AS VARCHAR)
                || ',' || CAST(CAST(regexp_extract(n, 'numeric\((\d+)\s*,\s*(\d+)\)', 2) AS HUGEINT) AS VARCHAR) || ')'
         WHEN starts_with(n, 'numeric') THEN 'decimal(38,6)'
         WHEN contains(n, 'varchar') OR contains(n, 'text') THEN 'string'
         WHEN contains(n, 'date') THEN 'date'
         WHEN contains(n, 'timestamp') THEN 'timestamp_ntz'
         ELSE 'string'
       END AS resolved_type
FROM t
"""

CATALOG_SCAN_SQL = r"""
SELECT line_no,
       NULLIF(regexp_replace(table_schema, '^[ \t]+', ''), '') AS table_schema,
       NULLIF(regexp_replace(table_name, '^[ \t]+', ''), '') AS table_name,
       NULLIF(regexp_replace(ordinal_position, '^[ \t]+', ''), '') AS ordinal_position,
       NULLIF(regexp_replace(column_name, '^[ \t]+', ''), '') AS column_name,
       NULLIF(regexp_replace(data_type, '^[ \t]+', ''), '') AS data_type
FROM catalog_columns
"""

CATALOG_TABLE_COLUMNS_SQL = (
    "WITH r AS (" + RESOLVE_TYPES_SQL + """)
SELECT table_name,
       list(column_name ORDER BY line_no) AS columns,
       list(resolved_type ORDER BY line_no) AS types,
       CAST(COUNT(*) AS INTEGER) AS n_columns
FROM r WHERE table_name IS NOT NULL
GROUP BY table_name
"""
)

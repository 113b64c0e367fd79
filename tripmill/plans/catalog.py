"""Catalog management: databases, raw tables registered over files in place,
schema discovery and evolution, and partition discovery.

Raw files are never moved or rewritten. A folder whose files agree on column
types is registered as an external Parquet table. When files disagree on a
type (an int column that later arrives as bigint, a bigint that becomes
double), Spark's Parquet reader cannot read the narrower files under the wider
type, so the catalog entry becomes a view: one scan per group of files sharing
a schema, each cast to the merged schema and combined by ``UNION ALL``.
Deprecated columns (kept although no file has them) carry the column comment
``deprecated`` and read as NULL.
"""

from __future__ import annotations

import os
from collections import OrderedDict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmill import schema as S
from tripmill.operators import clean as C
from tripmill.sources import files as FS

LOCATION_PROP = "tripmill.location"
DEPRECATED = "deprecated"
_WIDTH = {name: i for i, name in enumerate(S.NUMERIC_WIDENING)}


def create_database(spark: SparkSession, name: str, comment: str = "") -> None:
    """Create a namespace; safe to repeat."""
    text = comment.replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} COMMENT '{text}'")


# --------------------------------------------------------------- schema merge
def wider(a: T.DataType, b: T.DataType) -> T.DataType:
    """The wider of two column types along int -> bigint -> double."""
    if a == b:
        return a
    sa, sb = a.simpleString(), b.simpleString()
    if sa in _WIDTH and sb in _WIDTH:
        return a if _WIDTH[sa] >= _WIDTH[sb] else b
    raise TypeError(f"incompatible column types {sa} and {sb}")


def lower_fields(schema: T.StructType) -> "OrderedDict[str, tuple[str, T.DataType]]":
    """Lower-cased name -> (stored name, type); names differing only in case are one column."""
    out: OrderedDict[str, tuple[str, T.DataType]] = OrderedDict()
    for f in schema.fields:
        key = f.name.lower()
        if key in out:
            out[key] = (out[key][0], wider(out[key][1], f.dataType))
        else:
            out[key] = (f.name, f.dataType)
    return out


def merge_schemas(schemas: Sequence[T.StructType], base: T.StructType | None = None) -> T.StructType:
    """Union of columns by lower-cased name, first-seen order, types widened."""
    merged: OrderedDict[str, T.DataType] = OrderedDict()
    for sch in ([base] if base is not None else []) + list(schemas):
        for key, (_, dtype) in lower_fields(sch).items():
            merged[key] = wider(merged[key], dtype) if key in merged else dtype
    return T.StructType([T.StructField(k, t, True) for k, t in merged.items()])


def infer_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType:
    """Merged, lower-cased schema of every data file under ``path``."""
    paths = FS.data_files(spark, path) if fmt == "parquet" else [path]
    return merge_schemas(list(FS.file_schemas(spark, paths, fmt).values()))


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """(position, column_name, data_type) for a schema."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


# --------------------------------------------------------------- definitions
@dataclass
class FolderLayout:
    """What a folder of raw files holds, file by file."""
    location: str
    schemas: dict[str, T.StructType] = field(default_factory=dict)

    def groups(self) -> list[tuple[str, list[str], T.StructType]]:
        """Files grouped by stored schema: their common folder, their paths below it, the schema."""
        by_schema: dict[str, tuple[list[str], T.StructType]] = {}
        for path, sch in sorted(self.schemas.items()):
            by_schema.setdefault(sch.json(), ([], sch))[0].append(path)
        out = []
        for paths, sch in by_schema.values():
            folder = os.path.commonprefix([p.rsplit("/", 1)[0] + "/" for p in paths]).rsplit("/", 1)[0]
            out.append((folder, [p[len(folder) + 1:] for p in paths], sch))
        return out

    def column_keys(self) -> set[str]:
        return {k for sch in self.schemas.values() for k in lower_fields(sch)}


def scan_layout(spark: SparkSession, location: str) -> FolderLayout:
    paths = FS.data_files(spark, location)
    return FolderLayout(location, FS.file_schemas(spark, paths))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _column_ddl(schema: T.StructType, deprecated: set[str]) -> str:
    parts = []
    for f in schema.fields:
        comment = f" COMMENT '{DEPRECATED}'" if f.name in deprecated else ""
        parts.append(f"{_q(f.name)} {f.dataType.simpleString()}{comment}")
    return ", ".join(parts)


def _group_select(folder: str, names: list[str], stored: T.StructType, target: T.StructType) -> str:
    have = lower_fields(stored)
    cols = []
    for f in target.fields:
        hit = have.get(f.name)
        if hit is None:
            cols.append(f"CAST(NULL AS {f.dataType.simpleString()}) AS {_q(f.name)}")
        elif hit[1] == f.dataType:
            cols.append(f"{_q(hit[0])} AS {_q(f.name)}")
        else:
            cols.append(f"CAST({_q(hit[0])} AS {f.dataType.simpleString()}) AS {_q(f.name)}")
    glob = f"{folder}/{{{','.join(names)}}}" if len(names) > 1 else f"{folder}/{names[0]}"
    return f"SELECT {', '.join(cols)} FROM parquet.`{glob}`"


def define_over_files(spark: SparkSession, name: str, layout: FolderLayout, schema: T.StructType,
                      deprecated: set[str] | None = None) -> None:
    """(Re)define ``name`` over the files of ``layout`` under ``schema``.

    External Parquet table when no file needs a type change, otherwise a view
    over per-schema file groups. Either way the files stay where they are.
    """
    deprecated = deprecated or set()
    needs_cast = any(
        key in lower_fields(sch) and lower_fields(sch)[key][1] != f.dataType
        for sch in layout.schemas.values() for f in schema.fields for key in [f.name])
    _drop_entry(spark, name)
    props = f"TBLPROPERTIES ('{LOCATION_PROP}' = '{layout.location}')"
    if not needs_cast or not layout.schemas:
        spark.sql(f"CREATE TABLE {name} ({_column_ddl(schema, deprecated)}) USING parquet "
                  "OPTIONS (recursiveFileLookup 'true', pathGlobFilter '*.parquet') "
                  f"LOCATION '{layout.location}' {props}")
        return
    selects = [_group_select(folder, names, sch, schema) for folder, names, sch in layout.groups()]
    cols = ", ".join(f"{_q(f.name)}" + (f" COMMENT '{DEPRECATED}'" if f.name in deprecated else "")
                     for f in schema.fields)
    spark.sql(f"CREATE VIEW {name} ({cols}) {props} AS " + " UNION ALL ".join(selects))


def _drop_entry(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Type'").collect()
        if kind and kind[0].data_type.strip().upper() == "VIEW":
            spark.sql(f"DROP VIEW IF EXISTS {name}")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def location_of(spark: SparkSession, name: str) -> str:
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if LOCATION_PROP in props:
        return props[LOCATION_PROP]
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0].data_type


def table_schema(spark: SparkSession, name: str) -> T.StructType:
    return spark.table(name).schema


def deprecated_columns(spark: SparkSession, name: str) -> set[str]:
    return {c.name for c in spark.catalog.listColumns(name) if (c.description or "") == DEPRECATED}


# --------------------------------------------------------------- user calls
def register_table(spark: SparkSession, path: str, database: str = "taxi_raw", prefix: str = "raw_") -> str:
    """Register the files under ``path`` in place as ``<database>.<prefix><last segment>``.

    The schema is inferred from the files, names lower-cased. Registering again
    replaces the definition, so there is still one table.
    """
    name = f"{database}.{prefix}{path.rstrip('/').rsplit('/', 1)[-1]}"
    return register_path(spark, path, name)


def register_path(spark: SparkSession, path: str, name: str) -> str:
    """Register the files under ``path`` (a folder or one file) in place as ``name``."""
    layout = scan_layout(spark, path)
    define_over_files(spark, name, layout, merge_schemas(list(layout.schemas.values())))
    return name


def evolve_schema(spark: SparkSession, name: str, new_paths: Sequence[str]) -> DataFrame:
    """Apply the columns that new files add or widen to a registered table.

    Returns one row per change: (column_name, change, old_type, new_type). The
    table is then redefined over every file in its folder under the new schema.
    """
    current = table_schema(spark, name)
    incoming = merge_schemas(list(FS.file_schemas(spark, list(new_paths)).values()))
    old = {f.name.lower(): f.dataType for f in current.fields}
    changes = []
    for f in incoming.fields:
        if f.name not in old:
            changes.append((f.name, "added", None, f.dataType.simpleString()))
        elif wider(old[f.name], f.dataType) != old[f.name]:
            changes.append((f.name, "type_changed", old[f.name].simpleString(),
                            wider(old[f.name], f.dataType).simpleString()))
    merged = merge_schemas([incoming], base=T.StructType(
        [T.StructField(f.name.lower(), f.dataType) for f in current.fields]))
    layout = scan_layout(spark, location_of(spark, name))
    define_over_files(spark, name, layout, merged, deprecated_columns(spark, name))
    return spark.createDataFrame(changes, "column_name string, change string, old_type string, new_type string")


def deprecate_columns(spark: SparkSession, name: str) -> DataFrame:
    """Flag table columns that no file in the table's folder has any longer.

    Flagged columns stay in the table and read as NULL. Returns one row per
    column: (position, column_name, deprecated).
    """
    layout = scan_layout(spark, location_of(spark, name))
    schema = table_schema(spark, name)
    present = layout.column_keys()
    gone = {f.name for f in schema.fields if f.name.lower() not in present}
    if gone != deprecated_columns(spark, name):
        define_over_files(spark, name, layout, schema, gone)
    rows = [(i, f.name, f.name in gone) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, deprecated boolean")


def refresh_table(spark: SparkSession, name: str) -> DataFrame:
    """Rescan the table's whole folder: add new columns, widen changed types,
    flag vanished ones, then refresh cached file listings.

    Returns one row per column: (position, column_name, data_type, deprecated).
    """
    layout = scan_layout(spark, location_of(spark, name))
    current = T.StructType([T.StructField(f.name.lower(), f.dataType) for f in table_schema(spark, name).fields])
    merged = merge_schemas(list(layout.schemas.values()), base=current)
    present = layout.column_keys()
    gone = {f.name for f in merged.fields if f.name not in present}
    define_over_files(spark, name, layout, merged, gone)
    spark.catalog.refreshTable(name)
    rows = [(i, f.name, f.dataType.simpleString(), f.name in gone) for i, f in enumerate(merged.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, deprecated boolean")


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Registered columns in table order: (position, column_name, data_type, is_partition)."""
    rows = [(i, c.name, c.dataType, bool(c.isPartition))
            for i, c in enumerate(spark.catalog.listColumns(name))]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, is_partition boolean")


def register_partitioned(spark: SparkSession, name: str, path: str, schema: T.StructType,
                         keys: Sequence[str] = S.PARTITION_KEYS) -> None:
    """Register ``key=value`` folders under ``path`` as a partitioned external table.

    The table reads as empty until its partitions are discovered.
    """
    _drop_entry(spark, name)
    spark.sql(f"CREATE TABLE {name} ({_column_ddl(schema, set())}) USING parquet "
              f"PARTITIONED BY ({', '.join(_q(k) for k in keys)}) LOCATION '{path}'")


def discover_partitions(spark: SparkSession, name: str, keys: Sequence[str] = S.PARTITION_KEYS) -> DataFrame:
    """Record every ``key=value`` folder of a partitioned table in the catalog.

    Returns one row per partition that holds rows: the key values and row_count.
    Running it again finds the same partitions and adds nothing.
    """
    spark.catalog.recoverPartitions(name)
    return spark.table(name).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def register_raw_trips(spark: SparkSession, folder: str, database: str = "taxi_raw",
                       prefix: str = "raw_") -> DataFrame:
    """Create the raw database if absent, register the files under ``folder``
    in place as ``<database>.<prefix><last segment>`` with the inferred schema,
    and list the table's columns. Safe to repeat."""
    create_database(spark, database, "Raw trip files, registered in place")
    return describe_table(spark, register_table(spark, folder, database, prefix))


# DuckDB statement over the landed tables: the partitions found in the clean
# table's folder and the rows each then returns.
DISCOVER_PARTITIONS_SQL = (
    "SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,"
    " CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS row_count"
    f" FROM yellow_trips WHERE {C.CLEAN_RULES_SQL} GROUP BY ALL")

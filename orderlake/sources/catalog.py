"""Layered catalog: raw (bronze), silver and gold databases of managed tables.

Writers here are re-runnable: layers are created when missing and outputs
replace earlier content, so running a job twice leaves the same tables.
Parquet is the default storage format because it is always available.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_FORMAT = "parquet"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_layer(spark: SparkSession, layer: str) -> None:
    """Create the database that holds one layer's tables, if missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(layer)}")


def _version_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one version of table `name`, inside its layer."""
    layer, _, table = name.rpartition(".")
    root = spark.catalog.getDatabase(layer).locationUri if layer else spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{table}__v{uuid.uuid4().hex[:12]}"


def _columns(df: DataFrame) -> list[tuple[str, object]]:
    # Tables read back with every column nullable; names and types count.
    return [(f.name, f.dataType) for f in df.schema.fields]


def _partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def _described(spark: SparkSession, name: str, entry: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where(F.col("col_name") == entry).collect()
    return rows[-1]["data_type"]


def properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The properties of a table; none if it does not exist."""
    if not spark.catalog.tableExists(name):
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()}


# Where a stream that appends to a table keeps its progress.
CHECKPOINT = "orderlake.checkpoint"


def record_checkpoint(spark: SparkSession, name: str, checkpoint: str) -> None:
    """Note on a table that a stream appends to it, with its progress in `checkpoint`."""
    spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ('{CHECKPOINT}' = '{checkpoint}')")


def _refuse_streamed(spark: SparkSession, name: str) -> None:
    """Readers of a table that a stream appends to see only the files in the
    stream's log, so rows written in another way would be lost."""
    if CHECKPOINT in properties(spark, name):
        raise ValueError(f"a stream appends to {name}; write to another table, or drop this one first")


def write_table(
    df: DataFrame,
    name: str,
    fmt: str = DEFAULT_FORMAT,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Create or replace a managed table with the rows of `df`; `df` may
    read the table itself.

    The rows of an existing table stay until the new ones are written in
    full to a fresh version folder, so a failed write leaves the table as it
    was.  With the same columns and format the table is then switched to the
    folder in one catalog operation.  Otherwise its catalog entry is created
    anew over the finished files.  Returns the table as stored, read back
    from the catalog.  A table that a stream appends to is refused.
    """
    spark = df.sparkSession
    _refuse_streamed(spark, name)
    if "." in name:
        create_layer(spark, name.split(".")[0])
    if not spark.catalog.tableExists(name):
        writer = df.write.format(fmt).mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        _save_managed(writer, spark, name)
        return spark.table(name)
    version = _version_path(spark, name)
    df.write.format(fmt).partitionBy(*partition_by).mode("errorifexists").save(version)
    return _switch(df, name, version, fmt, partition_by)


def _switch(df: DataFrame, name: str, version: str, fmt: str = DEFAULT_FORMAT, partition_by: Sequence[str] = ()) -> DataFrame:
    """Let an existing table read the finished files in `version`, which hold the columns of `df`."""
    spark = df.sparkSession
    same = _columns(spark.table(name)) == _columns(df) and _described(spark, name, "Provider").lower() == fmt.lower()
    if same and not partition_by and not _partition_columns(spark, name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{version}'")
    else:
        _create_over(df, name, version, fmt, partition_by)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def write_split(df: DataFrame, flag: str, names: tuple[str, str], columns: tuple[Sequence[str], Sequence[str]]) -> tuple[DataFrame, DataFrame]:
    """Create or replace two managed tables from one pass over `df`.

    Rows whose boolean `flag` is false go to the first table, the others to the
    second; each table keeps its own `columns` (SQL expressions).  `df` is
    computed once: its rows are written in two parts.  The first table reads its
    part in place, so its columns must be columns of `df`.  The second is
    rewritten from its part, which should be the smaller one.
    """
    spark = df.sparkSession
    for name in names:
        _refuse_streamed(spark, name)
        if "." in name:
            create_layer(spark, name.split(".")[0])
    version = _version_path(spark, names[0])
    df.write.format(DEFAULT_FORMAT).partitionBy(flag).mode("errorifexists").save(version)
    parts = spark.read.schema(df.schema).format(DEFAULT_FORMAT).load(version)
    second = write_table(parts.where(flag).selectExpr(*columns[1]), names[1])
    first, files = df.select(*columns[0]), f"{version}/{flag}=false"
    if spark.catalog.tableExists(names[0]):
        return _switch(first, names[0], files), second
    _create_over(first, names[0], files)
    return spark.table(names[0]), second


def _create_over(
    df: DataFrame,
    name: str,
    version: str,
    fmt: str = DEFAULT_FORMAT,
    partition_by: Sequence[str] = (),
    properties: dict[str, str] | None = None,
) -> None:
    """Make `name` a table over the finished files in `version`, in place of
    an earlier table of that name.  It is managed unless the layer's folder
    for it still holds an earlier version."""
    spark = df.sparkSession
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    ordered = [c for c in df.columns if c not in partition_by] + list(partition_by)
    create = f"CREATE TABLE {_quote(name)} ({', '.join(f'`{c}` {types[c]}' for c in ordered)}) USING {fmt}"
    if partition_by:
        create += f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})"
    if properties:
        create += f" TBLPROPERTIES ({', '.join(f"'{k}' = '{v}'" for k, v in properties.items())})"
    drop_table(spark, name)
    try:
        spark.sql(create)
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{version}'")
    except Exception as exc:
        if "LOCATION_ALREADY_EXISTS" not in str(exc):
            raise
        spark.sql(f"{create} LOCATION '{version}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {_quote(name)}")


def _save_managed(writer, spark: SparkSession, name: str) -> None:
    """Save as a managed table in the layer's folder.  If an earlier
    version still occupies that folder (versions are never deleted), the
    table is placed in a fresh version folder instead."""
    try:
        writer.saveAsTable(name)
    except Exception as exc:
        if "LOCATION_ALREADY_EXISTS" not in str(exc):
            raise
        writer.option("path", _version_path(spark, name)).saveAsTable(name)


def append_table(df: DataFrame, name: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Append rows to a managed table, keeping duplicates; creates it if missing.

    The source may read the table itself: Spark materialises the scan before
    the new files are committed, so the rows are appended exactly once.
    A table that a stream appends to is refused.
    """
    spark = df.sparkSession
    _refuse_streamed(spark, name)
    if "." in name:
        create_layer(spark, name.split(".")[0])
    df.write.format(fmt).mode("append").saveAsTable(name)
    return spark.table(name)


def append_widening(df: DataFrame, name: str) -> DataFrame:
    """Append a batch that may carry columns the table lacks.

    New columns are added to the table first (existing rows read them as
    NULL); the batch is then aligned to the widened schema by name and
    appended.  Columns the batch lacks are written as NULL.  A table that a
    stream appends to is refused.
    """
    spark = df.sparkSession
    _refuse_streamed(spark, name)
    target = spark.table(name)
    existing = {f.name.lower(): f for f in target.schema.fields}
    new_fields = [f for f in df.schema.fields if f.name.lower() not in existing]
    if new_fields:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_fields)
        spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(name)
        target = spark.table(name)
    batch_cols = {c.lower(): c for c in df.columns}
    aligned = df.select(
        *[
            (F.col(f"`{batch_cols[f.name.lower()]}`") if f.name.lower() in batch_cols else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in target.schema.fields
        ]
    )
    aligned.write.mode("append").insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists; a missing table is no error."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def list_tables(spark: SparkSession, layer: str) -> DataFrame:
    """The tables of one layer, one row each, as `table_name` in lower case."""
    rows = [(t.name.lower(),) for t in spark.catalog.listTables(layer) if not t.isTemporary]
    return spark.createDataFrame(rows, "table_name string")


def write_path(
    df: DataFrame,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write rows under a folder path, with no catalog entry, and read them back.

    Existing content under the path is replaced.  Partition columns come back
    with their original types, NULL partitions included.
    """
    spark = df.sparkSession
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    reader = spark.read.format(fmt).schema(df.schema)
    return reader.load(path).select(*df.columns)


def table_location(spark: SparkSession, name: str) -> str:
    """Storage location of a catalog table."""
    return _described(spark, name, "Location")


def replace_contents(df: DataFrame, name: str) -> DataFrame:
    """Replace a table's rows with `df`, which may read the table itself, and
    keep its format and partitioning.  A missing table is created."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        return write_table(df, name)
    return write_table(df, name, _described(spark, name, "Provider"), _partition_columns(spark, name))


def merge_by_key(updates: DataFrame, name: str, keys: str | Sequence[str]) -> DataFrame:
    """Upsert: rows of `updates` replace the table's rows with equal keys;
    new keys are inserted and other rows stay.  NULL keys match each other.

    `updates` must hold at most one row per key.  Merging the same updates
    twice leaves the table unchanged.
    """
    spark = updates.sparkSession
    if not spark.catalog.tableExists(name):
        return write_table(updates, name)
    keys = [keys] if isinstance(keys, str) else list(keys)
    current = spark.table(name)
    incoming = updates.select(*[F.col(f"`{k}`").alias(f"__k{i}") for i, k in enumerate(keys)]).distinct()
    cond = None
    for i, k in enumerate(keys):
        eq = current[f"`{k}`"].eqNullSafe(incoming[f"__k{i}"])
        cond = eq if cond is None else cond & eq
    kept = current.join(incoming, cond, "left_anti")
    return replace_contents(kept.unionByName(updates.select(*current.columns)), name)


BUCKET_COLUMN = "key_bucket"
# Buckets per keyed table.  Size it so one bucket holds a few GB at the
# table's production size (thousands of buckets for tens of TB); a merge
# rewrites whole buckets.
DEFAULT_BUCKETS = 16


def bucket_of(keys: Sequence[str], buckets: int):
    """Hash bucket of a key, 0 to buckets-1; NULL keys hash like any value."""
    return F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(buckets)).cast("int")


def create_keyed_table(df: DataFrame, name: str, keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Create or replace a table partitioned by a hash bucket of `keys`, so
    later merges rewrite only the buckets their keys fall in."""
    spark = df.sparkSession
    if "." in name:
        create_layer(spark, name.split(".")[0])
    version = _version_path(spark, name)
    bucketed = df.withColumn(BUCKET_COLUMN, bucket_of(keys, buckets))
    bucketed.hint("rebalance", BUCKET_COLUMN).write.format(DEFAULT_FORMAT).partitionBy(BUCKET_COLUMN).save(version)
    # The table appears with its keys in one step, so a stopped run can start over.
    properties = {"orderlake.keys": ",".join(keys), "orderlake.buckets": str(buckets)}
    _create_over(bucketed, name, version, DEFAULT_FORMAT, [BUCKET_COLUMN], properties)
    return spark.table(name).drop(BUCKET_COLUMN)


def merge_into_buckets(updates: DataFrame, name: str, keep: str = "true") -> DataFrame:
    """Upsert into a table made by `create_keyed_table`, rewriting only the
    buckets that the updates' keys fall in.

    `updates` holds at most one row per key; its rows replace the table's
    rows with equal keys (NULL matching NULL) and new keys are inserted.  An
    update that fails the condition `keep` only removes its key's row.
    The touched buckets are written to a new version folder first and then
    switched one by one, each in one catalog operation.  A run that stops
    part-way leaves every bucket either old or merged, and running the same
    merge again completes it: the result does not depend on how often it
    ran.
    """
    spark = updates.sparkSession
    props = properties(spark, name)
    keys = props["orderlake.keys"].split(",")
    buckets = int(props["orderlake.buckets"])
    incoming = updates.withColumn(BUCKET_COLUMN, bucket_of(keys, buckets)).persist()
    try:
        touched = sorted(r[0] for r in incoming.select(BUCKET_COLUMN).distinct().collect())
        if not touched:
            return spark.table(name).drop(BUCKET_COLUMN)
        current = spark.table(name).where(F.col(BUCKET_COLUMN).isin(touched))
        incoming_keys = incoming.select(*[F.col(f"`{k}`").alias(f"__k{i}") for i, k in enumerate(keys)]).distinct()
        cond = None
        for i, k in enumerate(keys):
            eq = current[f"`{k}`"].eqNullSafe(incoming_keys[f"__k{i}"])
            cond = eq if cond is None else cond & eq
        merged = current.join(incoming_keys, cond, "left_anti").unionByName(incoming.where(keep).select(*current.columns))
        version = _version_path(spark, name)
        # Rebalancing by bucket keeps files per bucket few; adaptive execution
        # splits a large bucket over several tasks and merges small ones.
        merged.hint("rebalance", BUCKET_COLUMN).write.format(DEFAULT_FORMAT).partitionBy(BUCKET_COLUMN).save(version)
    finally:
        incoming.unpersist()
    switch_partitions(spark, name, BUCKET_COLUMN, touched, version)
    spark.catalog.refreshTable(name)
    return spark.table(name).drop(BUCKET_COLUMN)


def _partition_literal(value) -> str:
    return str(value) if isinstance(value, int) else f"'{value}'"


def switch_partitions(spark: SparkSession, name: str, column: str, values, version: str) -> None:
    """Point each listed partition of `name` at its folder under `version`
    (written partitioned by `column`), adding partitions that are new.  Each
    switch is one catalog operation."""
    present = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {_quote(name)}").collect()}
    for value in values:
        location = f"{version}/{column}={value}"
        spec = f"PARTITION ({column} = {_partition_literal(value)})"
        if str(value) in present:
            spark.sql(f"ALTER TABLE {_quote(name)} {spec} SET LOCATION '{location}'")
        else:
            spark.sql(f"ALTER TABLE {_quote(name)} ADD {spec} LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def replace_partitions(df: DataFrame, name: str, column: str) -> DataFrame:
    """Publish `df` into a table partitioned by `column`, replacing only the
    partitions whose values occur in `df`; other partitions keep their rows.

    The new partitions are written to a version folder first and then
    switched one by one, so each partition is either old or new, never
    half-written.  The table is created on first use.
    """
    spark = df.sparkSession
    if "." in name:
        create_layer(spark, name.split(".")[0])
    if not spark.catalog.tableExists(name):
        writer = df.hint("rebalance", column).write.format(DEFAULT_FORMAT).partitionBy(column)
        _save_managed(writer, spark, name)
        return spark.table(name)
    columns = spark.table(name).columns
    rows = df.select(*columns).persist()
    try:
        values = sorted(r[0] for r in rows.select(column).distinct().collect())
        version = _version_path(spark, name)
        rows.hint("rebalance", column).write.format(DEFAULT_FORMAT).partitionBy(column).save(version)
    finally:
        rows.unpersist()
    switch_partitions(spark, name, column, values, version)
    return spark.table(name)

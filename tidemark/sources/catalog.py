"""Catalog tables over explicit locations: registration, partition recovery,
appends and partition overwrites that never lose rows of other partitions.

Appending with `saveAsTable` to a path the catalog does not know replaces the
files at that path, so every writer here first registers the table over its
location and recovers the partitions already on disk.
"""

from __future__ import annotations

import contextlib
import json
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructField, StructType

#: Table property that names the rows of a replacement until it is complete.
REPLACEMENT = "tidemark.replacement"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def register_table(spark: SparkSession, table: str, path: str, schema: StructType,
                   partition_by: Sequence[str], options: dict[str, str] | None = None) -> None:
    """Create `table` over `path` unless the catalog already has it, then recover partitions.

    Existing files at `path` become the table's rows; nothing is rewritten,
    unless an interrupted `replace_partitions` has to be finished first.
    A table the catalog already holds at another location is an error, so a
    job never writes somewhere its caller did not name.
    """
    if spark.catalog.tableExists(table):
        current = table_location(spark, table)
        if current is not None and not _same_location(current, path):
            raise ValueError(f"table {table} is registered at {current}, not at {path}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_by)
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    ddl = f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({cols}) USING parquet"
    if partition_by:
        ddl += f" PARTITIONED BY ({parts})"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    ddl += f"{opts} LOCATION '{location}'"
    spark.sql(ddl)
    if partition_by and path_exists(spark, path):
        spark.catalog.recoverPartitions(table)
    finish_replacement(spark, table)


def table_location(spark: SparkSession, table: str) -> str | None:
    """The storage location the catalog records for `table`, if any."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").collect():
        if row[0] == "Location":
            return row[1]
    return None


def _same_location(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        if p.startswith("file://"):
            p = p[len("file://"):]
        elif p.startswith("file:"):
            p = p[len("file:"):]
        return p.rstrip("/")
    return norm(a) == norm(b)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in `folder`, asked of the Hadoop file system that serves it; none if it doesn't exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(hpath)] if files.exists(hpath) else []


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder, asked of the Hadoop file system that serves it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(hpath) and files.getFileStatus(hpath).isDirectory()


def table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def append(df: DataFrame, table: str) -> None:
    """Append rows to a registered table, matching columns by name."""
    spark = df.sparkSession
    cols = table_columns(spark, table)
    df.select(*cols).write.insertInto(table, overwrite=False)


@contextlib.contextmanager
def session_conf(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Set session options for the duration of a block, restoring previous values."""
    keys = {k.replace("__", "."): v for k, v in settings.items()}
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def overwrite_partitions(df: DataFrame, table: str, rebalance: bool = False) -> None:
    """Replace exactly the partitions present in `df`; all others keep their files.

    The overwrite mode is set on the session for the write, because an
    `insertInto` ignores it as a writer option.  `df` must not read `table`
    (stage it first, see `staged`).  `rebalance` first spreads rows by the
    table's partition columns with an adaptive rebalance, so each partition
    gets a few files of the advisory size instead of one per task.
    """
    spark = df.sparkSession
    cols = table_columns(spark, table)
    out = df.select(*cols)
    if rebalance:
        out = out.hint("rebalance", *partition_columns(spark, table))
    with session_conf(spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
        out.write.insertInto(table, overwrite=True)


def replace_partitions(df: DataFrame, table: str, rebalance: bool = False, emptied: Sequence[dict[str, str]] = (),
                       whole: Sequence[str] = (), **settings: str) -> list[Row]:
    """Replace exactly the partitions present in `df`, so that an interruption loses no row; return them.

    A partition overwrite removes old files before the new ones are in place.  So the
    rows are written to the checkpoint folder first, and the table notes where, until the
    overwrite is complete.  If it is not, `finish_replacement` repeats it from there.
    `df` may read `table`.  `emptied` partitions, given by all their column values, lose their
    rows too.  With `whole`, the table's first partition columns, everything under their values in
    `df` is replaced: partitions further down that `df` lacks go.  `settings` are session options
    for the write (see `session_conf`).
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tidemark-staging/{uuid.uuid4().hex}"
    df.select(*table_columns(spark, table)).write.parquet(path)
    rows = spark.read.schema(df.select(*table_columns(spark, table)).schema).parquet(path)
    replaced = rows.select(*partition_columns(spark, table)).distinct().collect()
    if replaced or emptied:
        note = json.dumps({"path": path, "rebalance": rebalance, "emptied": list(emptied), "whole": list(whole), "settings": settings})
        spark.sql(f"ALTER TABLE {_quote(table)} SET TBLPROPERTIES ('{REPLACEMENT}' = {_literal(note)})")
        finish_replacement(spark, table)
    delete_folder(spark, path)
    return replaced


def finish_replacement(spark: SparkSession, table: str) -> None:
    """Complete the partition replacement that `table` has noted, if any.

    Call it before reading a table in order to rewrite it; `register_table` does.  The noted
    rows must still exist: without them this fails rather than leave partitions half replaced.
    """
    notes = [r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(table)}").collect() if r["key"] == REPLACEMENT]
    if notes:
        note = json.loads(notes[0])
        rows = spark.read.parquet(note["path"])
        with session_conf(spark, **note["settings"]):
            if note.get("whole"):
                _overwrite_below(rows, table, note["whole"])
            else:
                overwrite_partitions(rows, table, note["rebalance"])
            for spec in note.get("emptied", ()):
                clear_partition(spark, table, spec)
        spark.sql(f"ALTER TABLE {_quote(table)} UNSET TBLPROPERTIES ('{REPLACEMENT}')")


def _literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _overwrite_below(rows: DataFrame, table: str, whole: Sequence[str]) -> None:
    """Replace all that lies under the values that `rows` have in the partition columns `whole`."""
    spark, view = rows.sparkSession, f"_tidemark_rows_{uuid.uuid4().hex}"
    inner = [c for c in partition_columns(spark, table) if c not in whole]
    columns = ", ".join(f"`{c}`" for c in table_columns(spark, table) if c not in whole)
    rows.createOrReplaceTempView(view)
    try:
        with session_conf(spark, spark__sql__sources__partitionOverwriteMode="static"):
            for values in rows.select(*whole).distinct().collect():
                fixed = [f"`{c}` = {_literal(value)}" for c, value in zip(whole, values, strict=True)]
                spark.sql(f"INSERT OVERWRITE TABLE {_quote(table)} PARTITION ({', '.join(fixed + [f'`{c}`' for c in inner])}) "
                          f"SELECT /*+ REBALANCE */ {columns} FROM {view} WHERE {' AND '.join(fixed)}")
    finally:
        spark.catalog.dropTempView(view)


def add_columns(spark: SparkSession, table: str, fields: Sequence[StructField]) -> None:
    """Give `table` the `fields` it lacks.  Its files stay; their rows have nulls there."""
    missing = [f for f in fields if f.name not in table_columns(spark, table)]
    if missing:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in missing)
        spark.sql(f"ALTER TABLE {_quote(table)} ADD COLUMNS ({columns})")


def clear_partition(spark: SparkSession, table: str, spec: dict[str, str]) -> None:
    """Leave a partition with no rows, by a static overwrite with an empty selection."""
    schema = spark.table(table).schema
    data = StructType([f for f in schema.fields if f.name not in spec])
    view = f"_tidemark_empty_{uuid.uuid4().hex}"
    spark.createDataFrame([], data).createOrReplaceTempView(view)
    part = ", ".join(f"`{k}` = {_literal(v)}" for k, v in spec.items())
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {_quote(table)} PARTITION ({part}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (`spark.checkpoint.dir`).

    Where it names none, a folder in the warehouse serves, which executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


#: Per open `intermediate_tables` block, the folders written in it.
_intermediate: list[list[str]] = []


@contextlib.contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, when the block ends, what `written` wrote in it.

    Results computed in the block read those tables, so write or collect them before it ends.
    """
    made: list[str] = []
    _intermediate.append(made)
    try:
        yield
    finally:
        _intermediate.remove(made)
        for path in made:
            delete_folder(spark, path)


def written(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write `df` once to the checkpoint folder and read it back, for results that several uses must share.

    Later steps neither compute it again nor lose it with an executor.  The files stay until the
    enclosing `intermediate_tables` block ends; without one, as long as the session's other checkpoints.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"
    if _intermediate:
        _intermediate[-1].append(path)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialise `df` once as Parquet in the checkpoint folder and read it back.

    Cuts the lineage: needed before overwriting a table that `df` reads, and
    keeps a result stable across several writes.  The staged folder is made
    here and removed when the block ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tidemark-staging/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        delete_folder(spark, path)

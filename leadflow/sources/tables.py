"""Typed scans and sinks for the CRM tables.

A table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of part
files). Every scan carries an explicit schema; selecting a column list prunes
the Parquet read to those columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from leadflow.sources.schemas import SCHEMAS


FORMATS = ("parquet", "json", "csv")
# Text formats keep full microsecond UTC timestamps and ISO dates.
TEXT_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                "dateFormat": "yyyy-MM-dd"}


def table_path(tables_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{table}.{fmt}"


def load_table(spark: SparkSession, tables_dir: str, table: str,
               columns: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Scan one table with its declared schema, optionally pruned to ``columns``.

    ``fmt`` is 'parquet' (the default), 'json' (JSON lines) or 'csv' (with a
    header; only for tables without array columns). The schema is never
    inferred, so every format yields the same types.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown table format {fmt!r}; expected one of {FORMATS}")
    schema = SCHEMAS[table]
    reader = spark.read.schema(schema)
    if fmt != "parquet":
        reader = reader.options(**TEXT_OPTIONS)
    path = table_path(tables_dir, table, fmt)
    if fmt == "parquet":
        df = reader.parquet(path)
    elif fmt == "json":
        df = reader.option("mode", "PERMISSIVE").json(path)
    else:
        if any(isinstance(f.dataType, ArrayType) for f in schema.fields):
            raise ValueError(f"{table} has array columns, which CSV cannot hold; use parquet or json")
        df = reader.option("header", "true").csv(path)
    return df.select(*columns) if columns else df


def conform_to(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto a table's schema: its columns, in order, cast to their types.

    Columns the frame lacks become typed NULLs, so frames from older files or
    from narrower request logs stack cleanly with ``unionByName``.
    """
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in SCHEMAS[table].fields
    ])


def output_root(spark: SparkSession) -> str:
    """The shared folder this cluster names for checkpoints and intermediate tables.

    Taken from the session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting); a job never invents a machine-local one.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared output folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared output root."""
    return f"{output_root(spark)}/leadflow/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists", fmt: str = "parquet") -> DataFrame:
    """Write ``df`` (Parquet by default, or JSON lines or CSV) and return a scan of what was written.

    Reading back the written table cuts the lineage, so later stages never
    recompute the job and a lost executor only costs the tasks of one stage.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown table format {fmt!r}; expected one of {FORMATS}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    reader = df.sparkSession.read.schema(df.schema)
    if fmt != "parquet":
        writer, reader = writer.options(**TEXT_OPTIONS), reader.options(**TEXT_OPTIONS)
    if fmt == "parquet":
        writer.parquet(path)
        return reader.parquet(path).select(*df.columns)
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
        return reader.json(path).select(*df.columns)
    writer.option("header", "true").csv(path)
    return reader.option("header", "true").csv(path).select(*df.columns)


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` into the session's checkpoint folder.

    The result keeps ``df``'s partitioning and has no lineage behind it, so a
    lost executor never forces recomputation of earlier iterations.
    """
    return df.checkpoint(eager=True)


def export_json(df: DataFrame, path: str | None = None) -> DataFrame:
    """Rows as JSON text (nested values included, NULLs written as null, times in UTC).

    With ``path`` the objects are also written there as JSON lines.
    """
    opts = {"ignoreNullFields": "false", **TEXT_OPTIONS}
    out = df.select(F.to_json(F.struct(*df.columns), opts).alias("json"))
    if path:
        out.write.text(path)
    return out

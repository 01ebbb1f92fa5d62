"""Reading the landed tables and publishing derived tables as versions.

Derived tables are written under a shared work root: the session's
``spark.checkpoint.dir`` (a folder every executor can reach on a cluster).  Every write goes to a fresh version folder
and then the table's version log names it current, so readers never see a
half-written table and nothing is ever deleted in place.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..schemas import TABLE_SCHEMAS
from .files import exists


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def work_root(spark: SparkSession) -> str:
    """Shared folder for derived tables, named by the session's configuration."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/sanitas"


def new_version_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame,
    name: str,
    root: str | None = None,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Write ``df`` as a new version of table ``name``, make it current and
    return a DataFrame reading the written version."""
    spark = df.sparkSession
    base = f"{(root or work_root(spark)).rstrip('/')}/{name}"
    version = new_version_id()
    path = f"{base}/version={version}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    spark.createDataFrame([(version, path, fmt)], "version string, path string, format string") \
        .coalesce(1).write.mode("append").json(f"{base}/_versions")
    return spark.read.format(fmt).schema(df.schema).load(path).select(*df.columns)


def current(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    """The current version of table ``name``, or None when it has none."""
    base = f"{(root or work_root(spark)).rstrip('/')}/{name}"
    try:
        log = spark.read.schema("version string, path string, format string").json(f"{base}/_versions")
        row = log.orderBy(F.col("version").desc()).limit(1).collect()
    except Exception:  # no version log yet
        return None
    if not row:
        return None
    return spark.read.format(row[0]["format"]).load(row[0]["path"])


#: Names the part of a table that a row belongs to, and the write that brought it.
PART, WRITE = "_part", "_write"


def write_parts(rows: DataFrame, name: str, root: str) -> DataFrame:
    """Put each part of ``rows`` (its value in the column ``_part``) into table ``name`` and return the table.

    A part that the table has already is replaced as a whole; the files of earlier writes stay
    untouched.  All parts of a write share its files, so there may be very many.  The write is named
    in a log only after it is complete, so readers see its parts whole or not at all."""
    spark, base, version = rows.sparkSession, f"{root.rstrip('/')}/{name}", new_version_id()
    folder = f"{base}/parts/{version}"
    rows.withColumn(WRITE, F.lit(version)).write.parquet(folder)
    if not spark.read.parquet(folder).isEmpty():
        spark.createDataFrame([(version, folder)], WRITE_LOG).coalesce(1).write.mode("append").json(f"{base}/_writes")
    return read_parts(spark, name, root, rows.drop(PART).schema)


WRITE_LOG = "version string, path string"


def read_parts(spark: SparkSession, name: str, root: str, empty: StructType | None = None) -> DataFrame | None:
    """The current parts of table ``name`` as one table, each from the latest write that has it;
    columns that a write lacks are NULL there.

    Without any part, a table without rows of the schema ``empty``, or None."""
    base = f"{root.rstrip('/')}/{name}"
    if not exists(spark, f"{base}/_writes"):
        return None if empty is None else spark.createDataFrame([], empty)
    paths = [r.path for r in spark.read.schema(WRITE_LOG).json(f"{base}/_writes").orderBy("version").collect()]
    table = spark.read.option("mergeSchema", "true").parquet(*paths)
    if len(paths) > 1:
        latest = table.groupBy(F.col(PART).alias("_known")).agg(F.max(WRITE).alias("_latest"))
        table = table.join(latest, F.col(PART).eqNullSafe(F.col("_known")) & (F.col(WRITE) == F.col("_latest")), "left_semi")
    return table.drop(PART, WRITE)


def dataset_root(spark: SparkSession, data_root: str) -> str:
    """Work folder for the tables derived from one landed data root, so that
    derived tables of different datasets never mix."""
    import hashlib

    tag = hashlib.sha1(data_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{tag}"


def publish_views(spark: SparkSession, views: list[tuple[str, DataFrame]]) -> None:
    """Create or replace temporary views in the given (dependency) order."""
    for name, df in views:
        df.createOrReplaceTempView(name)


def storage_inventory(spark: SparkSession, roots: dict[str, str]) -> DataFrame:
    """Files, bytes and last modification per dataset folder, from a file
    listing only (no file content is read)."""
    frames = []
    for dataset, path in roots.items():
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path) \
            .select("modificationTime", "length").withColumn("dataset", F.lit(dataset))
        frames.append(listing)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("dataset").agg(F.count(F.lit(1)).alias("file_count"), F.sum("length").alias("bytes"),
                                      F.max("modificationTime").alias("last_modified"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in shared storage and continue from there.

    Uses ``checkpoint()`` when the session names a checkpoint folder
    (``spark.checkpoint.dir``); otherwise writes a table version under the
    work root and reads it back.  Either way the result survives lost
    executors and later jobs do not replay the lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint()
    return publish(df, "_materialized")

"""Writers and readers of layer tables (bronze, clean, quarantine, gold, metrics).

Layer tables are Parquet folders addressed by path.  Partitioned writes carry a
``rebalance`` hint on the partition columns: adaptive execution then sizes the
write tasks, splitting a busy date over several files instead of leaving one
small file per task and partition.  Reads always pass the schema, so an empty
layer reads back as an empty table with all its columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The folder of rows whose partition column is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    balanced: bool = True,
    max_records_per_file: int | None = None,
    fmt: str = "parquet",
    dynamic: bool = False,
) -> None:
    """Write ``df`` to ``path``; replace by default, append on request.

    An overwrite replaces the whole table even when ``df`` is empty (static
    partition overwrite), so a rerun never leaves stale partitions behind.
    With ``dynamic=True`` only the partitions present in ``df`` are replaced.
    ``balanced=False`` saves the shuffle of rows that are read from a table with the
    same partitions: they lie together as they are.
    """
    if partition_by and balanced:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def write_counted(df: DataFrame, path: str, name: str = "rows", **kwargs) -> int:
    """Write ``df`` and return its row count, observed during the same write."""
    obs = Observation(name)
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, **kwargs)
    try:
        return int(obs.get.get("rows", 0) or 0)
    except Exception:
        # The optimizer dropped the observation because the plan is provably
        # empty (e.g. a filtered local relation); counting it is free.
        return df.count()


def read_layer(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a layer table with its schema; partition columns come back typed."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or [f.name for f in schema.fields]))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the file system that the path belongs to.

    A path without a scheme belongs to the cluster's default file system.
    Errors other than a missing path are raised, so that a table that can't be
    reached is never taken for one that isn't there.
    """
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def clear_partitions(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: str | Sequence[str], values: Sequence
) -> None:
    """Empty the given partitions of a partitioned Parquet table at ``path``.

    ``values`` are those of the partition column, or tuples of them for several;
    None is the partition of NULL.

    Uses a temporary external catalog table and a static-partition
    ``INSERT OVERWRITE`` of no rows, which is how Spark replaces a partition
    with nothing; dropping the temporary table keeps the data.
    """
    import uuid

    if not values:
        return
    name = f"clicktide_clear_{uuid.uuid4().hex}"
    keys = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    data_cols = [f for f in schema.fields if f.name not in keys]
    # As texts, partition values match the names of their folders, that of NULL included.
    texts = [T.StructField(k, T.StringType()) for k in keys]
    spark.sql(
        f"CREATE TABLE {name} ({_ddl(T.StructType([*data_cols, *texts]))}) "
        f"USING parquet PARTITIONED BY ({', '.join(f'`{k}`' for k in keys)}) LOCATION '{path}'"
    )
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for value in values:
            parts = zip(keys, value if isinstance(value, tuple) else (value,))
            spec = ", ".join(f"`{k}` = '{NULL_PARTITION if v is None else v}'" for k, v in parts)
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {cols} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def run_concurrently(tasks: dict, max_workers: int = 8) -> dict:
    """Run independent write jobs at the same time; return their results by name.

    Spark schedules jobs submitted from several threads side by side, so small
    outputs (dimensions, daily metrics) overlap with large ones instead of
    leaving executors idle between jobs.  The first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}

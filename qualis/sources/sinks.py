"""Writers for result rows and for valid and invalid records.

Records go under ``root/year=Y/month=M/day=D/entity_id=E/run_id=R`` (month and day
unpadded).  Each run writes only its own ``run_id`` partitions with dynamic partition overwrite,
so re-running a run replaces whatever a stopped attempt of that run left behind and leaves
other runs untouched.  Result rows are written the same way, partitioned by entity and run,
and are written last so that a result row implies its records exist.

A run ends with its commit list: the files of each output that its last complete attempt wrote.
Readers that follow the list never see what a stopped attempt left in an output that the repeated
run no longer has, for example invalid records when nothing fails any more.
"""

from __future__ import annotations

import re
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.operators.suite import RESULT_SCHEMA
from qualis.sources.tables import path_exists

PARTITIONS = ["year", "month", "day", "entity_id"]


def overwrite_own_partitions(df: DataFrame, root: str, partitions: list[str]) -> None:
    """Write ``df`` under ``root``, replacing only the partitions that ``df`` holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(root))


CLASH_PREFIX = "data_"


def with_partition_columns(df: DataFrame, run, prefix: str = "") -> DataFrame:
    """``df`` plus the run's partition columns.

    A data column named like a partition column (e.g. ``entity_id`` in a table that has one)
    is kept under the name ``data_<name>`` so that neither value is lost.
    """
    names = [prefix + p for p in PARTITIONS + ["run_id"]]
    for n in names:
        if n in df.columns:
            df = df.withColumnRenamed(n, CLASH_PREFIX + n)
    t = run.utc
    values = [F.lit(t.year), F.lit(t.month), F.lit(t.day), F.lit(run.entity_id),
              F.lit(run.run_id or "")]
    return df.select("*", *[v.alias(n) for v, n in zip(values, names)])


def write_records(df: DataFrame, root: str, run, prefix: str = "") -> None:
    """Write one run's records under ``root``, replacing that run's earlier partitions."""
    out = with_partition_columns(df, run, prefix)
    overwrite_own_partitions(out, root, [prefix + p for p in PARTITIONS + ["run_id"]])


def write_results(results: DataFrame, root: str, run_id: str) -> None:
    """Write result rows (any entities) of one run in a single commit."""
    out = results.withColumn("run_id", F.lit(run_id))
    overwrite_own_partitions(out.withColumn("__entity", F.col("entity_id")), root,
                              ["__entity", "run_id"])


def append_results(results: DataFrame, table: str) -> None:
    """Append result rows to a catalog table in one commit.

    Rows that it holds already, from an earlier attempt of the same run, are not added again.
    """
    stored = results.sparkSession.table(table)
    new = results.join(stored, ["er_id", "ep_id", "execution_timestamp"], "left_anti")
    new.select(*stored.columns).write.insertInto(table)


def read_results(spark, root: str) -> DataFrame:
    schema = T.StructType([*RESULT_SCHEMA.fields, T.StructField("__entity", T.IntegerType()),
                           T.StructField("run_id", T.StringType())])
    return spark.read.schema(schema).parquet(root).drop("__entity")


COMMIT_SCHEMA = ("entity_id int, run_id string, attempt string, committed_at timestamp, output string, "
                 "file string")


def stored_files(spark, folder: str) -> list[str]:
    """Paths of the data files directly in ``folder``; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*")
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in store.globStatus(path) or []]
    return [f.toString() for f in found if not f.getName().startswith(("_", "."))]


def commit_runs(spark, folder: str, runs: list[tuple[int, str, dict[str, str]]]) -> None:
    """Append the commit lists of runs, each an entity, a run id and the folder of each output.

    An output without files is listed with a NULL file, and one that the run did not write is left
    out.  All lists are one file, so they appear together.
    """
    attempt, now = uuid.uuid4().hex, datetime.now(timezone.utc)
    rows = [(entity_id, run_id, attempt, now, output, file) for entity_id, run_id, outputs in runs
            for output, place in outputs.items() for file in stored_files(spark, place) or [None]]
    rows += [(entity_id, run_id, attempt, now, None, None) for entity_id, run_id, outputs in runs if not outputs]
    if rows:
        spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def committed_files(spark, folder: str, entity_id: int, run_id: str, output: str) -> list[str]:
    """Files of ``output`` in the last commit list of a run; none without a complete attempt."""
    if not path_exists(spark, folder):
        return []
    own = spark.read.schema(COMMIT_SCHEMA).parquet(folder).where(
        (F.col("entity_id") == entity_id) & (F.col("run_id") == run_id))
    last = own.agg(F.max_by("attempt", F.struct("committed_at", "attempt")).alias("last"))
    listed = own.join(F.broadcast(last), F.col("attempt") == F.col("last")).where(
        (F.col("output") == output) & F.col("file").isNotNull())
    return [r.file for r in listed.select("file").collect()]


def read_committed(spark, folder: str, entity_id: int, run_id: str, output: str, schema) -> DataFrame:
    """What the last complete attempt of a run stored as ``output``; no rows where it stored nothing."""
    files = committed_files(spark, folder, entity_id, run_id, output)
    return spark.read.parquet(*files) if files else spark.createDataFrame([], schema)


def first_date(spark, root: str, entity_id: int, run_id: str) -> date | None:
    """The date under which ``run_id`` of an entity has already stored records, if it has."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        f"{root}/year=*/month=*/day=*/entity_id={entity_id}/run_id={run_id}")
    store = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [str(status.getPath()) for status in store.globStatus(pattern) or []]
    dates = [re.search(r"year=(\d+)/month=(\d+)/day=(\d+)/", path).groups() for path in found]
    return min((date(*map(int, parts)) for parts in dates), default=None)


def run_committed(spark, root: str, entity_id: int, run_id: str) -> bool:
    """Whether results of ``run_id`` for ``entity_id`` exist under ``root``."""
    return path_exists(spark, f"{root}/__entity={entity_id}/run_id={run_id}")

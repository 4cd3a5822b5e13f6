"""Session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "plyscrub") -> SparkSession:
    """A session with the settings these jobs assume: UTC time, AQE and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the cluster's checkpoint folder (``spark.checkpoint.dir``).

    Jobs stage intermediate tables and streaming state there, because it is the
    folder every executor can reach. The setting is read from the session; it must
    be set by whoever runs the job.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; point it at storage all executors share")
    base = base.rstrip("/")
    name = "-".join(parts + (uuid.uuid4().hex[:12],))
    return os.path.join(base, "plyscrub", name)


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the input only once
    (a reliable checkpoint of an uncached plan computes it twice: once for the
    action and once more to write it), and any executor can read the result.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_bytes(df) -> int:
    """Stored bytes of the tables that ``df`` reads, as far as Spark knows them."""
    tables = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(tables.apply(k).stats().sizeInBytes()) for k in range(tables.size())]
    return sum(size for size in sizes if size < 1 << 60)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers that do not share the driver's path."""
    sc = spark.sparkContext
    if getattr(sc, "_plyscrub_shipped", False):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    local = sc.master.startswith("local")
    on_path = root in (os.getcwd(), *os.environ.get("PYTHONPATH", "").split(os.pathsep))
    if not (local and on_path):
        pkg = os.path.join(root, "plyscrub")
        fd, path = tempfile.mkstemp(prefix="plyscrub-", suffix=".zip")
        with os.fdopen(fd, "wb") as fh, zipfile.ZipFile(fh, "w") as zf:
            for d, _, files in os.walk(pkg):
                for f in files:
                    if f.endswith(".py"):
                        full = os.path.join(d, f)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(path)
    sc._plyscrub_shipped = True


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system. Errors of the storage itself are raised."""
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate data. Only for folders that the caller has made itself in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)

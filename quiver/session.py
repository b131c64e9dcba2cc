"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write intermediate or final tables put them under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "quiver") -> SparkSession:
    """A local session configured like the test suite expects (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). A local-mode session
    without one gets a fresh private folder, which is then registered as its checkpoint dir.
    Cluster sessions must configure the setting.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if conf:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="quiver-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def accept_repeated_names(spark: SparkSession) -> None:
    """Lets this session read JSON objects that repeat a member name; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def spread(rows: DataFrame) -> DataFrame:
    """The rows dealt evenly over all cores, for steps that compute much on each row."""
    return rows.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in Python workers (once per Spark application).

    Operators that run Python on executors (Arrow kernels, pandas UDFs) call this. A local
    session ships a zip of the package with ``addPyFile``; cluster deployments install the
    package on every executor (or pass it with ``--py-files``) and ship it from here only when
    ``spark.quiver.shipPackage`` is ``true``. Setting it to ``false`` also skips it locally.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    default = "true" if sc.master.startswith("local") else "false"
    if spark.conf.get("spark.quiver.shipPackage", default).lower() != "true":
        _SHIPPED.add(app)
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="quiver-pkg-")
    archive = shutil.make_archive(os.path.join(out, "quiver"), "zip", os.path.dirname(pkg_dir), "quiver")
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (any Hadoop-compatible URI)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)

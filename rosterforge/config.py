"""Session settings and the shared folders that jobs write to.

Jobs write snapshots, reports and search state below one *work root*.  On a
cluster that root must be shared storage, so it is taken from the session:

1. ``spark.rosterforge.workDir`` when set;
2. otherwise a ``rosterforge`` folder beside the session's checkpoint folder
   (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).

Only a local-mode session without either setting gets a fresh temporary folder;
a cluster session without them is an error, because a machine-local folder is
not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "spark.rosterforge.workDir"
# How many tasks extract pages; unset, as many as a shuffle has.
EXTRACT_TASKS_KEY = "spark.rosterforge.extractTasks"

# Settings a session should carry for these jobs.  AQE re-plans joins at run time
# (broadcasting sides that turn out small, splitting skewed partitions), and the
# window-group limit threshold is raised so top-k filters over survivors (2,500
# per search group) still use the per-group limit instead of a full sort.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.windowGroupLimitThreshold": "20000",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rosterforge") -> SparkSession:
    """A local session for tests and small runs, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config(EXTRACT_TASKS_KEY, str(cores))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a temporary one only in local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running rosterforge jobs")
        configured = tempfile.mkdtemp(prefix="rosterforge-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Root folder for the tables jobs write (see module docstring)."""
    configured = spark.conf.get(WORK_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = checkpoint_dir(spark)
    return base.rstrip("/") + "/rosterforge"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, using the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory())

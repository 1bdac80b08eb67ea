"""Session-level helpers: table loading, task spreading and job-state folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: Partitions for page and workbook parsing; unset, files are parsed where they are read.
PARSE_PARTITIONS = "spark.changeaudit.parsePartitions"


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition rows to the number in ``spark.changeaudit.parsePartitions``, if it is set.

    Parsing costs far more CPU than reading. An archive that Spark reads in a
    few partitions, such as one small Parquet file, is parsed faster when its
    rows are spread first; a large one has partitions enough, and shuffling
    its raw content would only cost.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def work_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh folder for job state (checkpoints, written tables).

    The base is ``base`` when given, else the session's ``spark.checkpoint.dir``
    (or the context checkpoint directory), which on a cluster must be a shared
    file system. Only a local-mode session without either setting falls back
    to a temporary folder of this machine, and records it as the checkpoint
    directory for later calls.
    """
    root = base or spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        root = tempfile.mkdtemp(prefix="changeaudit-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"

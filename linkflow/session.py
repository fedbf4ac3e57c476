"""Session helpers: local sessions, the shared checkpoint folder and lineage cuts.

Iterative operators (components, shortest paths, model fitting) cut their lineage
by writing each round's state as Parquet under the cluster's checkpoint folder
(``spark.checkpoint.dir``) and reading it back. A written table survives the loss
of executors, keeps exact size statistics for the optimizer and is computed once.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "linkflow") -> SparkSession:
    """A local session configured as the library expects (UTC, AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialised state.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder. Only a
    local-mode session without either gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="linkflow-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


class Scratch:
    """A run-private folder under the checkpoint root for round-by-round state.

    Only folders created through this object are ever deleted, and only by it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.base = f"{checkpoint_root(spark)}/linkflow-{label}-{uuid.uuid4().hex[:12]}"
        self._made: dict[str, list[str]] = {}
        self._n = 0

    def write(self, df: DataFrame, name: str = "step") -> DataFrame:
        """Materialise ``df`` as Parquet in this run's folder and return the re-read table."""
        self._n += 1
        path = f"{self.base}/{name}-{self._n:05d}"
        df.write.mode("errorifexists").parquet(path)
        self._made.setdefault(name, []).append(path)
        return self.spark.read.parquet(path)

    def drop_older(self, name: str, keep: int = 2) -> None:
        """Delete all but the newest ``keep`` versions of the state called ``name``."""
        made = self._made.get(name, [])
        while len(made) > keep:
            self._delete(made.pop(0))

    def drop_all(self, keep: tuple[str, ...] = ()) -> None:
        """Delete every state this object wrote except the names in ``keep``."""
        for name in list(self._made):
            if name not in keep:
                while self._made[name]:
                    self._delete(self._made[name].pop(0))

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hpath, True)

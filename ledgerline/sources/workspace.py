"""Where a run keeps the tables it writes.

Stored outputs (silver, quality counts, summaries, published warehouse,
exports, streaming checkpoints) live in a run folder under the shared folder
the cluster names in ``spark.checkpoint.dir``, so every executor can read
them back and a lost executor never loses a stored table. The setting is read
from the session; only a local session that has none gets a fresh folder of
its own. Each session run writes under a folder it creates, and only ever
replaces paths inside that folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUN_FOLDERS: dict[str, "Workspace"] = {}


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new temporary folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


class Workspace:
    """The run folder of one Spark application, and the paths this run has written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._owned: set[str] = set()

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def write(self, df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
              **options: str) -> str:
        """Write ``df`` to ``path`` inside the run folder, replacing what this run wrote there before."""
        if not path.startswith(self.root + "/"):
            raise ValueError(f"{path} is outside the run folder {self.root}")
        writer = df.write.format(fmt).mode("overwrite").options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self._owned.add(path)
        return path

    def has(self, path: str) -> bool:
        return path in self._owned


def session_workspace(spark: SparkSession) -> Workspace:
    """The run folder of this Spark application, created on first use."""
    app = spark.sparkContext.applicationId
    ws = _RUN_FOLDERS.get(app)
    if ws is None:
        root = f"{shared_folder(spark)}/ledgerline-{app}-{uuid.uuid4().hex[:8]}"
        ws = Workspace(spark, root)
        _RUN_FOLDERS[app] = ws
    return ws

"""Run workspace: where stages keep their tables, checkpoints and staging data.

Everything lives below the shared folder that the cluster names in
``spark.checkpoint.dir``, so a lost executor or a restarted driver finds the
same files. A workspace never deletes anything it did not create itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return root.rstrip("/")


class Workspace:
    """A fresh folder and database for one job run.

    ``path(...)`` gives folders for checkpoints and staging; ``table(name)``
    gives a catalog name in the run's own database, so tables of different runs
    never collide. Pass ``root`` to reuse a workspace across restarts.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, name: str | None = None):
        self.spark = spark
        token = name or uuid.uuid4().hex[:12]
        self.root = root.rstrip("/") if root else f"{shared_root(spark)}/ledgerline/{token}"
        self.database = f"ll_{token}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/warehouse'")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *[p.strip("/") for p in parts]])

    def table(self, name: str) -> str:
        """Catalog identifier for a layer table such as ``silver.copa_lines``."""
        return f"`{self.database}`.`{name.replace('.', '__')}`"

    def table_path(self, name: str) -> str:
        return self.path("tables", name.replace(".", "__"))

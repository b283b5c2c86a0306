"""Where jobs store their tables.

Stored tables live under the shared folder the session names in
``spark.checkpoint.dir`` (the same folder reliable checkpoints use).  When that
is unset, they go under ``spark.sql.warehouse.dir`` in local mode, and a cluster
job stops with an error.  Each job run takes a fresh sub-folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, else, in local mode, its table warehouse folder.

    Reliable checkpoints (used to cut lineage) need a checkpoint folder; when the
    session names none, one is set inside the warehouse folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse or not sc.master.partition("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{warehouse.rstrip('/')}/_playtrace"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root.rstrip('/')}/_checkpoints")
    return root.rstrip("/")


@dataclass(frozen=True)
class Warehouse:
    """Locations of the stored tables of one pipeline."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Warehouse":
        return cls(f"{shared_root(spark)}/playtrace/{name}-{uuid.uuid4().hex[:12]}")

    @property
    def properties(self) -> str:
        return f"{self.root}/play_session_properties"

    @property
    def session_state(self) -> str:
        return f"{self.root}/session_state"

    @property
    def instances(self) -> str:
        return f"{self.root}/social_session_instances"

    @property
    def creators(self) -> str:
        return f"{self.root}/social_session_creators"

    @property
    def interactions(self) -> str:
        return f"{self.root}/social_session_interactions"

    @property
    def metrics(self) -> str:
        return f"{self.root}/social_session_metrics"

    @property
    def conformed(self) -> str:
        return f"{self.root}/conformed_events"

    @property
    def user_properties(self) -> str:
        return f"{self.root}/user_properties"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

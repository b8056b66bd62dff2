"""Session helpers: where jobs put the files they write.

Jobs that write sinks or streaming checkpoints place them under the shared
folder named by ``spark.checkpoint.dir``, which every executor can reach.
When the setting is missing on a local-mode session (tests, a laptop), a
fresh local folder is taken and recorded in the setting; on a cluster a
missing setting is an error, because a machine-local folder would not be
seen by other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DERBY_URL = "jdbc:derby:memory:sluice;create=true"


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (one is taken for local sessions when missing)."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="sluice-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/sluice-work/{name}-{uuid.uuid4().hex[:12]}"


def local_database_url(spark: SparkSession) -> str:
    """An embedded in-memory database for runs without a configured one.

    Only the JVM that opens it sees it, so it suits local-mode sessions; real
    loads pass the URL of a database server instead.
    """
    return spark.conf.get("spark.sluice.jdbc.url", DERBY_URL)

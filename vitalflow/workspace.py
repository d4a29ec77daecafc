"""Where jobs keep the tables they write.

Layer tables, lineage cuts and streaming progress go under the shared folder
the cluster names in ``spark.checkpoint.dir``.  Only a local session without
that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up once if it is missing."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="vitalflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share files."""
    return f"{shared_root(spark)}/vitalflow/{job}/{uuid.uuid4().hex}"


def checkpointed(df):
    """``df`` checkpointed (eagerly, reliably) into the session's shared folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, job: str):
    """``df`` written once to the shared folder as Parquet and read back.

    Later steps read only the columns they need, and a lost executor never
    repeats the work before them.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

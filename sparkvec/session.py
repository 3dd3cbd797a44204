"""Session helpers: the shared work folder and lineage cuts.

Jobs that persist state (stream checkpoints, snapshots of derived tables,
iterative algorithms) write under the folder the cluster names in
``spark.checkpoint.dir``; it must be shared storage that every executor and
the driver can reach.  A folder of our own is only chosen when the setting is
absent, as in a local test session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if the session has none."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.split("[")[0] == "local":
            root = tempfile.mkdtemp(prefix="sparkvec-checkpoints-")
        else:
            # On a cluster, the warehouse is the one folder that all machines share.
            root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_sparkvec_work")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "sparkvec", job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers.

    Jobs that score blocks in Python send their functions to the workers by
    reference. When the work folder is local (a single machine or a test), a
    zip of the package is written there and added once per application with
    ``addPyFile``, from where Spark distributes it; on shared cluster storage
    the package is expected to be installed on the executors.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        # Shared cluster storage: the package is expected to be installed on
        # the executors like any other dependency of the job.
        _SHIPPED.add(app)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    folder = work_folder(spark, "package").removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "sparkvec.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    _SHIPPED.add(app)

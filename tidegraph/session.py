"""Session construction and the shared scratch area for checkpoints and job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in the library assumes: UTC session time, adaptive execution
# with skew-join splitting, Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tidegraph", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster ``master`` stays ``None`` so spark-submit decides; ``conf``
    overrides defaults (shuffle partitions, ``spark.checkpoint.dir``, ...).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts, streaming checkpoints and job output tables live under it, so
    they survive the loss of an executor. Only a local-mode session without the
    setting gets a private folder; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="tidegraph-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(os.path.dirname(path), exist_ok=True)
    return path


def cut_lineage(df):
    """Materialise ``df`` into the reliable checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per session).

    Jobs that run Python inside tasks (pandas or Arrow functions, stateful
    processors) refer to functions of this package; the package is zipped into
    the shared scratch folder and added to every executor's Python path.
    """
    if spark.conf.get("tidegraph.shipped", "false") == "true":
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = scratch_path(spark, "package")
    if "://" in target:
        local = tempfile.mkdtemp(prefix="tidegraph-pkg-")
        archive = shutil.make_archive(os.path.join(local, "tidegraph"), "zip", os.path.dirname(package_dir), "tidegraph")
    else:
        os.makedirs(target, exist_ok=True)
        archive = shutil.make_archive(os.path.join(target, "tidegraph"), "zip", os.path.dirname(package_dir), "tidegraph")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("tidegraph.shipped", "true")

"""Session settings and storage locations shared by the jobs."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

UTC = "UTC"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Jobs read ``spark.checkpoint.dir`` from the session. On a cluster it must
    name shared storage, so a missing setting is an error there. Only a local
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    # As written: the context's own checkpoint folder is a new one for each
    # application, and progress kept there would be lost on a restart.
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so "
            "checkpoints and tables survive executor loss"
        )
    root = tempfile.mkdtemp(prefix="aerolens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def dataset_tag(base_dir: str) -> str:
    """A short stable name for an input folder, so outputs of different
    inputs never mix under one checkpoint root."""
    return hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """Folder under the checkpoint root for a job over ``base_dir``."""
    return "/".join([checkpoint_root(spark), "aerolens", dataset_tag(base_dir), *parts])

"""Session helpers: a recommended session and the shared work folder.

Jobs that write intermediate tables (quarantine tables, merged sales, report
partitions, streaming progress) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors and survives
the loss of any one of them, which a machine-local temporary folder does not.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

#: Settings every job in this package is written for. Adaptive execution
#: coalesces small shuffle partitions, turns sort-merge joins into broadcast
#: joins when a side turns out small, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

#: The application that has this package's code already.
_shipped: dict[str, str] = {}


def build_session(app_name: str = "tillroll", master: str | None = None) -> SparkSession:
    """Create or reuse a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``SparkContext.getCheckpointDir()`` (set by ``setCheckpointDir`` or
    ``spark.checkpoint.dir``) and falls back to the raw setting. Raises when
    neither is set: writing to a folder only one machine sees would lose data
    when an executor is lost.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tillroll/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Send this package's code to the executors, once for each application.

    Functions that run in Python workers are found there by their module's
    name, and the workers know only what is installed or shipped.
    """
    sc = spark.sparkContext
    if _shipped.get("to") == sc.applicationId:
        return
    package = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="run-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _shipped["to"] = sc.applicationId

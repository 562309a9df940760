"""Where jobs keep what they write: models, streaming checkpoints and result tables.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor can read it back and a lost
executor never takes written state with it. Only when the setting is absent
in a run on a single machine is a fresh private folder created and registered.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

from riskloom.sources.tables import table_path

_WORKSPACE_NAME = "riskloom"
# Optional session setting that places the workspace elsewhere than the checkpoint folder.
WORKSPACE_CONF = "riskloom.workspace.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with Spark; a private one is created only on a single machine."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        sc.setCheckpointDir(_configured_root(spark) or _private_root(spark))
        root = sc.getCheckpointDir()
    return root


def _configured_root(spark: SparkSession) -> str | None:
    return spark.conf.get(WORKSPACE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)


def _private_root(spark: SparkSession) -> str:
    master = spark.sparkContext.master
    if not re.match(r"local(\[|$)", master):
        raise RuntimeError(f"spark.checkpoint.dir must name a folder that all executors share (master: {master})")
    return tempfile.mkdtemp(prefix="riskloom-checkpoints-")


def _folder(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder of this library for one input folder, known by the input folder's path."""
    root = _configured_root(spark) or os.path.dirname(checkpoint_root(spark).rstrip("/"))
    path = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    key = hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]
    return "/".join([root.rstrip("/"), _WORKSPACE_NAME, key, *parts])


def input_key(spark: SparkSession, tables_dir: str, tables: tuple[str, ...]) -> str:
    """Digest of the named tables' files: their names, sizes and modification times, as they are now."""
    digest = hashlib.sha1()
    for table in sorted(tables):
        fs, path, _ = _hadoop_fs(spark, table_path(tables_dir, table))
        for status in sorted(fs.listStatus(path), key=lambda st: st.getPath().getName()):
            digest.update(f"{table}/{status.getPath().getName()}:{status.getLen()}:{status.getModificationTime()};".encode())
    return digest.hexdigest()[:16]


def stream_workspace(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder for a stream's checkpoint and sinks.

    It changes neither with new files in the input folder nor with the code, so
    a restarted stream finds its checkpoint and resumes.
    """
    return _folder(spark, tables_dir, "streams", *parts)


def model_workspace(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder for trained models, which stay until someone trains anew."""
    return _folder(spark, tables_dir, "models", *parts)


def workspace(spark: SparkSession, tables_dir: str, *parts: str, inputs: tuple[str, ...]) -> str:
    """A folder for tables derived from the input tables ``inputs``.

    It is keyed by those tables' present files and by this code's version, so a
    change to either never reuses stale tables, and other tables don't matter.
    """
    return _folder(spark, tables_dir, "tables", CODE_VERSION, input_key(spark, tables_dir, inputs), *parts)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per SparkContext.

    Jobs that run Python on executors (file decoding, request decoding) call
    this. It zips the package on the driver and hands it to ``addPyFile``,
    which is what ``spark-submit --py-files`` does for a deployed job.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or "riskloom" in spark.conf.get("spark.submit.pyFiles", ""):
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="riskloom-pyfiles-"), "riskloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def _code_version() -> str:
    """Digest of this package's source, so derived tables never outlive the code that wrote them."""
    digest = hashlib.sha1()
    package_dir = os.path.dirname(os.path.abspath(__file__))
    for folder, _, files in sorted(os.walk(package_dir)):
        for name in sorted(files):
            if name.endswith(".py") or name.endswith(".sql"):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode())
                    digest.update(fh.read())
    return digest.hexdigest()[:12]


CODE_VERSION = _code_version()


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the (possibly distributed) file system."""
    fs, jpath, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def finished_runs(spark: SparkSession, path: str) -> list[str]:
    """The finished runs in a folder (named ``run-...``), oldest first; none when the folder is missing."""
    fs, jpath, _ = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    found = [st for st in fs.listStatus(jpath) if st.getPath().getName().startswith("run-")]
    return [f"{path}/{st.getPath().getName()}" for st in sorted(found, key=lambda st: st.getModificationTime())]


def materialize(spark: SparkSession, path: str, build, partition_by: list[str] | None = None):
    """Read the Parquet table at ``path``, writing it first from ``build()`` when absent.

    The table is written under a fresh sibling name and renamed into place,
    so readers never see a half-written table and a concurrent writer that
    loses the race simply reads the winner's table.
    """
    import uuid

    if not path_exists(spark, path + "/_SUCCESS"):
        staging = f"{path}.staging-{uuid.uuid4().hex[:8]}"
        writer = build().write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staging)
        publish(spark, staging, path)
    return spark.read.parquet(path)


def publish(spark: SparkSession, staging: str, path: str) -> None:
    """Rename a fully written staging folder (made by this run) to ``path``, unless another run got there first."""
    fs, jstaging, jvm = _hadoop_fs(spark, staging)
    target = jvm.org.apache.hadoop.fs.Path(path)
    if not fs.exists(target):
        fs.mkdirs(target.getParent())
        if fs.rename(jstaging, target):
            return
    fs.delete(jstaging, True)

"""Spark session and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of this library expects; AQE re-plans joins and
# coalesces shuffle partitions at runtime, and skew-join splitting handles
# the hot sentinel session and placeholder customer ids.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "riskloom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, model tables and stream checkpoints below
    it, so executors on any node can read them back after a loss. Only a
    local-mode session without the setting gets a fresh temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="riskloom-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path below the shared folder, unique to this call."""
    return "/".join([shared_dir(spark), "riskloom", *parts, uuid.uuid4().hex])


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A deterministic path below the shared folder (for resumable outputs)."""
    return "/".join([shared_dir(spark), "riskloom", *parts])


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path`` and the path as Hadoop sees it.

    Every marker and metadata file goes through it, so a path without a scheme
    means the cluster's default file system for them as it does for tables.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def absolute_path(spark: SparkSession, path: str) -> str:
    """``path`` from the root of its file system, without scheme and host."""
    fs, hpath = _file_system(spark, path)
    return fs.makeQualified(hpath).toUri().getPath()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time in ms) of every file at or below ``path``, sorted."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return []
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        st = files.next()
        found.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return sorted(found)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file whole: a reader sees the old content or the new, never a part."""
    fs, hpath = _file_system(spark, path)
    tmp = hpath.suffix(".tmp-" + uuid.uuid4().hex)
    out = fs.create(tmp, True)
    out.write(bytearray(data))
    out.close()
    jvm = spark.sparkContext._jvm
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(hpath), how)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or metadata file next to table outputs."""
    write_bytes(spark, path, text.encode("utf-8"))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a marker written by :func:`write_text`; None when absent."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark context.

    Operators that run pandas code on executors pickle functions of this
    package by reference, so workers must import it. The package is zipped
    into the shared folder and registered with ``addPyFile``, which ships it
    to every executor, including ones added later.
    """
    import hashlib
    import io
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    digest = hashlib.sha256()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    arc = os.path.join("riskloom", os.path.relpath(full, root))
                    with open(full, "rb") as fh:
                        data = fh.read()
                    digest.update(arc.encode() + data)
                    zf.writestr(arc, data)
    version = digest.hexdigest()[:12]
    key = (id(spark.sparkContext), version)
    if key in _SHIPPED:
        return
    path = stable_path(spark, "pyfiles", f"riskloom-{version}.zip")
    if not path_exists(spark, path):
        write_bytes(spark, path, buf.getvalue())
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(key)


"""Small file-system helpers on the cluster's Hadoop file system (HDFS, S3, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text``; False when it already exists (first writer wins)."""
    fs, p = _path(spark, path)
    try:
        out = fs.create(p, False)
    except Exception as exc:  # the JVM raises FileAlreadyExistsException
        if exists(spark, path):
            return False
        raise exc
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs, p = _path(spark, path)
    inp = fs.open(p)
    try:
        return str(spark._jvm.org.apache.commons.io.IOUtils.toString(inp, "UTF-8"))
    finally:
        inp.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    if not exists(spark, path):
        return []
    fs, p = _path(spark, path)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a shared folder, or pass an explicit output folder"
        )
    return root.rstrip("/")


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def stamp(spark: SparkSession, path: str) -> tuple[int, int]:
    """(modification time, length) of a file or folder, to notice a replaced table."""
    fs, p = _path(spark, path)
    st = fs.getFileStatus(p)
    return int(st.getModificationTime()), int(st.getLen())

"""Session-level helpers: the shared work folder and Hadoop file-system access.

Everything that touches files outside a DataFrame read or write goes through
the Hadoop ``FileSystem`` of the path, so local folders, HDFS and object stores
behave the same. These calls are metadata operations on the Spark driver; no
data rows pass through them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs put checkpoints and intermediate tables below it. The setting is read
    from the session; it must name storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob; unlike Spark's readers this sees ``_`` files."""
    fs, p = _path(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return [str(s.getPath().toString()) for s in found]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file (a completion marker), replacing any old one."""
    fs, p = _path(spark, path)
    fs.create(p, True).close()


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    fs, p = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, p = _path(spark, path)
    jvm = _jvm(spark)
    stream = fs.open(p)
    try:
        return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _path(spark, src)
    _, q = _path(spark, dst)
    fs.mkdirs(q.getParent())
    return bool(fs.rename(p, q))


def set_times(spark: SparkSession, path: str, millis: int) -> None:
    fs, p = _path(spark, path)
    fs.setTimes(p, int(millis), -1)


def list_files(spark: SparkSession, root: str) -> list[tuple[str, int, int]]:
    """Every file below ``root`` as ``(relative path, size, modified millis)``."""
    fs, p = _path(spark, root)
    if not fs.exists(p):
        return []
    base = str(fs.makeQualified(p).toString()).rstrip("/") + "/"
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        full = str(st.getPath().toString())
        out.append((full[len(base):] if full.startswith(base) else full, int(st.getLen()), int(st.getModificationTime())))
    return out


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI of its file system (``file:/...``, ``hdfs://...``)."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p).toString())


def size_of(spark: SparkSession, path: str) -> int:
    """Total bytes of the files below ``path``."""
    fs, p = _path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def materialise(df):
    """``df`` computed once and stored under the shared checkpoint folder.

    For intermediate results that several branches of a plan read: they are
    computed once instead of once per branch, and a lost executor costs a
    re-read rather than a recomputation from the raw tables.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)

"""Small file-system steps on the cluster's file system.

Tables are written by Spark; these helpers only list folders and write the
tiny marker files that publish a snapshot. They go through the Hadoop file
system of the session, so the same code serves local disks, HDFS and object
stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file in one step; it replaces an older file of the name."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds. Only for a folder that the calling job
    made itself in the same run and that nothing reads any more."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of every file under ``paths`` (name, size, modification
    time); it changes whenever a file is added, removed or rewritten."""
    import hashlib

    digest = hashlib.sha256()
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            digest.update(f"missing:{path}".encode())
            continue
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:24]

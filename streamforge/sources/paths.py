"""File-system checks that work on any Hadoop file system Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def write_once(spark: SparkSession, path: str, text: str) -> str:
    """What the small file ``path`` holds; ``text`` is written if there is none yet.

    A job that is repeated after a failure so finds what its first run settled on.
    """
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        source = fs.open(hpath)
        try:
            found = bytes(source.readAllBytes()).decode("utf-8")
        finally:
            source.close()
        # a run that stopped between creating and filling the file left it empty
        if found:
            return found
    target = fs.create(hpath, True)
    try:
        target.write(bytearray(text, "utf-8"))
    finally:
        target.close()
    return text


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    return [found.getPath().getName() for found in fs.listStatus(hpath)] if fs.exists(hpath) else []


def entries(spark: SparkSession, path: str) -> int:
    """How many files and folders ``path`` holds; 0 if it does not exist."""
    return len(names(spark, path))


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to stream from, and a file-name filter when ``path`` is one file.

    A file stream source watches a directory; a single landed file is streamed
    as its folder filtered to that file name.
    """
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return folder or "/", name
    return path, None

"""File utilities for any Hadoop-compatible file system available to the Spark session."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    if exists(spark, new_path):
        raise FileExistsError(f"{new_path} already exists")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"{path} could not be renamed to {new_path}")


def sibling_path(spark: SparkSession, path: str, pattern: str) -> str:
    """Return a sibling path named by ``pattern``, with ``{}`` replaced by the path's base name."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    if hadoop_path.isRoot():
        raise ValueError(f"{path} is the root of its file system")
    return f"{hadoop_path.getParent().toString().rstrip('/')}/{pattern.format(hadoop_path.getName())}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a settings or model file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"No such file: {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()

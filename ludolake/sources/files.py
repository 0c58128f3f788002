"""Lightweight metadata operations on any Spark-supported file system (local, HDFS, object store)."""

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if the path does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_file_statuses(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of a file, or of every file under a folder."""
    fs, hadoop_path = resolve_path(spark, path)
    statuses = []
    iterator = fs.listFiles(hadoop_path, True)
    while iterator.hasNext():
        status = iterator.next()
        statuses.append(
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
        )
    return sorted(statuses)


def move_if_target_absent(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` if it exists and ``target`` does not."""
    (fs, src), (_, dst) = resolve_path(spark, source), resolve_path(spark, target)
    if fs.exists(src) and not fs.exists(dst) and not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")

"""File and folder utilities for any file system that Spark can write to."""

from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# By default, a file stream ignores files more than a week older than the latest one it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem and Path for a path, using the session's credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified URI (see ``make_folder``), for use on executors."""
    return FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it doesn't exist and return its fully qualified URI."""
    file_system, folder = resolve_hadoop_path(spark, path)
    file_system.mkdirs(folder)
    return file_system.makeQualified(folder).toString()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder doesn't exist."""
    file_system, folder = resolve_hadoop_path(spark, path)
    if not file_system.exists(folder):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(folder)
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder, recursively."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    file_system, target_path = resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, file = resolve_hadoop_path(spark, path)
    stream = file_system.create(file, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, file = resolve_hadoop_path(spark, path)
    stream = file_system.open(file)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()

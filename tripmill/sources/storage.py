"""File utilities that use the Hadoop FileSystem API, so they work on any storage Spark can read."""

from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Writer options that make Spark write the success marker even if the cluster has disabled it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.exists(jvm_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the Spark job that wrote ``folder`` committed all its files."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly in ``folder``, or an empty list if it is missing."""
    filesystem, jvm_path = hadoop_path(spark, folder)
    if not filesystem.exists(jvm_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in filesystem.listStatus(jvm_path)
    )


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted file paths directly in ``path``, or just its own path if it is a file."""
    filesystem, jvm_path = hadoop_path(spark, path)
    entries = filesystem.listStatus(jvm_path)
    return sorted(
        entry.getPath().toString() for entry in entries if not entry.isDirectory()
    )


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).toUri().toString()


def read_line(spark: SparkSession, path: str) -> str:
    """Read the first line of an ASCII text file."""
    filesystem, jvm_path = hadoop_path(spark, path)
    with closing(filesystem.open(jvm_path)) as stream:
        return stream.readLine()


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Create a single-line ASCII text file. The file must not already exist."""
    filesystem, jvm_path = hadoop_path(spark, path)
    with closing(filesystem.create(jvm_path, False)) as stream:
        stream.writeBytes(f"{line}\n")

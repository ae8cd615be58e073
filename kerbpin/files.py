"""Path and directory helpers backed by the same Hadoop FileSystem that Spark uses."""

from pyspark.sql import SparkSession


def join_path(folder: str, name: str) -> str:
    """Append ``name`` to ``folder``, which may be a URI."""
    return f"{str(folder).rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """List the names directly under ``folder`` that start with ``prefix``; empty if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = _get_hadoop_class(spark, "GlobFilter")(f"{prefix}*")
    return [
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    ]


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Only use this on directories the caller created."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark.sparkContext._jvm, f"org.apache.hadoop.fs.{class_name}")

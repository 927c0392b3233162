"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_child_names(
    spark: SparkSession, directory: str, prefix: str = ""
) -> list[str]:
    """Return the sorted entry names starting with `prefix`, or [] if the directory is missing."""
    fs, pattern = resolve_hadoop_path(spark, f"{directory}/{prefix}*")
    return sorted(status.getPath().getName() for status in fs.globStatus(pattern) or ())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def move_if_present(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file or directory, if it exists, to a new path on the same file system."""
    fs, source_path = resolve_hadoop_path(spark, path)
    if fs.exists(source_path):
        _, target_path = resolve_hadoop_path(spark, destination)
        if not (
            fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
        ):
            raise OSError(f"could not move {path} to {destination}")

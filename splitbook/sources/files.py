"""File utilities for any Hadoop-compatible file system configured in Spark."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Marker file that Spark adds to a directory after a successful write, if the writer option is set.
SUCCESS_FILE = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def get_file_system(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def find_files(spark: SparkSession, pattern: str) -> list[str]:
    """List the files that match a glob pattern, excluding directories."""
    fs, path = get_file_system(spark, pattern)
    return [
        status.getPath().toString()
        for status in fs.globStatus(path) or []
        if status.isFile()
    ]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, with its file system scheme and absolute path."""
    fs, path = get_file_system(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = get_file_system(spark, location)
    return fs.exists(path)


def move(spark: SparkSession, location: str, destination: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    (fs, path), (_, new_path) = get_file_system(spark, location), get_file_system(
        spark, destination
    )
    fs.mkdirs(new_path.getParent())
    if fs.exists(new_path) or not fs.rename(path, new_path):
        raise OSError(f"Could not move {location} to {destination}.")


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a directory if it exists. Intended for directories created by this run."""
    fs, path = get_file_system(spark, location)
    fs.delete(path, True)

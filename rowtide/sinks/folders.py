"""Directory operations for any Hadoop-compatible file system that Spark can access."""

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme and authority."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    file_system, hadoop_path = resolve_path(spark, path)
    return [
        status.getPath().toString()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    ]


def create_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def publish_folder(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Publish a fully written staging directory by renaming it to a new target path."""
    file_system, source_path = resolve_path(spark, staging_path)
    if not file_system.rename(source_path, resolve_path(spark, target_path)[1]):
        raise OSError(f"could not publish {staging_path} as {target_path}")

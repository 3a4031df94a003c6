"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def bytes_per_task(spark: SparkSession) -> int:
    """Return the session's maximum input partition size in bytes."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the entries in a directory, excluding the success marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return len(fs.listStatus(hadoop_path)) - exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_folders_with_marker(
    spark: SparkSession, parent: str, marker: str
) -> list[str]:
    """List the names of the immediate subdirectories of `parent` that contain a `marker` file."""
    fs, pattern = _resolve_hadoop_path(spark, f"{parent}/*/{marker}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    ]


def list_subfolders(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """List the directories exactly `depth` levels below `folder`, as relative paths."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path)
    names = [status.getPath().getName() for status in statuses if status.isDirectory()]
    if depth == 1:
        return names
    subpaths = {
        name: list_subfolders(spark, f"{folder}/{name}", depth - 1) for name in names
    }
    return [f"{name}/{path}" for name, paths in subpaths.items() for path in paths]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a directory that this application has just written to its final path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1])


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory created by this application."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Register a scratch directory created by this application for deletion on exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

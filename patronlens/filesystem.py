"""Small-file operations on any Hadoop-compatible file system (HDFS, object stores, local)."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, for libraries that do not know Spark's default file system."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any output path already exists, so that a job can fail fast."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists; give the output a new path")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` as UTF-8, overwriting any existing file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Like :func:`write_text`, but atomic: readers see either the old or the new content, never a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = filesystem.makeQualified(hadoop_path)
    temp_path = hadoop.Path(
        hadoop_path.getParent(), f".{hadoop_path.getName()}.{uuid.uuid4().hex}"
    )
    write_text(spark, temp_path.toString(), text)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(filesystem.getUri(), filesystem.getConf()).rename(
        temp_path, hadoop_path, options
    )


class TemporaryFolder:
    """A uniquely named directory created under ``parent``. Call :meth:`remove` when it is no longer needed."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/scope-{uuid.uuid4().hex}"
        self._filesystem, self._location = _resolve_hadoop_path(spark, self.path)
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._filesystem.delete(self._location, True)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/patronlens-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path

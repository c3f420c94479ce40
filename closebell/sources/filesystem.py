"""Folder metadata helpers built on the Hadoop FileSystem API, so they work with any location Spark can read."""

import re
from collections.abc import Collection

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _as_list(spark: SparkSession, array: JavaObject) -> JavaObject:
    return getattr(spark._jvm, "scala.Predef").genericWrapArray(array).toList()


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = _hadoop_class(spark, "fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.exists(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that every reader resolves it the same way."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).toString()


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist, and return its fully qualified URI."""
    filesystem, jvm_path = hadoop_path(spark, path)
    filesystem.mkdirs(jvm_path)
    return filesystem.makeQualified(jvm_path).toUri().toASCIIString()


def get_file_count_and_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under the folder and their total size in bytes."""
    filesystem, jvm_path = hadoop_path(spark, folder)
    summary = filesystem.getContentSummary(jvm_path)
    return summary.getFileCount(), summary.getLength()


def find(spark: SparkSession, folder: str, pattern: str) -> list[list[str]]:
    """Return the sorted matches of a glob pattern, each as a list of path components relative to ``folder``."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    filesystem, jvm_path = hadoop_path(spark, f"{escaped_folder}/{pattern}")
    depth = pattern.count("/") + 1
    paths = _hadoop_class(spark, "fs.FileUtil").stat2Paths(
        filesystem.globStatus(jvm_path)
    )
    if not paths:
        return []
    # Fetch all paths as a single string: one JVM round trip instead of several per path.
    return sorted(
        path.split("/")[-depth:]
        for path in _as_list(spark, paths).mkString("\0").split("\0")
    )


def get_input_paths(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of a DataFrame, including empty files. Reuses Spark's file listing."""
    spark = df.sparkSession
    uris = _as_list(spark, df._jdf.inputFiles())
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    input_files = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    return input_files.select(
        F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B"))).alias("path")
    )


def glob_any_of(values: Collection[object]) -> str:
    """Build a glob matching any of the plain values. A single value is looked up without listing its folder."""
    alternatives = ",".join(map(str, values))
    return alternatives if len(values) == 1 else f"{{{alternatives}}}"


def write_file(spark: SparkSession, path: str, contents: bytes) -> None:
    """Write a small new file to a temporary path and rename it, so readers never see a partial file."""
    folder, _, name = path.rpartition("/")
    filesystem, temp_path = hadoop_path(spark, f"{folder}/.{name}.tmp")
    file = filesystem.create(temp_path)
    try:
        file.write(contents)
    finally:
        file.close()
    if not filesystem.rename(temp_path, hadoop_path(spark, path)[1]):
        raise OSError(f"Could not write {path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders if the file does not exist."""
    filesystem, jvm_path = hadoop_path(spark, path)
    filesystem.createNewFile(jvm_path)

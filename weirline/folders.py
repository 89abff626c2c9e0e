"""Shared storage utilities built on the same Hadoop FileSystem API that Spark writes through."""

import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def contains_files(spark: SparkSession, path: str) -> bool:
    """Return whether a recursive listing of ``path`` finds any file. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.listFiles(hadoop_path, True).hasNext()


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it is missing, and return its fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM to fetch the listing in one Py4J call instead of several per entry.
    entries = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        entries
    ).mkString("\0")
    return [entry.rpartition("/")[2] for entry in listing.split("\0") if entry]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    spark._jvm.org.apache.hadoop.fs.FileUtil.write(fs, hadoop_path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


class ManagedFolder:
    """A uniquely named folder created and owned by the library, which never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = ensure_folder(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def publish_as(self, target: str) -> None:
        """Rename the folder to ``target`` to publish its files atomically."""
        rename(self._spark, self.path, target)
        self.path = target

    def discard(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def discard_contents(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        for entry in fs.listStatus(hadoop_path):
            fs.delete(entry.getPath(), True)

    def discard_at_exit(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read ``path`` recursively as a streaming DataFrame.

    Each micro-batch reads all new files, so files published together are processed together.
    ``maxFileAge`` is raised because Spark by default ignores files over a week older than the newest one.
    """
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d", "lineSep": "\n"}
    return spark.readStream.load(path, file_format, schema, **options)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. A local session that names none gets a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_folder = ManagedFolder(spark, Path(tempfile.gettempdir()).as_uri(), "weirline")
    temp_folder.discard_at_exit()
    context.setCheckpointDir(temp_folder.path)
    return context.getCheckpointDir()


def scratch(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    folder = ManagedFolder(spark, get_checkpoint_root(spark), f"weirline-{purpose}")
    folder.discard_at_exit()
    return folder


def materialize(
    rows: DataFrame,
    folder: ManagedFolder | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    This truncates the lineage in a way that tolerates executor loss. It also gives Spark accurate size
    statistics, so a later join broadcasts the result only if it is below the broadcast threshold.
    """
    spark = rows.sparkSession
    path = (folder or scratch(spark, "rows")).path
    rows.write.parquet(path, mode="append", partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)

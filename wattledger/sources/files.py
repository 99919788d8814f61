"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Spark adds this marker file to an output directory once the whole write has succeeded, if the option is enabled.
SUCCESS_FILE = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Folder:
    """A directory on the local file system, HDFS or an object store, depending on its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        file_system, hadoop_path = self._locate()
        return file_system.makeQualified(hadoop_path).toString()

    def _locate(self, name: str = ""):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def has(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory called ``name``."""
        file_system, hadoop_path = self._locate(name)
        return file_system.exists(hadoop_path)

    def is_empty(self) -> bool:
        """Return whether this directory is empty or does not exist."""
        file_system, pattern = self._locate("*")
        return not file_system.globStatus(pattern)

    def subfolders(self, holding: str | None = None) -> list[str]:
        """Return sorted subdirectory names, optionally only those containing the file named by ``holding``."""
        file_system, pattern = self._locate(f"*/{holding}" if holding else "*")
        statuses = file_system.globStatus(pattern) or []
        if holding:
            return sorted(status.getPath().getParent().getName() for status in statuses)
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def write_text(self, name: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        file_system, hadoop_path = self._locate(name)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        file_system, hadoop_path = self._locate(name)
        stream = file_system.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ManagedFolder(Folder):
    """A randomly named directory that this object creates and can therefore safely delete."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}_{uuid4().hex}")
        file_system, hadoop_path = self._locate()
        file_system.mkdirs(hadoop_path)

    def hand_over(self, name: str, target: Folder) -> None:
        """Move the file or subdirectory ``name`` to ``target``, which must not exist yet."""
        file_system, source_path = self._locate(name)
        if not file_system.rename(source_path, target._locate()[1]):
            raise OSError(f"could not move {self.path}/{name} to {target.path}")

    def remove(self) -> None:
        file_system, hadoop_path = self._locate()
        file_system.delete(hadoop_path, True)

"""Folder operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop ``FileSystem`` wrapper for operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        folder = self._hadoop_path(self.path)
        entries = self._files.listStatus(folder) if self._files.exists(folder) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def touch(self, name: str) -> None:
        """Create an empty file; fail if it exists."""
        self._files.create(self._entry(name), False).close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not rename {self.child(name)} to {new_name}")

    def delete(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries the caller created in this run."""
        self._files.delete(self._entry(name), True)
        self._files.cancelDeleteOnExit(self._entry(name))

    def delete_on_exit(self, name: str) -> None:
        """Create a subfolder that is deleted when the application exits."""
        self._files.mkdirs(self._entry(name))
        self._files.deleteOnExit(self._entry(name))

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))

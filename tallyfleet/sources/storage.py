"""Small-file operations on any file system accessible to Spark."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system, identified by path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def child(self, name: str) -> str:
        """Return the path of an entry under this directory."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._at(name))

    def names(self, subdir: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        file_statuses = (
            self._files.listStatus(self._at(subdir)) if self.has(subdir) else []
        )
        return [status.getPath().getName() for status in file_statuses]

    def uri(self, name: str) -> str:
        """Return the entry's fully qualified URI, independent of the working directory."""
        return self._files.makeQualified(self._at(name)).toString()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file. Fails if the file already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, name: str, new_name: str) -> bool:
        """Rename a file, returning False if the destination already exists."""
        if not self.has(new_name) and self._files.rename(
            self._at(name), self._at(new_name)
        ):
            return True
        if not self.has(new_name):
            raise OSError(f"{self.child(name)} cannot be renamed.")
        return False

    def _at(self, name: str):
        return self._hadoop_path(self.child(name))

"""File system operations that Spark's readers and writers don't provide.

These use the session's Hadoop FileSystem, so they support the same storage and credentials as
Spark. They handle only file metadata and small marker files, never row data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_SEPARATOR = "\0"


class Storage:
    """A wrapper around the Hadoop FileSystem for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return ``path`` as an absolute path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of the file or directory at ``path``."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """List the names directly inside ``directory``. Empty if it doesn't exist."""
        hadoop_path = self._path(directory)
        if not self._files.exists(hadoop_path):
            return []
        return [
            path.rpartition("/")[2]
            for path in self._paths(self._files.listStatus(hadoop_path))
        ]

    def glob(self, pattern: str) -> list[str]:
        """Return the qualified paths matching ``pattern``, including hidden ones."""
        return self._paths(self._files.globStatus(self._path(pattern)))

    def make_folder(self, directory: str) -> None:
        if not self._files.mkdirs(self._path(directory)):
            raise OSError(f"cannot make the folder {directory}")

    def make_temporary_folder(self, directory: str) -> None:
        """Create a new directory that is deleted recursively when the application exits."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self.make_folder(directory)
        self._files.deleteOnExit(self._path(directory))

    def remove_working_copy(self, directory: str) -> None:
        """Delete a directory of intermediate data that the caller wrote during this run."""
        self._files.delete(self._path(directory), True)

    def move(self, source: str, target: str) -> None:
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_path = f"{path}.draft"
        stream = self._files.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def _paths(self, statuses) -> list[str]:
        # Concatenate in the JVM, since fetching entries individually costs several Py4J calls each.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        if not paths:
            return []
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        return path_seq.mkString(_SEPARATOR).split(_SEPARATOR)

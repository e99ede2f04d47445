"""Hadoop file system operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a folder."""
        return self._fs.isDirectory(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children."""
        children = self._fs.listStatus(self._path(folder))
        return sorted(child.getPath().getName() for child in children)

    def bytes_in(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder, without opening them."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or folder, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

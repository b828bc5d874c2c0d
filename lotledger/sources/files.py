"""File system operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so a path can be any URI that Spark can read.
"""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_own = False

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def child_names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it doesn't exist."""
        children = self._files.listStatus(self._path) if self.exists() else []
        return [child.getPath().getName() for child in children]

    def size(self) -> int:
        """Return the total size of all files in bytes, or 0 if the path doesn't exist."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def stamp(self) -> list[tuple[str, int, int]]:
        """Return each file's path, size and modification time, for change detection."""
        fingerprints = []
        files = self._files.listFiles(self._path, True) if self.exists() else None
        while files and files.hasNext():
            file = files.next()
            fingerprints.append(
                (file.getPath().toString(), file.getLen(), file.getModificationTime())
            )
        return sorted(fingerprints)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not create {self.path}")

    def create_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists() or not self._files.mkdirs(self._path):
            raise OSError(f"could not create {self.path}")
        self._files.deleteOnExit(self._path)
        self._is_own = True

    def remove_temporary_folder(self) -> None:
        """Delete the temporary directory early. Only the instance that created it may do so."""
        if not self._is_own:
            raise PermissionError(f"{self.path} was not created here")
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

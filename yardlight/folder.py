"""File system operations not provided by Spark's reader and writer."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system available to the session. Names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def address(self, name: str) -> str:
        """Return the fully qualified path of ``name``, including the file system scheme."""
        return self._files.makeQualified(self._at(name)).toString()

    def exists(self) -> bool:
        """Check whether the path exists."""
        return self._files.exists(self._path_class(self.path))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths matching a glob pattern, in ascending order."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._at(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others, or None if nothing matches."""
        statuses = self._files.globStatus(self._at(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small text file atomically by renaming a temporary file. Return False if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._at(name)
        self._files.mkdirs(target.getParent())
        if not self._files.exists(target) and self._files.rename(
            self._at(temp_name), target
        ):
            return True
        self.discard(temp_name)
        return False

    def discard(self, name: str) -> None:
        """Recursively delete a temporary file or staging folder that the caller just created under a unique name."""
        self._files.delete(self._at(name), True)

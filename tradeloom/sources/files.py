"""File utilities for any Hadoop-compatible file system, using the session's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on storage shared by the whole cluster. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, location: str):
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._fs.makeQualified(self._path(location)).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._path(self / name))

    def make_subfolder(self, name: str) -> str:
        self._fs.mkdirs(self._path(self / name))
        return self / name

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. Use only on directories created by this run."""
        self._fs.deleteOnExit(self._path(self.location))

    def subfolders(self, name: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories of ``name``."""
        statuses = self._fs.listStatus(self._path(self / name))
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(self / name))
        try:
            return self._apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically by writing a temporary file and renaming it. Return False if it already exists."""
        temp_path = self._path(self / f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.holds(name) and self._fs.rename(
            temp_path, self._path(self / name)
        )

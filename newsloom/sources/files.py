"""Folder operations built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from pyspark.sql import SparkSession


class Folder:
    """A path on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self, pattern: str, last: int | None = None) -> list[str]:
        """Return the sorted names matching a glob, or only the ``last`` N. Empty if the folder does not exist."""
        statuses = self._system.globStatus(self._hadoop_path(self.child(pattern))) or ()
        return [
            statuses[index].getPath().getName()
            for index in range(len(statuses))[-last if last else 0 :]
        ]

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted full paths matching a glob of any depth."""
        statuses = self._system.globStatus(self._hadoop_path(self.child(pattern))) or ()
        return sorted(status.getPath().toString() for status in statuses)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._hadoop_path(self.path)).toString()

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._hadoop_path(self.path)).isFile()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._system.create(self._hadoop_path(self.child(name)), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_name: str, name: str) -> None:
        """Commit a staging subfolder by renaming it to ``name``, which must not already exist."""
        target = self._hadoop_path(self.child(name))
        if self._system.exists(target) or not self._system.rename(
            self._hadoop_path(self.child(staging_name)), target
        ):
            raise OSError(
                f"could not publish {self.child(staging_name)} as {self.child(name)}"
            )

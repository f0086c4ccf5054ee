"""File operations that the DataFrame API lacks, for any file system that Spark supports."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._system = self._resolve("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _resolve(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._system.exists(self._resolve(name))

    def entries(self, name: str = "") -> list[str]:
        """Return the sorted non-hidden names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        # Join the paths in the JVM, since one Py4J call per entry takes seconds for a large folder.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._resolve(name))
        )
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        basenames = (path.rpartition("/")[2] for path in listing.split(f",{self.uri}/"))
        return sorted(
            entry for entry in basenames if entry and not entry.startswith(("_", "."))
        )

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._system.mkdirs(self._resolve(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._system.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, failing if the destination already exists."""
        if self.exists(new_name) or not self._system.rename(
            self._resolve(name), self._resolve(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on subfolders that the caller has just created."""
        self._system.delete(self._resolve(name), True)

    def remove_at_exit(self, name: str) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._system.deleteOnExit(self._resolve(name))

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._resolve("")).toString()

"""Directory listings and small marker files on any file system that Spark supports."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Hadoop writes a `.crc` sidecar for every local file. Parquet pages have their own checksums.
_WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


class Location:
    """A file or directory identified by a path or URI. Never reads or writes table data.

    `storage` and `path` are its Hadoop FileSystem and Path, using the session's Hadoop config.
    """

    def __init__(
        self, spark: SparkSession, uri: str, storage: JavaObject | None = None
    ) -> None:
        self.spark = spark
        self.uri = uri
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self.storage = storage or self.path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}", self.storage)

    def qualified(self) -> str:
        """Return the normalized, fully qualified URI."""
        return self.storage.makeQualified(self.path).toString()

    def exists(self) -> bool:
        """Return whether the path exists. Storage errors are raised."""
        return self.storage.exists(self.path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they are missing."""
        self.storage.mkdirs(self.path)

    def children(self) -> list[str]:
        """List the names in this directory, excluding those that Spark treats as hidden.

        A missing directory is treated as empty; any other failure is raised.
        """
        if not self.exists():
            return []
        if not self.storage.getFileStatus(self.path).isDirectory():
            raise NotADirectoryError(self.uri)
        names = self._relative_paths(self.storage.listStatus(self.path))
        return [name for name in names if not name.startswith(("_", "."))]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this location."""
        return self.storage.getContentSummary(self.path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this directory."""
        return self._relative_paths(self.storage.globStatus((self / pattern).path))

    def check_replaceable(self) -> None:
        """Raise if this contains anything but Spark output, to guard against a mistyped path."""
        if unexpected := [
            name for name in self.children() if not name.startswith("part-")
        ]:
            raise FileExistsError(
                f"Not replacing {self.uri}, which holds {unexpected[0]}"
            )

    def parquet_write_options(self) -> dict[str, object]:
        """Return the Parquet writer options for this file system."""
        return (
            _WITHOUT_CHECKSUM_FILES
            if self.storage.getUri().getScheme() == "file"
            else {}
        )

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self.storage.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file atomically."""
        parent, _, name = self.uri.rpartition("/")
        temp_file = Location(self.spark, f"{parent}/.{name}.draft", self.storage)
        stream = self.storage.create(temp_file.path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: "Location") -> None:
        """Move the file to `target`, whose parent directory must exist."""
        if not self.storage.rename(self.path, target.path):
            raise OSError(f"Could not rename {self.uri} to {target.uri}")

    def _relative_paths(self, statuses: JavaObject) -> list[str]:
        """Return relative paths, fetched as one `{dir/a,dir/b}` string to minimize Py4J calls."""
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            ","
            + getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)[1:-1]
        )
        return sorted(listing.split(f",{self.qualified().rstrip('/')}/")[1:])

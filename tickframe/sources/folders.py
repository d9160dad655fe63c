"""File and directory operations for tables on any Hadoop-compatible file system."""

import copy
import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path whose file system is resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._location = self._class("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path, child._location = f"{self.path}/{name}", self._location.suffix(
            f"/{name}"
        )
        return child

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_folder(self) -> bool:
        """Return whether this path is a directory. Some file systems reject lookups beneath a file."""
        return self._files.isDirectory(self._location)

    def names(self, hidden: bool = False) -> list[str]:
        """List the entry names visible to Spark. With ``hidden``, include those starting with ``_`` or ``.``."""
        if not self.exists():
            return []
        # Transfer all paths as one string, since a JVM round trip per entry would take longer than the listing.
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        joined = self._class("scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in joined.split("\0") if path)
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def full_names(self) -> tuple[str, str]:
        """Return the absolute path with and without the URI scheme and authority."""
        qualified = self._files.makeQualified(self._location)
        return qualified.toString(), qualified.toUri().getPath()

    def touch(self) -> None:
        """Create an empty marker file at this path."""
        self._files.createNewFile(self._location)

    def read_text(self) -> str:
        """Read the file at this path into a string. Intended for small files."""
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file at this path, which must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_path = self._location.getParent().suffix(f"/_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._location):
            raise OSError(f"Could not create {self.path}")

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``. If ``target`` already exists, move only the files missing from it."""
        moves = [(self, target)]
        if target.exists():
            moves = [
                (self / name, target / name)
                for name in set(self.names()) - set(target.names())
            ]
        self._files.mkdirs(target._location.getParent())
        for source, destination in moves:
            if not self._files.rename(source._location, destination._location):
                raise OSError(f"Could not move {source.path} to {destination.path}")

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories the caller has just created."""
        self._files.delete(self._location, True)

    def _class(self, name: str):
        return getattr(self._jvm, name)


def versioned_name(name: str, version: int) -> str:
    """Return a file or directory name unique to ``name`` and ``version``, percent-encoding special characters."""
    return f"v{version}-{quote(name, safe='')}"

"""File operations that Spark's readers and writers lack, for any Hadoop file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession

_STANDARD_SCHEMES = {"s3a": "s3"}


class FileSystem:
    """Wrapper around the Hadoop file system for `location`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the sorted names of the direct children of `folder`; empty if it does not exist."""
        path = self._path(folder)
        if not self._fs.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(path)
        )

    def size(self, path: str) -> int:
        """Return the total size of `path` in bytes, including subfolders."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def is_vacant(self, path: str) -> bool:
        """Check whether `path` is missing or an empty folder."""
        return not (
            self.exists(path)
            and self._fs.listStatusIterator(self._path(path)).hasNext()
        )

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return `path` as an absolute, percent-encoded URI."""
        qualified_uri = self._fs.makeQualified(self._path(path)).toUri()
        scheme = _STANDARD_SCHEMES.get(
            qualified_uri.getScheme(), qualified_uri.getScheme()
        )
        return f"{scheme}://{qualified_uri.getRawAuthority() or ''}{quote(qualified_uri.getPath())}"

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move `source` to `target` in one rename. `target` must be missing or an empty folder."""
        if not self.is_vacant(target):
            raise FileExistsError(target)
        src_path, dst_path = (
            self._fs.makeQualified(self._path(path)) for path in (source, target)
        )
        self._fs.mkdirs(dst_path.getParent())
        if self.exists(target):
            # A plain rename would move `source` into the empty folder instead of replacing it.
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            context.rename(src_path, dst_path, options)
        elif not self._fs.rename(src_path, dst_path):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden folder path under `parent` for staging output.

        The folder and anything left in it are deleted on exit.
        """
        folder = f"{parent}/_staging-{uuid4().hex}"
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

"""File operations that the DataFrame API lacks, implemented with the Hadoop FileSystem API."""

import errno
import os
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_HARD_LINK_UNSUPPORTED_ERRNOS = (errno.EPERM, errno.ENOSYS, errno.ENOTSUP)


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, uri: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(uri)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """List the names of the folder's entries."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises FileExistsError if it already exists.

        Only one of several concurrent writers succeeds, provided the file system supports hard links or a
        non-overwriting rename, as HDFS does. Object stores with neither cannot guarantee this.
        """
        target_path = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f"_pending-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self._claim(temp_path, target_path)
        finally:
            self._files.delete(temp_path, False)

    def _claim(self, temp_path, target_path) -> None:
        if self._files.getUri().getScheme() == "file":
            # A local rename would silently overwrite a concurrently created file. A hard link fails instead.
            try:
                return os.link(
                    *(
                        self._files.makeQualified(path).toUri().getPath()
                        for path in (temp_path, target_path)
                    )
                )
            except OSError as error:
                if error.errno not in _HARD_LINK_UNSUPPORTED_ERRNOS:
                    raise
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        subfolder = self._new_subfolder(prefix)
        self._files.deleteOnExit(subfolder)
        return subfolder.toString()

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the `with` block exits."""
        subfolder = self._new_subfolder(prefix)
        try:
            yield subfolder.toString()
        finally:
            self._files.delete(subfolder, True)

    def _new_subfolder(self, prefix: str):
        subfolder = self._files.makeQualified(
            self._new_path(self._path, f"{prefix}-{uuid4().hex}")
        )
        self._files.mkdirs(subfolder)
        return subfolder

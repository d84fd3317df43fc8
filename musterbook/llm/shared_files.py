"""Binary file I/O for tasks, using a directory that all executors can access.

Each task attempt writes to a unique file name. It then either returns that name (Spark keeps the result of exactly
one attempt) or renames the completed file. Partial files left by a lost executor are therefore never read.
"""

from hashlib import sha256
from pathlib import Path
from shutil import copyfileobj
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to a filesystem and a path within it. As in Spark, local paths are not percent-encoded."""
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def make_attempt_file_name(stem: str, suffix: str) -> str:
    """Return a file name that is unique across task attempts."""
    return f"{stem}-{uuid4().hex}.{suffix}"


def create(directory: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, path = locate(directory)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(f"{path}/{name}", compression=None)


def write_atomically(directory: str, name: str, content: pa.Buffer) -> None:
    """Write a temporary file and rename it. All attempts must write the same content, since any may finish last."""
    filesystem, path = locate(directory)
    with create(
        directory, temp_name := make_attempt_file_name(name, "partial")
    ) as file:
        file.write(content)
    filesystem.move(f"{path}/{temp_name}", f"{path}/{name}")


def open_file(directory: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = locate(directory)
    return filesystem.open_input_file(f"{path}/{name}")


def memory_map_file(directory: str, name: str) -> pa.MemoryMappedFile:
    """Memory-map a file so that all workers on a machine share its pages.

    Files on a local or mounted filesystem are mapped in place. Remote files are first downloaded to the
    `SparkFiles` directory, once per executor; an executor that replaces a lost one downloads them again.
    """
    filesystem, path = locate(directory)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(f"{path}/{name}")
    cache_path = Path(
        SparkFiles.get(sha256(f"{directory}/{name}".encode()).hexdigest())
    )
    if not cache_path.exists():
        temp_path = cache_path.with_name(make_attempt_file_name(name, "partial"))
        with filesystem.open_input_stream(
            f"{path}/{name}", compression=None
        ) as source, temp_path.open("wb") as target:
            copyfileobj(source, target)
        temp_path.replace(cache_path)
    return pa.memory_map(str(cache_path))

"""Files that tasks read and write themselves, in a folder that all executors share."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs


class SharedFolder:
    """A folder on a file system that Arrow can reach: a mounted one, HDFS or an object store."""

    def __init__(self, location: str):
        address = urlsplit(location)
        if address.scheme in ("", "file"):
            self._system = fs.LocalFileSystem()
            self._path = os.path.abspath(address.path)
        else:
            self._system, self._path = fs.FileSystem.from_uri(
                location.replace("s3a://", "s3://", 1)
            )

    def open(self, name: str) -> pa.NativeFile:
        """A file to read, in sequence or by ranges."""
        return self._system.open_input_file(f"{self._path}/{name}")

    @contextmanager
    def publish(self, name: str) -> Iterator[pa.NativeFile]:
        """A file to write, which takes its name only when it is whole. A task may therefore be run twice."""
        draft = self.draft()
        with draft.write() as stream:
            yield stream
        self._system.move(draft.path, f"{self._path}/{name}")

    def draft(self) -> "Draft":
        """A file that no other task or attempt knows of."""
        self._system.create_dir(self._path)
        return Draft(self._system, self._path)


class Draft:
    """A working file under a new name of its own."""

    def __init__(self, system: fs.FileSystem, folder: str):
        self._system = system
        self.path = f"{folder}/_{uuid.uuid4().hex}.draft"

    def write(self) -> pa.NativeFile:
        return self._system.open_output_stream(self.path)

    def read(self) -> pa.NativeFile:
        return self._system.open_input_stream(self.path)

    def discard(self) -> None:
        self._system.delete_file(self.path)

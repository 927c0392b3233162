"""File writes and byte-range reads for tasks, on any filesystem that Arrow supports.

Each task attempt writes to a unique file name, and a file is only used once a table committed by
Spark references it. A failed or retried task therefore leaves at worst an orphaned file.
"""

import re
import uuid
from typing import Self

from pyarrow import fs


class Folder:
    """A directory at a path or URI. Exiting the context closes the most recently read file."""

    def __init__(self, uri: str):
        self._store, self._path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        self._name = self._file = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if self._file is not None:
            self._file.close()

    def create(self, suffix: str) -> tuple:
        """Create a uniquely named file and return its name and output stream."""
        name = f"{uuid.uuid4().hex}{suffix}"
        self._store.create_dir(self._path)
        path = f"{self._path}/{name}"
        return name, self._store.open_output_stream(
            path, compression=None, buffer_size=2**20
        )

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read a byte range from a file, or the whole file by default."""
        if name != self._name:
            self.__exit__()
            self._name, self._file = name, self._store.open_input_file(
                f"{self._path}/{name}"
            )
        return self._file.read_at(
            self._file.size() - offset if length is None else length, offset
        )

"""Binary files in the shared folder, opened by tasks through Arrow's file systems.

A task that is run again writes under a new name. Readers follow the table of files that
the finished tasks returned, so what a lost task left behind is never read.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", uri))


def create(uri: str):
    """A new file, open for writing; its folder is made if missing."""
    system, path = located(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path)


def read(uri: str):
    """An existing file, open for reading from its start."""
    system, path = located(uri)
    return system.open_input_stream(path)


def read_part(uri: str, begin: int, size: int) -> pa.Buffer:
    """``size`` bytes of an existing file."""
    system, path = located(uri)
    with system.open_input_file(path) as file:
        file.seek(begin)
        return file.read_buffer(size)

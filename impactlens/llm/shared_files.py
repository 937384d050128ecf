"""Binary files in shared storage, written and read by Spark tasks.

Spark has no writer for binary formats. Tasks therefore open files through
pyarrow's file systems, which reach local mounts, HDFS and object stores by URI.
Each attempt of a task writes a file of its own name, and only files named in a
manifest count, so repeated or lost attempts leave no doubled records.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def as_uri(path: str) -> str:
    """The path as a URI with an explicit scheme."""
    if path.startswith("/"):
        return f"file://{path}"
    if path.startswith("file:/") and not path.startswith("file://"):
        return "file://" + path.removeprefix("file:")
    return path


def attempt_file(folder: str, part: int, suffix: str) -> str:
    """A new file name for one attempt of partition `part`."""
    return f"{as_uri(folder)}/part-{part:05d}-{uuid.uuid4().hex}{suffix}"


def open_output(uri: str):
    """A binary stream that creates the file and its folder."""
    system, path = fs.FileSystem.from_uri(as_uri(uri))
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_input(uri: str):
    """A binary file that can seek."""
    system, path = fs.FileSystem.from_uri(as_uri(uri))
    return system.open_input_file(path)


def open_stream(uri: str, buffer_bytes: int = 1 << 20):
    """A binary stream for reading a file from start to end."""
    system, path = fs.FileSystem.from_uri(as_uri(uri))
    return system.open_input_stream(path, compression=None, buffer_size=buffer_bytes)

"""Binary files that tasks write to and read from the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_new(folder: str, prefix: str, suffix: str):
    """A new file for this attempt of a task, and its path.

    Every attempt writes under a name of its own, and readers learn the names
    from the rows that finished tasks return, so a retried or duplicated task
    never mixes with another's output.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{prefix}-{uuid.uuid4().hex}{suffix}"
    return store.open_output_stream(f"{path}/{name}", compression=None, buffer_size=1 << 20), f"{folder}/{name}"


def open_existing(path: str):
    """A seekable reader of one file."""
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)

"""Files that tasks write and read by themselves, in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid
from typing import BinaryIO

import pyarrow.fs as pafs


def create_file(folder: str, name: str) -> tuple[BinaryIO, str]:
    """Open a new file under a name that no other attempt of the task takes; returns its name too.

    A task that is run again leaves the file of the lost attempt behind. Files count only when
    the table of files that the job returns names them.
    """
    store, path = pafs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{name}-{uuid.uuid4().hex[:12]}"
    return store.open_output_stream(f"{path}/{name}"), name


def open_file(folder: str, name: str) -> BinaryIO:
    store, path = pafs.FileSystem.from_uri(folder)
    return store.open_input_file(f"{path}/{name}")

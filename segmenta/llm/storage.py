"""Files that tasks read and write themselves, in a folder that all executors share."""

from __future__ import annotations

import re

from pyarrow import fs


def place(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address, and the path within it."""
    if re.match(r"(file:)?/", folder):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", folder)
    return fs.FileSystem.from_uri(folder)

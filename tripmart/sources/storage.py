"""Opening files of shared folders from Python, in tasks as well as on the driver."""

from __future__ import annotations

import re

import pyarrow.fs


def opened(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a local or remote path, and the path in there."""
    local = re.sub(r"^file:/+", "/", path)
    if local.startswith("/"):
        return pyarrow.fs.LocalFileSystem(), local
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))

"""File access for Python tasks, which cannot use the JVM's Hadoop file systems."""

from __future__ import annotations

import os
import re

from pyarrow import fs


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or URI (e.g. ``hdfs:``, ``s3a:``) to a PyArrow file system and path."""
    location = re.sub("^s3[an]:", "s3:", re.sub("^file:(//)?", "", location))
    if "://" in location:
        return fs.FileSystem.from_uri(location)
    return fs.LocalFileSystem(), os.path.abspath(location)

"""Binary files in the shared folder, written and read by Spark's tasks."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from snapstar.session import fresh_dir


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", uri))


def new_folder(spark: SparkSession, label: str) -> str:
    """A new folder that all tasks can write to."""
    uri = fresh_dir(spark, label)
    system, path = open_folder(uri)
    system.create_dir(path, recursive=True)
    return uri


def unique_name(label: str, ending: str) -> str:
    """A file name of its own for each attempt of a task. What a lost attempt leaves is
    never referred to, as only finished tasks return the names of their files."""
    return f"{label}-{uuid.uuid4().hex}{ending}"

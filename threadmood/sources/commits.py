"""A commit log of numbered JSON records that tracks the committed data in a directory.

Data is always written to a new subdirectory and becomes visible only once a commit references it.
A failure at any point therefore leaves the last committed data intact, and nothing has to be
overwritten or deleted. Each directory supports one writer at a time.
"""

import json
import posixpath
import re
import uuid

from pyspark.sql import SparkSession

from threadmood.sources.filesystem import FileSystem


class CommitLog:
    """The commits in `folder`, oldest first, each with a tag identifying the work it completed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.files = FileSystem(spark, folder)
        self._names = self.files.names(self.path("_commits"))

    @property
    def tags(self) -> list[str]:
        return [
            filename.removesuffix(".json").split("-", 1)[1] for filename in self._names
        ]

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, name)

    def new_data_name(self) -> str:
        """Generate a name for the next commit's data directory that is unique across retries."""
        return f"v{len(self._names) + 1:06d}-{uuid.uuid4().hex[:12]}"

    def commit(self, tag: str, record: dict) -> None:
        """Append a record, raising if another writer has committed since this log was opened."""
        if not re.fullmatch(r"[\w.-]+", tag):
            raise ValueError(f"a tag is part of a file name and cannot be {tag!r}")
        version = f"{len(self._names) + 1:09d}"
        if self.files.signature(self.path(f"_commits/{version}-*")):
            raise RuntimeError(f"another writer has committed to {self.folder}")
        filename = f"{version}-{tag}.json"
        self.files.write_text(
            self.path(f"_commits/{filename}"), json.dumps(record, indent=1)
        )
        self._names.append(filename)

    def record(self, index: int = -1) -> dict:
        """Read the commit record at the given index into `tags`, defaulting to the latest."""
        return json.loads(
            self.files.read_text(self.path(f"_commits/{self._names[index]}"))
        )

    def data_paths(self) -> list[str]:
        """Return the path of each commit's `data` directory, oldest first."""
        return [
            self.path(self.record(index)["data"]) for index in range(len(self._names))
        ]

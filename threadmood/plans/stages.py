"""Pipeline stages whose output is reused until their inputs or parameters change.

    FOLDER/STAGE/v000001-.../      output of one build attempt
    FOLDER/STAGE/_commits/         completed attempts, with their inputs and parameters
    FOLDER/runs/_commits/          stages built and reused by each run

An interrupted attempt has no commit, so it is ignored and the stage is rebuilt.
"""

import json
import logging
import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from types import TracebackType

from pyspark.sql import SparkSession

from threadmood.sources.commits import CommitLog
from threadmood.sources.filesystem import FileSystem

BUILT, REUSED = "built", "reused"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VersionedInput:
    """A stage input. `version` changes whenever the data does, and is None if it is missing."""

    name: str
    path: str
    version: str | None


def get_stage_log(spark: SparkSession, folder: str, name: str) -> CommitLog:
    """Return a stage's commit log. Each record has `data`, `run`, `inputs` and `parameters`."""
    return CommitLog(spark, posixpath.join(folder, name))


def get_current_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the output path of a stage's latest committed build."""
    commit_log = get_stage_log(spark, folder, name)
    if not commit_log.tags:
        raise FileNotFoundError(f"the stage {name} has not been built in {folder}")
    return commit_log.path(commit_log.record()["data"])


class Run:
    """Context manager that tracks one run of a job in its output directory.

    `actions` maps each completed stage to `BUILT` or `REUSED`; `paths` maps it to its output path.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.actions: dict[str, str] = {}
        self.paths: dict[str, str] = {}
        self._runs = get_stage_log(spark, folder, "runs")
        self.number = 1 + sum(tag.endswith("-started") for tag in self._runs.tags)

    def __enter__(self) -> "Run":
        application_id = self.spark.sparkContext.applicationId
        self._runs.commit(f"run-{self.number}-started", {"application": application_id})
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        outcome = {
            "stages": self.actions,
            "error": None if error is None else repr(error),
        }
        self._runs.commit(f"run-{self.number}-ended", outcome)

    def source(self, name: str, path: str) -> VersionedInput:
        """Return an external input. Deleting its data does not invalidate stages built from it."""
        return VersionedInput(
            f"{name}={path}", path, FileSystem(self.spark, path).signature(path)
        )

    def stage(
        self,
        name: str,
        write_fn: Callable[[str], object],
        inputs: Sequence[VersionedInput],
        parameters: Mapping[str, object] | None = None,
    ) -> VersionedInput:
        """Return a stage's output, first calling `write_fn` with a new path if missing or stale."""
        commit_log = get_stage_log(self.spark, self.folder, name)
        expected = {
            "inputs": {source.name: source.version for source in inputs},
            "parameters": json.loads(json.dumps(parameters or {})),
        }
        record = commit_log.record() if commit_log.tags else None
        action = REUSED
        if not (
            record
            and _is_up_to_date(record, expected)
            and commit_log.files.exists(commit_log.path(record["data"]))
        ):
            record = {
                "data": commit_log.new_data_name(),
                "run": self.number,
                **expected,
            }
            action = BUILT
            write_fn(commit_log.path(record["data"]))
            commit_log.commit(f"run-{self.number}", record)
        self.actions[name], self.paths[name] = action, commit_log.path(record["data"])
        _log.info("%s %s at %s", action, name, self.paths[name])
        return VersionedInput(name, self.paths[name], record["data"])


def _is_up_to_date(record: dict, expected: dict) -> bool:
    return (
        record["parameters"] == expected["parameters"]
        and record["inputs"].keys() == expected["inputs"].keys()
        and all(
            version in (None, record["inputs"][name])
            for name, version in expected["inputs"].items()
        )
    )

"""Folders that change as a whole: readers see only what the newest entry of a small log names.

A job first writes its data to new folders and then adds one entry to the log.
Adding an entry either happens or does not, so a job that stops earlier leaves
folders that nobody reads, and a rerun replaces what readers see in one step.
Earlier folders stay in place for readers that still use them; ``retired`` lists
them for a clean-up by age.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from fleetlens.sources import fs


class PublishConflict(RuntimeError):
    """Another job added an entry in the meantime; what this one built on is out of date."""


class Published:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._log = f"{self.path}/_log"

    def _entries(self) -> list[str]:
        return [name for name in fs.child_names(self.spark, self._log) if name.endswith(".json")]

    def newest(self) -> tuple[int, dict[str, Any]]:
        """Number and content of the newest entry; 0 and an empty one if nothing was published."""
        names = self._entries()
        if not names:
            return 0, {}
        return int(names[-1].removesuffix(".json")), json.loads(fs.read_text(self.spark, f"{self._log}/{names[-1]}"))

    def new_folder(self, name: str) -> str:
        return f"{self.path}/{name}-{uuid.uuid4().hex[:12]}"

    def publish(self, after: int, entry: dict[str, Any]) -> None:
        """Make ``entry`` the newest one, if ``after`` still is."""
        if not fs.create_text(self.spark, f"{self._log}/{after + 1:012d}.json", json.dumps(entry)):
            raise PublishConflict(f"{self.path} was published by another job after entry {after}")

    def retired(self) -> list[str]:
        """Data folders that the newest entry does not name: replaced ones, and those of jobs that stopped."""
        _, entry = self.newest()
        named = json.dumps(entry)
        return [f"{self.path}/{name}" for name in fs.child_names(self.spark, self.path)
                if name != "_log" and name not in named]

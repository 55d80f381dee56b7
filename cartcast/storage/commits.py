"""A commit log that stores table state as a sequence of atomically written, versioned files."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from cartcast.storage.files import FileSystemClient, join_path


class CommitLog:
    """A single-writer commit log under `<path>/commits`. The state is `empty` until the first commit.

    Rejects a table created with a different `definition`, such as a different date range.
    """

    def __init__(
        self, spark: SparkSession, path: str, definition: str, empty: dict[str, Any]
    ) -> None:
        self._path = path
        self._definition = definition
        self._files = FileSystemClient(spark)
        self._version = 0
        self._state = empty

    def latest(self) -> dict[str, Any]:
        """Return the latest committed state, using exponential search to avoid listing all commits."""
        version, step = self._version, 1
        while step:
            if self._files.exists(self._file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._version:
            state = self._files.read_json(self._file(version))
            if state["definition"] != self._definition:
                raise ValueError(
                    f"{self._path} holds {state['definition']!r}, not {self._definition!r}"
                )
            self._state, self._version = state, version
        return self._state

    def commit(self, state: dict[str, Any]) -> None:
        """Commit `state` as the next version after the last one read."""
        if not self._files.publish_json(
            self._file(self._version + 1), state | {"definition": self._definition}
        ):
            raise RuntimeError(f"another writer changed {self._path} in the meantime")
        self.latest()

    def _file(self, version: int) -> str:
        return join_path(self._path, "commits", f"{version:010d}.json")

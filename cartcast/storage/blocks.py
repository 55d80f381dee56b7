"""A persistent cache of intermediate tables that lets reruns and restarts skip completed work."""

from __future__ import annotations

import hashlib
import json
import logging
import threading
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartcast.storage.files import FileSystemClient, join_path, unique_name
from cartcast.storage.workspace import get_shared_folder

log = logging.getLogger(__name__)

SUCCESS_MARKER = "finished.json"

# Packages whose source code determines the contents of a block or model.
FINGERPRINTED_PACKAGES = (
    "",
    ".functions",
    ".operators",
    ".models",
    ".plans",
    ".sources",
)


@cache
def code_digest() -> str:
    """Hash the library's source code, so that logic changes invalidate results cached by older releases."""
    digest = hashlib.sha256()
    for package in FINGERPRINTED_PACKAGES:
        for module in sorted(
            resources.files(f"cartcast{package}").iterdir(),
            key=lambda entry: entry.name,
        ):
            if module.name.endswith(".py"):
                digest.update(module.read_bytes())
    return digest.hexdigest()


@dataclass(frozen=True)
class BlockKey:
    """Cache key covering everything that determines a block's content. Blocks are never reused across keys."""

    name: str
    dates: str
    parameters: Mapping[str, Any] = field(default_factory=dict)

    @property
    def folder_name(self) -> str:
        hash_input = json.dumps(
            [code_digest(), self.parameters], sort_keys=True, default=str
        )
        return f"{self.dates}_{hashlib.sha256(hash_input.encode()).hexdigest()[:16]}"


class BlockStore:
    """Caches each block under `<root>/<name>/<dates>_<digest of parameters and code>`.

    Each attempt writes to a new folder and is then committed by publishing a success marker. Incomplete attempts are
    therefore never read, and nothing is overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or get_shared_folder(spark, "blocks")
        self.built: list[BlockKey] = []
        self._files = FileSystemClient(spark)
        self._locks: dict[str, threading.Lock] = defaultdict(threading.Lock)

    def folder(self, key: BlockKey) -> str:
        return join_path(self.root, key.name, key.folder_name)

    def table(self, key: BlockKey, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the cached table for `key`, calling `build` only on a cache miss."""

        def write_table(path: str) -> dict[str, Any]:
            df = build()
            df.write.parquet(path)
            return df.schema.jsonValue()

        path, schema = self.artifact(key, write_table)
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(path)

    def artifact(self, key: BlockKey, write: Callable[[str], Any]) -> tuple[str, Any]:
        """Return the artifact path for `key` and the JSON metadata from `write`, which runs only on a cache miss."""
        folder = self.folder(key)
        marker_path = join_path(folder, SUCCESS_MARKER)
        with self._locks[folder]:
            if self._files.exists(marker_path):
                log.info("reusing %s for %s", key.name, key.dates)
            else:
                attempt = unique_name("attempt")
                metadata = write(join_path(folder, attempt))
                self._files.publish_json(
                    marker_path,
                    {
                        "attempt": attempt,
                        "parameters": key.parameters,
                        "details": metadata,
                    },
                )
                self.built.append(key)
                log.info("built %s for %s", key.name, key.dates)
        marker = self._files.read_json(marker_path)
        return join_path(folder, marker["attempt"]), marker["details"]

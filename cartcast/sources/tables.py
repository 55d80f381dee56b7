"""Access to the shop's input tables, stored as Parquet or as CSV with a header."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import xor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.sources.csv_files import read_csv
from cartcast.sources.schemas import CSV_COLUMNS, TABLES
from cartcast.storage.files import FileSystemClient, join_path

FORMATS = ("parquet", "csv")


class ShopTables:
    """The input tables for a run, keyed by name. Each path is a file, a directory or a glob."""

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        file_format: str = "parquet",
    ) -> None:
        if file_format not in FORMATS:
            raise ValueError(
                f"file_format must be one of {FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self.paths = {name: str(path) for name, path in paths.items()}
        self.file_format = file_format
        self._digests: dict[str, dict[str, int]] = {}

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, file_format: str = "parquet"
    ) -> ShopTables:
        """Create an instance for tables stored as `<data_dir>/<table>.<file_format>`."""
        return cls(
            spark,
            {name: join_path(data_dir, f"{name}.{file_format}") for name in TABLES},
            file_format,
        )

    def read(self, name: str) -> DataFrame:
        if self.file_format == "csv":
            return read_csv(self.spark, self.paths[name], CSV_COLUMNS[name])
        return self.spark.read.schema(TABLES[name]).parquet(self.paths[name])

    @property
    def actions(self) -> DataFrame:
        """The action log: one row per event, with no primary key."""
        return self.read("actions")

    @property
    def users(self) -> DataFrame:
        """The user table: one row per account."""
        return self.read("users")

    @property
    def products(self) -> DataFrame:
        """The product catalogue: one row per SKU."""
        return self.read("products")

    @property
    def reviews(self) -> DataFrame:
        """Counts of new reviews per day and SKU."""
        return self.read("reviews")

    @property
    def sku_scores(self) -> DataFrame:
        """Weekly purchase probabilities per user and SKU from an external model."""
        return self.read("sku_scores")

    @property
    def export_files(self) -> DataFrame:
        """Delivered CSV files awaiting ingestion, one row per file."""
        return self.read("export_files")

    def version(self, name: str, before: date = date.max) -> str:
        """Return a fingerprint that changes whenever one of the table's files is added, removed or rewritten.

        For a table partitioned by `action_date`, only partitions earlier than `before` are included.
        """
        if name not in self._digests:
            self._digests[name] = self._digests_by_day(self.paths[name])
        digests = [
            digest
            for day, digest in self._digests[name].items()
            if day < before.isoformat()
        ]
        return f"{self.paths[name]}@{len(digests)}:{reduce(xor, digests, 0)}"

    def _digests_by_day(self, path: str) -> dict[str, int]:
        """Return a file metadata digest per date partition. Unpartitioned files are keyed by the empty string."""
        fs = FileSystemClient(self.spark)
        if fs.exists(path) and (info := fs.info(path)).is_file:
            return {"": info.length << 64 | info.modified_ms}
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        by_partition = listing.groupBy(
            F.regexp_extract("path", "/action_date=([0-9-]{10})/", 1)
        )
        return dict(
            by_partition.agg(
                F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
            ).collect()
        )

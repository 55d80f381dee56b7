"""A feature table with one partition per cutoff."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.periods import date_sql
from cartcast.storage.files import REPLACING, FileSystemClient, join_path


class SnapshotStore:
    """A Parquet table partitioned by `as_of`, where each cutoff is written and read independently."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def save(self, as_of: date, df: DataFrame) -> None:
        """Overwrite the `as_of` snapshot with `df`. Unlike dynamic partition overwrite, this works for empty input."""
        FileSystemClient(self.spark).replace_folder(
            self.path, f"as_of={as_of.isoformat()}", df.write.parquet
        )

    def read(self, as_of: date | None = None) -> DataFrame:
        """Read the `as_of` snapshot, or all snapshots. Fall back to the backup if an overwrite was interrupted."""
        fs, dfs = FileSystemClient(self.spark), []
        if backups := fs.half_replaced(self.path):
            dfs.append(
                self.spark.read.option(
                    "basePath", join_path(self.path, REPLACING)
                ).parquet(*backups)
            )
        if not backups or any(
            name.startswith("as_of=") for name in fs.names_in(self.path)
        ):
            dfs.append(self.spark.read.parquet(self.path))
        table = reduce(DataFrame.unionByName, dfs)
        table = table.select(F.col("as_of").cast("date"), *table.drop("as_of").columns)
        return table if as_of is None else table.filter(f"as_of = {date_sql(as_of)}")

"""Incremental index of each line's document frequency, stored as LSM-style sorted runs of line hashes."""

from __future__ import annotations

from collections import Counter
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.frames import make_temp_column_name
from cartcast.storage.commits import CommitLog
from cartcast.storage.files import FolderAllocator


class LineFrequencyIndex:
    """A single-writer index, stored at `path`, that tracks which lines appear in at least `min_docs` documents.

    Each batch is written as a level 0 run. Once a level has `fanout` runs, they are compacted into one run on the next
    level, so run count and write amplification both grow logarithmically with the number of batches. All runs use the
    same number of `buckets` (default: `spark.sql.shuffle.partitions`), so compaction needs no shuffle.

    Each update is published by a single commit file, so an interrupted writer can safely replay the same batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_docs: int = 10,
        fanout: int = 3,
        buckets: int | None = None,
    ) -> None:
        if min_docs < 1 or fanout < 2:
            raise ValueError(
                f"min_docs must be at least 1 and fanout at least 2, got {min_docs} and {fanout}"
            )
        self.spark = spark
        self.path = str(path)
        self.min_docs = min_docs
        self.fanout = fanout
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        initial_state = {"buckets": buckets, "batches": [], "runs": []}
        self._log = CommitLog(
            spark, self.path, f"lines in at least {min_docs} documents", initial_state
        )
        self._folders = FolderAllocator(spark, self.path)

    @property
    def levels(self) -> list[int]:
        """The level of each active run."""
        return [run["level"] for run in self._log.latest()["runs"]]

    def frequent_lines(self) -> DataFrame:
        """Return the hashes seen in at least `min_docs` documents so far, as the `line` column."""
        return (
            self._merged(self._log.latest()["runs"])
            .filter(F.col("n_docs") >= self.min_docs)
            .select("line")
        )

    def add(self, batch_id: str, hashed_docs: DataFrame) -> None:
        """Index a batch of documents, each given as an array of line `hashes`, unless `batch_id` is already committed.

        A sort-merge anti-join excludes lines that are already frequent, since their exact count no longer matters.
        """
        state = self._log.latest()
        if batch_id not in state["batches"]:
            # Cast to strings because array_distinct takes linear time on strings but quadratic time on binary values.
            exploded = hashed_docs.selectExpr(
                "explode(array_distinct(CAST(hashes AS ARRAY<STRING>))) AS line"
            )
            lines = exploded.filter("line IS NOT NULL").selectExpr(
                "binary(line) AS line"
            )
            counts = (
                lines.groupBy("line")
                .agg(F.count("*").alias("n_docs"))
                .repartition(state["buckets"], "line")
            )
            if state["runs"]:
                counts = counts.join(
                    self.frequent_lines().hint("merge"), "line", "anti"
                )
            run = self._write_run(counts, level=0)
            self._log.commit(
                state
                | {
                    "batches": [*state["batches"], batch_id],
                    "runs": [*state["runs"], run],
                }
            )
        self.compact()

    def compact(self) -> None:
        """Merge the runs of each full level. Superseded runs are freed only if this instance wrote them."""
        while full_levels := [
            level
            for level, count in Counter(self.levels).items()
            if count >= self.fanout
        ]:
            state, level = self._log.latest(), min(full_levels)
            input_runs = [run for run in state["runs"] if run["level"] == level]
            merged_run = self._write_run(self._merged(input_runs), level + 1)
            self._log.commit(
                state
                | {
                    "runs": [run for run in state["runs"] if run not in input_runs]
                    + [merged_run]
                }
            )
            for run in input_runs:
                self._folders.free(run["name"])

    def _merged(self, runs: list[dict[str, Any]]) -> DataFrame:
        if not runs:
            return self.spark.range(0).selectExpr(
                "binary(NULL) AS line", "id AS n_docs"
            )
        return (
            self._read_runs(runs).groupBy("line").agg(F.sum("n_docs").alias("n_docs"))
        )

    # Spark keeps bucketing metadata only in the catalog, hence the external tables. Dropping them preserves the files.

    def _write_run(self, counts: DataFrame, level: int) -> dict[str, Any]:
        name = self._folders.new_name(f"level{level}")
        table = f"line_run{make_temp_column_name()}"
        writer = counts.write.bucketBy(self._log.latest()["buckets"], "line").sortBy(
            "line"
        )
        writer.saveAsTable(table, "parquet", path=self._folders.qualified(name))
        self.spark.sql(f"DROP TABLE {table}")
        return {"name": name, "level": level}

    def _read_runs(self, runs: list[dict[str, Any]]) -> DataFrame:
        """Read the runs as a single bucketed table, so that one task reads the same bucket from every run."""
        table = f"line_runs{make_temp_column_name()}"
        path_glob = self._folders.qualified(
            "{" + ",".join(run["name"] for run in runs) + "}"
        )
        self.spark.sql(
            f"CREATE TABLE {table} (line BINARY, n_docs BIGINT) USING parquet CLUSTERED BY (line) SORTED BY (line)"
            f" INTO {self._log.latest()['buckets']} BUCKETS LOCATION {path_glob!r}"
        )
        df = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return df

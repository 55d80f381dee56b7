"""Clusters near-duplicate documents using MinHash LSH banding.

Document pairs are never materialised as rows, because one near-duplicate cluster can cover much of a corpus. Instead:

1. Documents with identical shingles are deduplicated into one `node`, and nodes are joined on their bands.
2. Nodes in oversized band buckets are grouped (`family`) and compared with their group's centre. Jaccard distance obeys
   the triangle inequality, so those close enough to it form a clique (`core`) and need no pairwise comparison.
3. Within each bucket, signatures alone split the nodes into candidate groups (`circle`), such that every remaining
   candidate pair falls within a group. This separates texts that only share a passage.
4. Each node is assigned to a `block` of bounded size. Two blocks that share a candidate group form a tile, so every
   candidate pair falls in exactly one tile, where it is verified against the full texts.
5. Cores and tiles emit each node's link count, plus one edge per node to preserve connectivity. The connected
   components of those edges are the clusters.

Exact duplicates and cores take linear work. Counting links in a large, less similar group is quadratic; tiles
distribute that work evenly.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.components import find_connected_components
from cartcast.llm.frames import (
    make_arrow_udf,
    map_texts,
    make_temp_column_name,
    row_key,
    sanitize_utf8,
)
from cartcast.llm.minhash import SIGNATURE_DTYPE
from cartcast.llm.tiles import PairMatcher
from cartcast.operators.joins import skew_aware_left_join
from cartcast.storage.workspace import Scratch, checkpoint_reliably

# Sentinel `core` value for nodes that do not belong to a core.
UNCLUSTERED = -1
# Texts sampled per `family` to compute its centre. Any centre gives the same result; a good one saves more comparisons.
CENTRE_SAMPLE_SIZE = 9
# Selects the row with the smallest id, ordering nulls last.
FIRST_ROW_EXPR = "min_by(row, struct(row.id IS NULL, row))"


@dataclass(frozen=True)
class BlockSizes:
    """Block size limits. A task holds two blocks at a time. These affect partitioning but not the result."""

    signatures: int = 1024
    texts: int = 192
    shingles: int = 250_000


@dataclass(frozen=True)
class BandJoin:
    comparer: PairMatcher
    blocks: BlockSizes = BlockSizes()

    def classes(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Return one row per input row with its id, `class_id` (the smallest id in its cluster) and `n_links`."""
        clustered = self._classify(docs, id_col, text_col)
        return clustered.select(
            F.col("row.id").alias(id_col),
            F.col("leader.id").alias("class_id"),
            "n_links",
        )

    def one_per_class(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Deduplicate `docs`, keeping the row with the smallest id in each cluster."""
        key_col = make_temp_column_name()
        canonical = (
            self._classify(docs, id_col, text_col)
            .filter("row = leader")
            .select(F.col("row").alias(key_col))
        )
        keyed = docs.withColumn(key_col, row_key(id_col, text_col)).dropDuplicates(
            [key_col]
        )
        return keyed.join(canonical.distinct(), key_col, "semi").drop(key_col)

    def _classify(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Return each `row` key with its cluster's canonical row (`leader`) and its `n_links`."""
        texts = docs.select(
            row_key(id_col, text_col).alias("row"),
            sanitize_utf8(text_col).alias("text"),
        )
        sketch = map_texts(
            texts,
            "text",
            self.comparer.sketch,
            "digest binary, n_shingles long, signature binary",
        )
        with Scratch(docs.sparkSession) as scratch:
            sketches = scratch.write(
                texts.select("row", sketch.alias("sketch")).select("row", "sketch.*")
            )
            nodes = scratch.write(
                sketches.groupBy("digest", "n_shingles", "signature")
                .agg(F.expr(f"{FIRST_ROW_EXPR} AS row"), F.count("*").alias("copies"))
                .withColumn("node", F.monotonically_increasing_id())
            )
            bands = scratch.write(self._shared_bands(nodes))
            candidates = scratch.write(self._suspects(bands, nodes, texts))
            cores = scratch.write(self._cores(candidates))
            with_core = candidates.join(cores.drop("copies"), "node", "left").fillna(
                UNCLUSTERED, ["core"]
            )
            groups = scratch.write(self._circles(bands, with_core))
            node_blocks = scratch.write(self._homes(groups, with_core))
            links = scratch.write(
                self._tile_links(groups, node_blocks, candidates).union(
                    _build_core_links(cores)
                )
            )

            clustered = (
                nodes.join(
                    find_connected_components(links.select("node", "root"), scratch),
                    "node",
                    "left",
                )
                .join(
                    links.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                    "node",
                    "left",
                )
                .selectExpr(
                    "digest",
                    "row",
                    "nvl(root, node) AS root",
                    "copies - 1 + nvl(n_links, 0) AS n_links",
                )
            )
            with_canonical = skew_aware_left_join(
                clustered.drop("row"),
                clustered.groupBy("root").agg(F.expr(f"{FIRST_ROW_EXPR} AS leader")),
                ["root"],
            )
            return checkpoint_reliably(
                skew_aware_left_join(sketches, with_canonical, ["digest"]).select(
                    "row", "leader", "n_links"
                )
            )

    def _shared_bands(self, nodes: DataFrame) -> DataFrame:
        """Return `(band, node)` for multi-node band buckets, with the bucket's `size` and smallest node (`lowest`)."""
        minhash = self.comparer.minhash
        width = minhash.band_size * SIGNATURE_DTYPE.itemsize
        band_keys = [
            f"xxhash64({i}, substring(signature, {i * width + 1}, {width}))"
            for i in range(minhash.bands)
        ]
        bands = nodes.selectExpr(
            "node", f"explode(array({', '.join(band_keys)})) AS band"
        )
        # Near-duplicates share many bands, so deduplicate buckets that have identical members.
        shared_bands = (
            bands.groupBy("band")
            .agg(
                F.count("*").alias("size"),
                F.min("node").alias("lowest"),
                F.bit_xor(F.xxhash64("node")).alias("all"),
            )
            .filter("size > 1")
            .groupBy("size", "lowest", "all")
            .agg(F.min("band").alias("band"))
        )
        return bands.join(shared_bands, "band")

    def _suspects(
        self, bands: DataFrame, nodes: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return candidate nodes (those sharing a band) with their `text`. Nodes in oversized buckets get a `family`."""
        node_groups = bands.groupBy("node").agg(
            F.expr(f"min(IF(size > {self.blocks.texts}, lowest, NULL)) AS family")
        )
        return (
            texts.join(nodes.join(node_groups, "node"), "row")
            .drop("row", "digest")
            .dropDuplicates(["node"])
        )

    def _cores(self, candidates: DataFrame) -> DataFrame:
        def is_central(texts: pa.Array, centres: pa.Array) -> pa.Array:
            return self.comparer.is_central(texts, centres)

        skewed_nodes = candidates.filter("family IS NOT NULL")
        rank = F.row_number().over(Window.partitionBy("family").orderBy("node"))
        sample = skewed_nodes.select("family", "text", rank.alias("place")).filter(
            F.col("place") <= CENTRE_SAMPLE_SIZE
        )
        schema = "family long, centre binary"
        centres = sample.groupBy("family").applyInArrow(
            lambda texts: self.comparer.centre(texts), schema
        )
        in_core = make_arrow_udf(candidates.sparkSession, is_central, "boolean")(
            "text", "centre"
        )
        return (
            skew_aware_left_join(skewed_nodes, centres, ["family"])
            .filter(in_core)
            .selectExpr("node", "copies", "family AS core")
        )

    def _circles(self, bands: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return candidate groups as `(node, circle)`, where `circle` is the smallest node in the group.

        Each bucket's unclustered nodes and each of its cores are split into blocks. A tile screens the pairs both
        between and within two blocks.
        """
        members = bands.join(candidates.select("node", "core", "signature"), "node")
        block_counts = members.groupBy("band", "core").agg(
            F.expr(f"ceil(count(*) / {self.blocks.signatures}) AS n_blocks"),
            F.expr(
                f"count(*) = max(size) AND count(*) <= {self.blocks.signatures} AS is_only_block"
            ),
        )
        core_pairs = _pair_with_other_cores(
            block_counts,
            block_counts.selectExpr(
                "band", "core AS other_core", "n_blocks AS n_others"
            ),
            "band",
        )
        tiled = (
            members.join(core_pairs.hint("rebalance"), ["band", "core"])
            .withColumn("part", F.expr("explode(sequence(0L, n_others - 1))"))
            .withColumn(
                "block",
                F.expr("xxhash64(band, core, pmod(xxhash64(node, band), n_blocks))"),
            )
            .withColumn("other", F.expr("xxhash64(band, other_core, part)"))
            .filter("block != other OR is_only_block")
            .selectExpr(
                "least(block, other) AS low",
                "greatest(block, other) AS high",
                "node",
                "signature",
            )
        )
        schema = "node long, circle long"
        return (
            tiled.groupBy("low", "high")
            .applyInArrow(lambda tile: self.comparer.screen(tile), schema)
            .distinct()
        )

    def _homes(self, candidate_groups: DataFrame, candidates: DataFrame) -> DataFrame:
        """Assign each grouped node to a `block`, partitioning by its core or, if it has none, its smallest group id."""
        min_groups = candidate_groups.groupBy("node").agg(
            F.min("circle").alias("circle")
        )
        keyed = candidates.join(min_groups, "node").withColumn(
            "anchor", F.expr(f"IF(core = {UNCLUSTERED}, circle, core)")
        )
        block_fraction = f"least(greatest(n_shingles / {self.blocks.shingles}, 1 / {self.blocks.texts}), 1)"
        block_counts = keyed.groupBy("core", "anchor").agg(
            F.expr(f"ceil(sum({block_fraction})) AS n_blocks")
        )
        return skew_aware_left_join(keyed, block_counts, ["core", "anchor"]).selectExpr(
            "node",
            "core",
            "xxhash64(core, anchor, pmod(xxhash64(node), n_blocks)) AS block",
        )

    def _tile_links(
        self, candidate_groups: DataFrame, node_blocks: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        group_blocks = (
            candidate_groups.join(node_blocks, "node")
            .select("circle", "core", "block")
            .distinct()
        )
        other_blocks = group_blocks.toDF("circle", "other_core", "other")
        core_pairs = _pair_with_other_cores(
            group_blocks, other_blocks.drop("other").distinct(), "circle"
        )
        block_pairs = (
            core_pairs.join(other_blocks, ["circle", "other_core"])
            .select("block", "other")
            .distinct()
        )
        tiled = (
            candidates.select("node", "copies", "signature", "text")
            .join(node_blocks.drop("core"), "node")
            .join(block_pairs, "block")
            .selectExpr(
                "least(block, other) AS low",
                "greatest(block, other) AS high",
                "* EXCEPT (other)",
            )
        )
        schema = "node long, root long, n_links long"
        return tiled.groupBy("low", "high").applyInArrow(
            lambda tile: self.comparer.verify(tile), schema
        )


def _pair_with_other_cores(
    df: DataFrame, other_cores: DataFrame, join_key: str
) -> DataFrame:
    """Join each row to every `other_core` with the same key, skipping same-core pairs unless both are unclustered."""
    return df.join(other_cores, join_key).filter(
        f"core != other_core OR core = {UNCLUSTERED}"
    )


def _build_core_links(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return skew_aware_left_join(cores, totals, ["core"]).selectExpr(
        "node", "root", "total - copies AS n_links"
    )

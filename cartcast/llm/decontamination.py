"""Finds the passages of a benchmark in training documents, by winnowing. It uses built-in functions only.

Every window of words holds several k-grams, and the one with the least hash is its fingerprint. Neighbouring windows
mostly choose the same one, so few fingerprints stand for a text. Equal windows always choose equal fingerprints, so no
shared window can be missed (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Where the fingerprints of a document
and the benchmark meet, the hit is extended to the windows around it, and these are compared word for word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.frames import (
    ascii_lower,
    evaluate_once,
    make_temp_column_name,
    row_key,
    join_results,
)
from cartcast.operators.joins import stack
from cartcast.storage.workspace import Scratch, checkpoint_reliably

# A word is a run of ASCII letters, digits and characters beyond ASCII. The other characters are listed one by one,
# which Java's regular expressions look up in a table; ranges would be tried in turn, at four times the cost.
SEPARATOR = (
    "["
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]"
)
# The benchmark's tables are broadcast only if it has at most so many bytes of windows; otherwise the joins shuffle.
MAX_BROADCAST_BYTES = 64 << 20
BYTES_PER_WINDOW = 48


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints that catch every shared run of `span` words, which holds `width` k-grams."""

    span: int

    @property
    def k(self) -> int:
        return (self.span + 1) // 2

    @property
    def width(self) -> int:
        return self.span - self.k + 1

    def grams(self, words: Column) -> Column:
        """The rolling hash of the k-gram that starts at each word, and null where too few words are left."""

        def roll(hashes: Column) -> Column:
            grams = hashes
            for offset in range(1, self.k):
                following = F.slice(hashes, offset + 1, F.size(hashes))
                grams = F.zip_with(
                    grams,
                    following,
                    lambda gram, word: F.shiftleft(gram, 1).bitwiseXOR(word),
                )
            return grams

        return evaluate_once(F.transform(words, lambda word: F.xxhash64(word)), roll)

    def fingerprint_of_start(self, words: Column) -> Column:
        """The fingerprint of the first `span` words of an array."""
        return F.array_min(F.slice(self.grams(words), 1, self.width))

    def select(self, texts: DataFrame, reach: int) -> DataFrame:
        """The fingerprints of `texts` (row, words), each with the `start` of the first window that chose it.

        Its `context` has the words from there on, enough for `reach` words from any window that can have chosen it.
        """
        grams = F.when(F.size("words") >= self.span, self.grams(F.col("words")))
        starts = F.expr(f"explode(sequence(0, array_size(grams) - {self.span}))")
        windows = texts.withColumn("grams", grams).withColumn("start", starts)
        least = ", ".join(f"grams[start + {offset}]" for offset in range(self.width))
        # Of equal hashes the last is chosen, so the choice is new if it has just come in or if a smaller one just left.
        is_new = f"start = 0 OR grams[start + {self.width - 1}] = fingerprint OR get(grams, start - 1) < fingerprint"
        return (
            windows.withColumn("fingerprint", F.expr(f"least(NULL, {least})"))
            .filter(is_new)
            .selectExpr(
                "row",
                "fingerprint",
                "start",
                f"slice(words, start + 1, {self.width - 1 + reach}) AS context",
            )
        )


def words(text_col: str) -> Column:
    """The words of a text, with A to Z in lower case. Null has none."""
    return _split_words(ascii_lower(F.col(text_col).cast("string")))


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATOR), "")


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Mark the words of each document that lie in a window of a benchmark item (item_id, text).

    An item's windows are its runs of `window` words; an item with fewer words is one window, and one with none has
    none. Added are `n_words`, the merged `spans` of hit words (start and exclusive end, counted from 0), their total
    `n_hit`, and the sorted distinct `item_ids` that were found. Null and empty texts have no words. Repeated documents
    or items change nothing. An item with a null id hits words but is not listed.
    """
    hits = _find_contaminated_spans(docs, benchmark, window, id_col, text_col)

    def columns(found: Column) -> dict[str, Column]:
        spans = F.coalesce(found["spans"], F.array())
        return {
            "spans": spans,
            "n_hit": F.aggregate(
                spans,
                F.lit(0).cast("long"),
                lambda total, span: total + span["end"] - span["start"],
            ),
            "item_ids": F.coalesce(found["item_ids"], F.array()),
        }

    # Counting comes before the join, so that the texts are not shuffled for a caller who only wants the figures.
    n_words = F.size(_split_words(F.col(text_col).cast("string"))).cast("long")
    return join_results(
        docs.withColumn("n_words", n_words), row_key(id_col, text_col), hits, columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows of `docs` in which `with_contamination` would hit no word, including those without any."""
    key = make_temp_column_name()
    hit = _find_contaminated_spans(docs, benchmark, window, id_col, text_col).select(
        F.col("row").alias(key)
    )
    return (
        docs.withColumn(key, row_key(id_col, text_col)).join(hit, key, "anti").drop(key)
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int, id_col: str, text_col: str
) -> DataFrame:
    """The `spans` and `item_ids` of each `row` that has any."""
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    texts = docs.select(
        row_key(id_col, text_col).alias("row"), words(text_col).alias("words")
    )
    with Scratch(docs.sparkSession) as scratch:
        windows = scratch.write(_build_item_windows(benchmark, window))
        sizes = dict(
            windows.groupBy("length")
            .agg(F.sum(F.octet_length("phrase") + BYTES_PER_WINDOW))
            .collect()
        )
        if sum(sizes.values()) <= MAX_BROADCAST_BYTES:
            windows = F.broadcast(windows)

        # Items shorter than a window need denser fingerprints. Lengths within a factor of two share one pass.
        tiers: dict[int, list[int]] = {}
        for length in sizes or [window]:
            tiers.setdefault((window // length).bit_length(), []).append(length)
        matches = stack(
            _find_window_matches(texts, windows, lengths) for lengths in tiers.values()
        )
        per_row = matches.groupBy("row").agg(
            F.expr("sort_array(collect_set(struct(start, end))) AS found"),
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
        return checkpoint_reliably(_with_merged_spans(per_row))


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """The distinct windows of each item, as a `phrase` of `length` words."""
    items = benchmark.select("item_id", words("text").alias("words")).filter(
        "size(words) > 0"
    )
    starts = items.selectExpr(
        "*", f"explode(sequence(1, greatest(size(words) - {window - 1}, 1))) AS start"
    )
    phrase = f"array_join(slice(words, start, {window}), ' ')"
    return starts.selectExpr(
        "item_id", f"{phrase} AS phrase", f"least(size(words), {window}) AS length"
    ).distinct()


def _find_window_matches(
    texts: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """All occurrences in `texts` of the windows that have one of these `lengths`, some of them more than once."""
    winnowing = Winnowing(min(lengths))
    windows = windows.filter(F.col("length").isin(lengths))
    wanted = windows.select(
        winnowing.fingerprint_of_start(F.split("phrase", " ")).alias("fingerprint")
    )
    hits = winnowing.select(texts, reach=max(lengths)).join(
        wanted, "fingerprint", "semi"
    )
    extended = (
        hits.withColumn("shift", F.explode(F.lit(list(range(winnowing.width)))))
        .withColumn("length", F.explode(F.lit(lengths)))
        .withColumn(
            "phrase", F.expr("array_join(slice(context, shift + 1, length), ' ')")
        )
        .selectExpr("row", "start + shift AS start", "length", "phrase")
    )
    return extended.join(windows, ["phrase", "length"]).selectExpr(
        "row", "start", "start + length AS end", "item_id"
    )


def _with_merged_spans(per_row: DataFrame) -> DataFrame:
    """With starts and ends sorted separately, a span opens wherever a start lies beyond the end before it."""
    opens = "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1])"
    closes = "filter(ends, (stop, i) -> i = size(ends) - 1 OR starts[i + 1] > stop)"
    return per_row.selectExpr(
        "*", "found.start AS starts", "sort_array(found.end) AS ends"
    ).selectExpr(
        "row",
        f"zip_with({opens}, {closes}, (a, b) -> struct(a AS start, b AS end)) AS spans",
        "item_ids",
    )

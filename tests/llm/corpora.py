"""Helpers for generating small test corpora. All text is synthetic, including the toxic words."""

import random
import re

import duckdb

from tests.compare import create_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ung ber eit zü ach pf en".split(),
    "cc": "ка ло ми не су та ри по".split(),
}
TOXIC_WORDS = ["grumbletoad", "snarkwit", "blatherskite", "dunderpate"]

# Null, empty, blank and punctuation-only texts, control characters, duplicate rows, and null and duplicate ids.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\n"),
    (-4, "?!... ---"),
    (-5, "one"),
    (-5, "one"),
    (-5, "another text under the same id"),
    (None, "a text without an id"),
    (None, None),
    (
        2**62,
        "\x00 İß ΣΑΣ \N{LOWER ONE EIGHTH BLOCK} 😀 𠀀 e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}x",
    ),
]
# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = "row id label turn words start node root line hashes batch positions visit host path found vector".split()


def prose(rng, n_words, language="aa"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(rng, text, replacements):
    """Return `text` with each of `replacements` substituted for a randomly chosen word."""
    words = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(words)), len(replacements)), replacements
    ):
        words[index] = word
    return " ".join(words)


def insulting(rng, n_words):
    return replace_random_words(
        rng, prose(rng, n_words), rng.choices(TOXIC_WORDS, k=2 + n_words // 50)
    )


def make_long_text(seed=0):
    """Generate a text that exceeds every slice and block size used in text processing."""
    return prose(random.Random(seed), 260_000)


def documents(spark, rows):
    return create_df(spark, DOCS_SCHEMA, rows)


def with_clashing_columns(df):
    return df.selectExpr("*", *[f"'mine' AS {name}" for name in CLASHING_COLUMNS])


def assert_clashing_columns_kept(table):
    assert all(
        table[name].unique().to_pylist() == ["mine"] for name in CLASHING_COLUMNS
    )


def run_corpus_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            if re.search(rf"\b{name}\b", sql):
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
                )
        return connection.sql(sql).to_arrow_table()


def shingle_set(text, n=5):
    words = WORD_PATTERN.findall((text or "").lower())
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        if words
        else {text or ""}
    )


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right)


def cluster_by_brute_force(rows, threshold=0.8):
    """Return (doc_id, class_id, n_links) for each row, using an all-pairs Jaccard comparison."""
    shingle_sets = [shingle_set(text) for _, text in rows]
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j
            and min(len(left), len(right)) * 2 >= max(len(left), len(right)) * threshold
            if jaccard_similarity(left, right) >= threshold
        ]
        for i, left in enumerate(shingle_sets)
    ]
    result = []
    for start, (doc_id, _) in enumerate(rows):
        visited, frontier = {start}, {start}
        while frontier := {j for i in frontier for j in adjacency[i]} - visited:
            visited |= frontier
        member_ids = [rows[i][0] for i in visited if rows[i][0] is not None]
        result.append((doc_id, min(member_ids, default=None), len(adjacency[start])))
    return result

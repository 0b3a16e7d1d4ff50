"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "aa": "ka lo mi tu ra ne so pa".split(),
    "bb": "sch ung ei zü ach wer öß ig".split(),
    "cc": "да ну ве ро ски ль мо жи".split(),
}

# Names that collide with the operators' output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "anchor bucket buckets cell component_id copies count digest edition hub kept list n place "
    "rank rate root row seeds signature spans start stop weight word words a.b c`d"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Leading,  double and trailing  ",
    "it's we'll  THEY'RE 1234 a\n\n b\t c \n",
    "no\u00a0 break\u2003 wide \u3000 \u0085 spaces\u2028 x \x1c y",
    "naïve İSTANBUL ΟΔΟΣ e\u0301 \u0301a 漢字かな 🙂🙂 👩‍👩‍👧 \ufffd",
    "nul\x00byte <|endoftext|> END end",
]


def words(seed: object, num_words: int, language: str = "aa") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    return " ".join(words(seed, num_words, language))


def documents(
    spark: SparkSession, rows: list, schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame from row tuples, or from texts with IDs assigned from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_dataframe(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to its component ID by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels

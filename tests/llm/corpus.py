"""Small synthetic corpora and shared test helpers."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id LONG, text STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id row doc key copy content node root digest spans score features quality length start
              words learn chunk leaked learned task n_tokens a.b""".split()

SYLLABLES = "ba de fi go hu ja ke li mo nu ré sa to vü".split()

EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "One"),
    (904, "ÉCOLE École école 🙂 汉字\x00 end\x1c\x85"),
    (905, "the same row twice"),
    (905, "the same row twice"),
    (906, "one id with a first text"),
    (906, "and a second, quite different"),
    (None, "a row that has no id at all"),
    (-3, "  spaces   before, between and after\n\n"),
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        letters = "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 4])))
        return letters + rng.choice([""] * 10 + [",", "."])

    return (
        " ".join(generate_word() for _ in range(num_words)).capitalize().rstrip(",.")
        + "."
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and add the conflicting columns."""
    return with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, rows))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, optionally projected to the given columns."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def min_id_per_component(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum ID in each node's connected component. `edges` index into `ids`."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]

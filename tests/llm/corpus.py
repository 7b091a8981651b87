"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly wh sh".split(),
    "de": "en ch ung ein sch keit ü ä ge be ver tz pf ach ß".split(),
    "es": "ción os as que ado ñ ll rr mente ie ue ga ja ó í".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "12 34 !!",
    "é",
    "日本語のテキスト",
    "🛫\x00\u00a0\u2028x",
]


def words(rng: random.Random, n_words: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    return " ".join(words(rng, n_words, language))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word insertions, deletions or substitutions to ``text``."""
    tokens = text.split()
    for _ in range(n_edits):
        start, (n_deleted, n_inserted) = rng.randrange(len(tokens)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        tokens[start : start + n_deleted] = words(rng, n_inserted)
    return " ".join(tokens)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
):
    """Create a DataFrame with three partitions from ``rows``."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's output or intermediate columns."""
    internal_names = (
        "id",
        "row",
        "key",
        "block",
        "group",
        "words",
        "digest",
        "label",
        "a.b",
    )
    return df.withColumns(dict.fromkeys((*names, *internal_names), lit("other")))


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using naive set merging."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

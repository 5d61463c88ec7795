"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Synthetic syllables per language. Languages in the same family share half of their syllables.
SYLLABLES = {
    "en": "th an er ing ly wh ed ou".split(),
    "de": "th an er ing sch keit ü tz".split(),
    "fr": "la que ri mo eau é oi ç".split(),
    "es": "la que ri mo ción ñ ado ue".split(),
    "ru": "ов на ст ый же пр ли то".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id hash size label key row kept keep_id group_size class_id root group copies copy draw position bucket
    content payload score count cell shard _salt _salts _slice license start target""".split()


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names collide with internal columns or require quoting."""
    names = [
        name for name in (*CONFLICTING_COLUMNS, "odd.name") if name not in df.columns
    ]
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def words(num_words: int, seed: object, language: str = "en") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object, language: str = "en") -> str:
    return " ".join(
        word + "." * (index % 9 == 8)
        for index, word in enumerate(words(num_words, seed, language))
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Replace `num_edits` randomly chosen words with unique tokens."""
    tokens = text.split()
    for index in random.Random(str(seed)).sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{seed}x{index}"
    return " ".join(tokens)


def reference_connected_components(ids, edges) -> dict:
    """Map each id to the smallest id in its connected component, computed by merging sets."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

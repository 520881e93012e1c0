"""Test document generators and pure-Python reference implementations. All text here is synthetic."""

import random
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Syllables for four synthetic languages.
SYLLABLES = {
    "aa": "the an ing er st ou re on".split(),
    "bb": "sch ung ei keit ü ber en ge".split(),
    "cc": "é ou eau que ment ai le on".split(),
    "dd": "ка ло ми ну ше да ёт".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score size row member leader copies fingerprint draw threshold passes target label node".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    def generate_word():
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) + rng.choice(
            [""] * 9 + [".", ","]
        )

    return " ".join(generate_word() for _ in range(num_words))


def edge_case_texts() -> list[str | None]:
    long_text = generate_text(random.Random(0), 150_000)
    return [
        None,
        "",
        " \t\n",
        "?! 12",
        "a",
        "\x00",
        "İß ǅ 😀 é",
        "again " * 30_000,
        "x" * 700_000,
        long_text,
    ]


def documents(spark: SparkSession, texts, first_id: int = 0) -> DataFrame:
    return frame(spark, DOCUMENT_SCHEMA, list(enumerate(texts, first_id)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = {
        name: lit(f"my {name}")
        for name in [*CONFLICTING_COLUMNS, "_twin_source", "a.b"]
        if name not in df.columns
    }
    return df.withColumns(extra_cols | {"tags": create_map(lit("k"), lit(1))})


def find_connected_components(nodes, edges) -> dict:
    neighbours, component_ids = defaultdict(list), {}
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids

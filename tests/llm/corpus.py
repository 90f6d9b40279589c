"""Synthetic texts and tables, and reference implementations of the corpus operators."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns."""
    names = "node other bucket component row lines removed owner version size point rank label key name digest id"
    return df.withColumns({name: F.lit(name) for name in [*names.split(), "a.b"]})


def generate_random_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate words of two to nine random lowercase letters."""
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_changes: int
) -> list[str]:
    """Return a copy of `words` with `n_changes` of them replaced at random."""
    result = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), n_changes), generate_random_words(rng, n_changes)
    ):
        result[index] = word
    return result


def find_components_union_find(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to its connected component using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Compute Levenshtein distance to `text`, or to its closest substring if `anywhere`, by dynamic programming."""
    positions = np.arange(len(text) + 1)
    code_points = np.array(list(map(ord, text)))
    row = 0 * positions if anywhere else positions
    for prefix_length, char in enumerate(pattern, 1):
        row = np.append(
            prefix_length,
            np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char))),
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min() if anywhere else row[-1])


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs in Python."""
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )

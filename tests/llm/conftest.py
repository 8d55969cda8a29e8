"""Small invented documents that hold the odd cases every corpus operator must handle."""

from __future__ import annotations

import random
import tracemalloc

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length long, rank string, row string, start string"


def invented_text(seed: int, words: int) -> str:
    """Made-up prose of a fixed seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeiklmnorstu") for _ in range(draw.randint(1, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds documents from (doc_id, text) pairs, with null columns and extra columns of clashing names."""

    def make(rows):
        return spark.createDataFrame([(i, t, None, None, None, 7, "x", None, "y") for i, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty and blank texts, copies, ties, a repeated row, a very long text and non-Latin characters."""
    long_text = invented_text(1, 6000)
    return [(5, None), (1, ""), (9, " \t\n"), (3, "It's  we'll\n\n 12 é½"), (4, "It's we'll 12 é½"), (2, "It's we'll 12 é½"),
            (7, long_text), (8, long_text), (8, long_text), (6, "x" * 5000), (10, "日本語 テスト 🙂 'tis 'S  b"), (11, "'")]


@pytest.fixture
def peak_mb(spark):
    """Measures the memory that a call takes in this process, in a session that sends rows one by one unless asked for columns."""

    def measure(call):
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
        tracemalloc.start()
        try:
            call()
            return tracemalloc.get_traced_memory()[1] / 1e6
        finally:
            tracemalloc.stop()
            spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")

    return measure

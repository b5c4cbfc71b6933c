"""Rows for the corpus operators, all made up: odd texts, ties and repeated rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

WORDS = "the quick brown fox jumps over a lazy dog and runs back home before it rains again on the old stone bridge".split()


@pytest.fixture(scope="session")
def odd_docs(spark):
    story = " ".join(WORDS * 6)
    rows = [
        (1, story, "en"), (2, story.replace(" ", "\n"), "en"), (3, story + " once more", "en"), (4, None, None), (5, "", "en"),
        (6, " \t\n", "xx"), (7, "a" * 50_000, "en"), (8, "漢字 仮名 \U0001d4b3", "ja"), (9, "<|endoftext|>  two  spaces ", "en"),
        (9, "<|endoftext|>  two  spaces ", "en"), (None, "no id", "en"), (10, "Der Regen fällt auf die alte Brücke", "de"),
    ]
    clash = F.lit("a column with a clashing name")
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumns({"ids": clash, "kept": clash})

"""Quality scores of documents: boosted trees over statistics of the text.

The statistics describe form only (kinds of characters, word and line lengths,
repetition), so they work in any language and never see who published a text.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.llm.boosting import BoostedTrees, fit
from rosterforge.llm.language_id import fold
from rosterforge.llm.texts import map_texts, read_table

SAMPLE = 20_000
LIKELY = 0.3
FEATURES = (
    "log_chars", "log_words", "lower", "upper", "digit", "space", "mark", "symbol", "word_length", "distinct_words",
    "top_word", "distinct_pairs", "distinct_lines", "words_per_line", "ends_in_mark", "longest_word", "distinct_chars",
)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every character: lower, upper, digit, space, mark, symbol, other letter."""
    kinds = {"Ll": 0, "Lu": 1, "Lt": 1, "N": 2, "Z": 3, "C": 3, "P": 4, "S": 5, "L": 6, "M": 6}
    names = (unicodedata.category(chr(i)) for i in range(0x110000))
    return np.fromiter((kinds.get(n, kinds.get(n[0])) for n in names), np.uint8, 0x110000)


def statistics(text: str) -> list[float]:
    """The values of FEATURES; all zero for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = np.bincount(_kinds()[points], minlength=7) / len(text)
    lines = [line for line in text.split("\n") if line.strip()]
    counts = Counter(words)
    n = len(words)
    return [
        np.log1p(len(text)), np.log1p(n), *kinds[:6], (len(text) - n + 1) / n, len(counts) / n,
        max(counts.values()) / n, len(set(zip(words, words[1:]))) / max(1, n - 1), len(set(lines)) / len(lines),
        n / len(lines), sum(line.rstrip()[-1] in ".!?:;\"'" for line in lines) / len(lines), max(map(len, counts)),
        len(set(text)) / len(text) ** 0.5,
    ]


def train(docs: DataFrame, labels: DataFrame, label: str, sample: int = SAMPLE, doc_id: str = "doc_id", text: str = "text") -> BoostedTrees:
    """Learn ``label`` (0 or 1) of at most ``sample`` labelled documents, those with the smallest hashes of their ids."""
    chosen = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(doc_id).agg(F.max(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64(doc_id), doc_id).limit(sample)
    known = docs.select(doc_id, text).join(F.broadcast(chosen), doc_id)
    make = lambda: lambda texts: [pa.array([statistics(t) for t in texts], pa.list_(pa.float64()))]
    rows = map_texts(known, "features array<double>", make, (doc_id, "label"), text).collect()
    rows.sort(key=lambda r: (r[0], r.features))
    return fit(np.array([r.features for r in rows]).reshape(-1, len(FEATURES)), np.array([r.label for r in rows]))


def score_texts(docs: DataFrame, model: BoostedTrees, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Add ``score``, how likely each whole text is of class 1; null and empty texts get one too."""

    def work(texts: Sequence[str]) -> list[pa.Array]:
        return [pa.array(model.probability(np.array([statistics(t) for t in texts])))]

    return map_texts(docs, "score double", lambda: work, keep, text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model of four fifths of the labelled ones."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = train(docs, labels.where(~held_out), "quality")
    scored = score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted"))

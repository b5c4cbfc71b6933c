"""Counting the tokens of texts without keeping any ids.

A text is cut at single spaces between words, where a new token always starts,
so its count is the sum over its words.  Two tiers know the words' lengths: a
compact table of frequent words, broadcast to all tasks and searched for a whole
slice of texts at once, and a cache in each worker for the words it lacks.  Only
a word that neither knows is encoded.  No word is ever shuffled.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.llm.chunks import CACHED_CHARS, INNER_SPACE
from rosterforge.llm.texts import TEXT, map_texts, read_table, slices
from rosterforge.llm.vocab import vocabulary_file

FREQUENT_WORDS = 65_536
SAMPLE_DOCS = 5_000
CACHED_WORDS = 400_000
BATCH = 256


def _loose(words: pa.Array) -> np.ndarray:
    """Which words are empty or have white space at an end, so that a space beside them may start nothing."""
    trimmed = pc.utf8_trim_whitespace(words)
    return pc.or_(pc.not_equal(trimmed, words), pc.equal(trimmed, "")).to_numpy(zero_copy_only=False)


class TokenCounter:
    """Counts tokens as the vocabulary file's library does by default.

    Strings of special tokens inside a text are those tokens.  ``words`` and
    ``lengths`` are the frequent words, each with the space before it, and their
    token counts; they change the speed and never the counts.  ``limit`` bounds
    the cache, which is emptied when full.
    """

    def __init__(self, path: str, words: pa.Array | None = None, lengths: np.ndarray | None = None, limit: int = CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._words = pa.array([], pa.string()) if words is None else words
        self._lengths = np.append(np.array([] if lengths is None else lengths, np.int64), 0)
        self._cache: dict[str, int] = {}
        self._limit = limit

    def _encode(self, words: list[str]) -> list[int]:
        cuts = range(0, len(words), BATCH)
        return [len(e) for at in cuts for e in self._library.encode_batch_fast(words[at:at + BATCH], add_special_tokens=False)]

    def word_lengths(self, words: pa.Array) -> np.ndarray:
        """The token count of each word, which has its space before it unless it starts a text."""
        place = pc.index_in(words, value_set=self._words)
        lengths = self._lengths[pc.fill_null(place, -1).to_numpy()]
        missed = np.flatnonzero(pc.is_null(place).to_numpy(zero_copy_only=False))
        if len(missed):
            names = words.take(pa.array(missed)).to_pylist()
            if len(self._cache) > self._limit:
                self._cache = {}
            new = [w for w in dict.fromkeys(names) if w not in self._cache]
            self._cache.update(zip(new, self._encode(new)))
            lengths[missed] = [self._cache[w] for w in names]
            for w in new:
                if len(w) > CACHED_CHARS:
                    del self._cache[w]
        return lengths

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """The token count of each whole text."""
        if not len(texts):
            return np.zeros(0, np.int64)
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        first = split.offsets.to_numpy()[:-1]
        coded = split.values.dictionary_encode()
        words, place, loose = coded.dictionary, coded.indices.to_numpy(), _loose(coded.dictionary)
        usual = pc.if_else(pa.array(loose), "", words)
        lengths = self.word_lengths(pc.binary_join_element_wise("", usual, " "))[place]
        lengths[first] = self.word_lengths(words.take(pa.array(place[first])))
        counts = np.add.reduceat(lengths, first)
        for i in np.flatnonzero(np.logical_or.reduceat(loose[place], first)):
            start, *others = INNER_SPACE.split(texts[i])
            counts[i] = self.word_lengths(pa.array([start, *[" " + w for w in others]], pa.string())).sum()
        return counts


def frequent_words(docs: DataFrame, vocabulary_path: str, size: int = FREQUENT_WORDS, sample: int = SAMPLE_DOCS, text: str = "text") -> tuple[pa.Array, np.ndarray]:
    """The ``size`` commonest words in about ``sample`` documents drawn at random, and their token counts.

    One task counts the sample, whose size doesn't grow with the table, and the
    result is at most ``size`` words of up to CACHED_CHARS characters.
    """
    texts = docs.select(F.col(text).cast("string").alias(TEXT)).where(F.col(TEXT).isNotNull())
    drawn = texts.sample(fraction=min(1.0, sample / max(1, docs.count())), seed=11).repartition(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for part in slices(batch):
                words = pc.value_counts(pc.split_pattern(part.column(TEXT), " ").flatten())
                short = words.filter(pc.less_equal(pc.utf8_length(words.field("values")), CACHED_CHARS - 1))
                short = short.filter(pa.array(~_loose(short.field("values"))))
                found.update(dict(zip(short.field("values").to_pylist(), short.field("counts").to_pylist())))
                if len(found) > 16 * size:
                    found = Counter(dict(found.most_common(8 * size)))
        words = pa.array([" " + w for w, _ in found.most_common(size)], pa.string())
        yield pa.RecordBatch.from_arrays([words, pa.array(TokenCounter(vocabulary_path).word_lengths(words))], names=["word", "tokens"])

    rows = drawn.mapInArrow(run, "word string, tokens bigint").toArrow()
    return rows.column("word").combine_chunks(), rows.column("tokens").to_numpy()


def count_tokens(docs: DataFrame, vocabulary_path: str, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``n_tokens``, the tokens of each whole text.

    ``vocabulary_path`` is a JSON file of the tokenizers library.  A null or empty
    text has no tokens, repeated rows are counted each, and an empty table gives
    an empty one.  A kept column named ``n_tokens`` gives way to the count.
    """
    words, lengths = frequent_words(docs, vocabulary_path, text=text)
    shared = docs.sparkSession.sparkContext.broadcast((words, lengths))

    def make():
        counter = TokenCounter(vocabulary_path, *shared.value)
        return lambda texts: [pa.array(counter.count(texts), pa.int64())]

    return map_texts(docs, "n_tokens bigint", make, keep, text)


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = read_table(spark, tables_dir, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = count_tokens(docs, vocabulary_path or vocabulary_file("byte_bpe_50k.json"), ("doc_id", "n_bytes"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

"""Language identification, also of texts that mix languages.

A word's script leaves only languages written in it.  Among those, the word's
letter pairs and triples give a score for each language, and the best sequence
of languages over all words is found with a penalty for every switch.  So a
single odd word changes nothing, while a passage in another language becomes a
span of its own.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterforge.llm.texts import map_texts, read_table

# Letters, and numbers like ² or Ⅷ; words of those alone are no words (see has_letter).
WORD = re.compile(r"[^\W\d_]+")
SWITCH = 12.0
OUT_OF_SCRIPT = -30.0
UNKNOWN = "und"
KNOWN_WORDS = 300_000

# First code points of blocks of scripts, in order; letters between two belong to the first.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other indic"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"),
    (0x1000, "myanmar"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x2C60, "latin"), (0x2C80, "other"), (0x3040, "kana"), (0x3130, "hangul"),
    (0x31F0, "kana"), (0x3400, "han"), (0xA000, "other"), (0xA640, "cyrillic"), (0xA6A0, "other"), (0xA720, "latin"),
    (0xA800, "other"), (0xAC00, "hangul"), (0xD7FC, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB07, "other"),
    (0xFF21, "latin"), (0xFF66, "kana"), (0xFFA0, "other"), (0x20000, "han"), (0x323B0, "other"),
]
_STARTS = [start for start, _ in SCRIPTS]


def lower(text: str) -> str:
    """The text in lower case, each character in its old place."""
    return text.replace("\u0130", "i").lower()  # the only letter that would become two


def has_letter(text: str) -> bool:
    return text.isalpha() or any(map(str.isalpha, text))


def script(word: str) -> str:
    """The script of the word's first letter."""
    return SCRIPTS[bisect_right(_STARTS, ord(word[0])) - 1][1]


def grams(word: str) -> list[str]:
    """The word's letter pairs and triples, its ends marked."""
    marked = f"^{word}$"
    return [marked[i:i + 2] for i in range(len(marked) - 1)] + [marked[i:i + 3] for i in range(len(marked) - 2)]


@dataclass
class LanguageModel:
    """Log-probabilities of grams by language, and the scripts of each language."""

    languages: list[str]
    counts: dict[str, dict[str, int]]  # gram -> language -> count; scripts are counted as "script:" and the name
    _rows: dict[str, int] = field(init=False, repr=False)
    _words: dict[str, int] = field(init=False, repr=False, default_factory=dict)
    _numbers: set[str] = field(init=False, repr=False, default_factory=set)

    def __post_init__(self):
        place = {lang: i for i, lang in enumerate(self.languages)}
        table = np.zeros((len(self.counts) + 1, len(self.languages)))
        self._rows = {}
        for row, (gram, by_language) in enumerate(self.counts.items(), 1):
            self._rows[gram] = row
            for lang, n in by_language.items():
                table[row, place[lang]] = n
        is_script = np.array([False] + [g.startswith("script:") for g in self.counts])
        total = np.where(is_script[:, None], 0, table).sum(axis=0)
        self._table = np.log((table + 0.5) / (total + 0.5 * len(table)))
        written = table[is_script]
        share = written / np.maximum(written.sum(axis=0), 1)
        names = [g.removeprefix("script:") for g in self.counts if g.startswith("script:")]
        self._scripts = {name: np.flatnonzero(row >= 0.01).tolist() for name, row in zip(names, share)}
        self._scores = np.zeros((0, len(self.languages)))

    def score_words(self, words: Sequence[str]) -> np.ndarray:
        """A row for each word with its score for each language, 0 for the best one."""
        row = self._rows.get
        rows = [[row(g, 0) for g in grams(w)] for w in words]
        sizes = np.fromiter(map(len, rows), int, len(rows))
        flat = np.fromiter(chain.from_iterable(rows), int, sizes.sum())
        scores = np.add.reduceat(self._table[flat], np.cumsum(sizes) - sizes)
        for i, word in enumerate(words):
            fits = self._scripts.get(script(word), ())
            if not len(fits):
                scores[i] = 0  # no language here is written like that
            elif len(fits) < len(self.languages):
                least = scores[i, fits].max() + OUT_OF_SCRIPT
                scores[i] = [s if j in fits else least for j, s in enumerate(scores[i])]
        return scores - scores.max(axis=1, keepdims=True)

    def label(self, texts: Sequence[str]) -> list[tuple[list[str], np.ndarray]]:
        """For each text its words and the number of each word's language."""
        found = [WORD.findall(lower(t)) for t in texts]
        if len(self._words) > KNOWN_WORDS:
            self._words.clear()
            self._scores = self._scores[:0]
        new = list(set().union(*found) - self._words.keys())
        numbers = {w for w in new if not has_letter(w)} | self._numbers
        if numbers:
            self._numbers = numbers if len(numbers) <= KNOWN_WORDS else set()
            found = [w if numbers.isdisjoint(w) else [x for x in w if x not in numbers] for w in found]
            new = [w for w in new if w not in numbers]
        if new:
            self._words.update(zip(new, range(len(self._words), len(self._words) + len(new))))
            self._scores = np.concatenate([self._scores, self.score_words(new)])
        place = self._words.__getitem__
        return [(w, best_path(self._scores[np.fromiter(map(place, w), int, len(w))])) for w in found]


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The column for each row that makes the sum of scores less ``switch`` per change largest."""
    if not len(scores):
        return np.zeros(0, int)
    single = int(scores.sum(axis=0).argmax())
    gain = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores - scores[:, [single]], axis=0)])
    # The most that a stretch in each language gains. One change can join stretches in two of them.
    most = np.sort((gain - np.minimum.accumulate(gain, axis=0)).max(axis=0))
    if most[-2:].sum() <= switch:
        return np.full(len(scores), single)
    # Plain lists are faster than arrays for a handful of languages.
    rows = scores.tolist()
    best, changes = rows[0], []
    for row in rows[1:]:
        top = max(best)
        bar = top - switch
        if min(best) < bar:
            source = best.index(top)
            changes.append([source if b < bar else i for i, b in enumerate(best)])
            best = [(bar if b < bar else b) + s for b, s in zip(best, row)]
        else:
            changes.append(None)
            best = [b + s for b, s in zip(best, row)]
    at = best.index(max(best))
    path = [at]
    for came_from in reversed(changes):
        at = at if came_from is None else came_from[at]
        path.append(at)
    path = np.array(path[::-1])
    return path


def train(labelled: DataFrame, per_language: int = 1000, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> LanguageModel:
    """Count grams in at most ``per_language`` texts of each language.

    The texts with the smallest hashes of their ids are taken, so the sample
    doesn't depend on how the table is stored.  Rows without a language teach
    nothing.  Hashes are spread evenly, so those above a bound that leaves twice as
    many of a language are dropped before any are sorted.
    """
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = labelled.select(F.col(lang).alias("lang"), F.col(doc_id).alias("doc_id"))
    share = (2 * per_language + 100) / F.count(F.lit(1))
    bounds = rows.groupBy("lang").agg(F.least(share * 2.0**64 - 2.0**63, F.lit(2.0**63)).alias("bound"))
    rows = rows.join(F.broadcast(bounds), "lang").where(F.xxhash64("doc_id") <= F.col("bound")).withColumn("n", F.row_number().over(order))
    chosen = rows.where(F.col("n") <= per_language).select("doc_id").distinct()
    sample = labelled.join(F.broadcast(chosen), labelled[doc_id] == chosen["doc_id"], "left_semi")

    def count(batches):
        found: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for word, n in Counter(WORD.findall(lower(body))).items():
                    if not has_letter(word):
                        continue
                    found[name]["script:" + script(word)] += n
                    for gram in grams(word):
                        found[name][gram] += n
        rows = [(name, gram, n) for name, grams_of in found.items() for gram, n in grams_of.items()]
        columns = list(zip(*rows)) or [[], [], []]
        types = [pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "gram", "n"])

    counted = sample.select(F.col(lang).cast("string"), F.col(text).cast("string")).mapInArrow(count, "lang string, gram string, n bigint")
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    for row in counted.groupBy("gram", "lang").agg(F.sum("n").alias("n")).collect():
        counts[row.gram][row.lang] = row.n
    languages = sorted({name for by_language in counts.values() for name in by_language})
    return LanguageModel(languages, {gram: counts[gram] for gram in sorted(counts)})


SPANS = "array<struct<start: bigint, end: bigint, lang: string>>"
_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))


def identify(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to the ``keep`` columns of every row.

    ``lang_pred`` is the language of most letters and ``score`` its share of
    them.  A text without letters, a null one too, is ``und`` with score 0 and no
    spans, and so is every text when the model has learned no language.  ``spans`` are character ranges, each up to the first word of the next.
    """
    # A worker keeps the broadcast model, and with it the words it has scored, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        own = shared.value

        def work(texts: Sequence[str]) -> list[pa.Array]:
            predicted, scores, spans = [], [], []
            labelled = own.label(texts) if own.languages else [([], None)] * len(texts)
            for body, (words, path) in zip(texts, labelled):
                if not words:
                    predicted.append(UNKNOWN), scores.append(0.0), spans.append([])
                    continue
                changes = np.flatnonzero(np.diff(path)) + 1
                if len(changes):
                    letters = np.bincount(path, weights=[len(w) for w in words], minlength=len(own.languages))
                    starts = [m.start() for m in WORD.finditer(lower(body)) if has_letter(m[0])]
                    cuts = [0, *(starts[i] for i in changes), len(body)]
                    names = [own.languages[path[i]] for i in (0, *changes)]
                else:
                    letters = np.eye(len(own.languages))[path[0]]
                    cuts, names = [0, len(body)], [own.languages[path[0]]]
                predicted.append(own.languages[int(letters.argmax())])
                scores.append(float(letters.max() / letters.sum()))
                spans.append([{"start": a, "end": b, "lang": n} for a, b, n in zip(cuts, cuts[1:], names)])
            return [pa.array(predicted, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, _SPAN)]

        return work

    return map_texts(docs, f"lang_pred string, score double, spans {SPANS}", make, keep, text)


def fold(doc_id: str, folds: int) -> F.Column:
    """The fold of a document: the checksum of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = train(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def drop_unidentified(docs: DataFrame, least: float = 0.4) -> DataFrame:
    """Documents in which one language has at least the share ``least`` of the letters.

    Learns from the rows' own ``lang``.  Texts without letters go, and so do
    mixtures in which no language prevails.  When no row teaches a language,
    every text with letters stays.
    """
    columns = docs.columns
    own = docs.toDF(*[f"c{i}" for i in range(len(columns))])  # so that no column has the name of an added one
    text, model = f"c{columns.index('text')}", train(docs)
    if not model.languages:
        lettered = lambda texts: [pa.array(list(map(has_letter, texts)), pa.bool_())]
        return map_texts(own, "lettered boolean", lambda: lettered, own.columns, text).where("lettered").select(*own.columns).toDF(*columns)
    found = identify(own, model, keep=own.columns, text=text)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select(*own.columns).toDF(*columns)

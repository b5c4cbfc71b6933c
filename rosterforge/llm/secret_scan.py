"""Secrets in texts: known forms, and strings that look random.

Three patterns find assignments to names like ``password``, access keys and
long hexadecimal numbers.  Other long strings are judged by two character Markov
models, one of random strings and one of ordinary words and identifiers: where
the random model explains a string much better, it counts as a secret.  All of it
is Spark SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.llm.texts import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
STRING = "[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
LEAST_ASSIGNED = 12
# How many times likelier a string must be random, as a logarithm, whatever the samples say.
LEAST_ODDS = 12.0
CALIBRATED = 10_000
PIECE = "[A-Za-z0-9+/_=-]{20,40}"
CODES = 128
SPAN = "array<struct<start: bigint, kind: int, end: bigint>>"


def _codes(string: Column) -> Column:
    return F.transform(F.filter(F.split(string, ""), lambda c: c != ""), lambda c: F.ascii(c))


class StringOdds(NamedTuple):
    """Log-odds of each pair of neighbouring ASCII characters, random against ordinary, and the sum from which a string is random."""

    pairs: list[float]
    least: float


def training_samples(docs: DataFrame, sample: int = 2000, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Labelled strings: ``string`` and ``is_random``.

    Ordinary ones are the short tokens of at most ``sample`` documents, numbers and
    capitals included, joined as identifiers, constants and paths are; then dates,
    times and long numbers, and rows of one character.  Random ones are digests in
    the usual notations.
    """
    chosen = docs.where(F.col(text).isNotNull()).select(doc_id).orderBy(F.xxhash64(doc_id), doc_id).limit(sample)
    texts = docs.join(F.broadcast(chosen.distinct()), doc_id, "left_semi").select(F.col(text).alias("text"))
    # Longer tokens may be secrets themselves.
    tokens = F.filter(F.split("text", r"[^A-Za-z0-9]+"), lambda w: F.length(w).between(1, 16))
    words = F.filter("tokens", lambda w: F.regexp_like(w, F.lit("^[A-Za-z]{2,}$")))
    digest = F.unhex(F.sha2(F.col("text"), 384))
    digits = F.translate(F.hex(digest), "ABCDEF", "012345")
    dates = lambda mark: F.regexp_replace(digits, "([0-9]{4})([0-9]{2})([0-9]{2})", f"$1{mark}$2{mark}$3_")
    joined = [F.array_join("tokens", mark) for mark in " _-/="] + [F.array_join("words", mark) for mark in " _-/"]
    capitals = [F.upper(F.array_join("words", mark)) for mark in "_-"] + [F.array_join(F.transform("words", lambda w: F.initcap(w)), "")]
    rows = [F.concat(*[F.repeat(F.lit(c), 40) for c in "-=_+/0123456789xX"])]
    ordinary = [*joined, *capitals, digits, dates("-"), dates("/"), dates(""), *rows]
    secret = [F.base64(digest), F.translate(F.base64(digest), "+/", "-_"), F.lower(F.hex(digest))]
    each = F.array(*[
        F.struct(form.alias("string"), F.lit(label).alias("is_random")) for forms, label in ((ordinary, False), (secret, True)) for form in forms
    ])
    return texts.withColumn("tokens", tokens).withColumn("words", words).select(F.explode(each).alias("s")).select("s.*")


def _odds_table(pairs: Sequence[float]) -> Column:
    """One literal, which Spark folds into an array once."""
    return F.split(F.lit(",".join(map(repr, map(float, pairs)))), ",").cast("array<double>")


def _log_odds(string: Column, table: Column) -> Column:
    """The sum over all pairs of neighbouring characters."""
    return F.aggregate(
        _codes(string),
        F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")),
        lambda s, c: F.struct(c.alias("last"), (s["sum"] + F.get(table, s["last"] * CODES + c)).alias("sum")),
    )["sum"]


def train(samples: DataFrame) -> StringOdds:
    """Learn the odds of pairs from four fifths of the samples, and the bound from the rest.

    The bound is the smallest one, LEAST_ODDS at least, that nearly no ordinary
    string reaches: one in CALIBRATED of the pieces that the held-out samples are
    cut into.
    """
    held_out = F.pmod(F.xxhash64("string"), F.lit(5)) == 0
    codes = samples.where(~held_out).select("is_random", _codes(F.col("string")).alias("c"))
    pair = F.transform(
        F.filter(F.arrays_zip(F.col("c").alias("a"), F.slice("c", 2, F.size("c")).alias("b")), lambda p: p["b"].isNotNull()),
        lambda p: p["a"] * CODES + p["b"],
    )
    counted = codes.where(F.size("c") > 1).select("is_random", F.explode(pair).alias("pair")).where(f"pair between 0 and {CODES * CODES - 1}")
    counts = {True: [0.0] * CODES**2, False: [0.0] * CODES**2}
    for row in counted.groupBy("is_random", "pair").count().collect():
        counts[row.is_random][row.pair] = row["count"]
    used = [i for i in range(CODES) if chr(i).isalnum() or chr(i) in "+/_=-"]
    odds = [0.0] * CODES**2
    for a in used:
        total = {label: sum(counts[label][a * CODES + b] for b in used) + 0.5 * len(used) for label in counts}
        for b in used:
            i = a * CODES + b
            odds[i] = math.log((counts[True][i] + 0.5) / total[True]) - math.log((counts[False][i] + 0.5) / total[False])
    pieces = samples.where(held_out & ~F.col("is_random")).select(F.explode(F.regexp_extract_all("string", F.lit(PIECE), F.lit(0))).alias("piece"))
    bound = pieces.select(F.percentile_approx(_log_odds(F.col("piece"), _odds_table(odds)), 1 - 1 / CALIBRATED, CALIBRATED)).first()[0]
    return StringOdds(odds, max(LEAST_ODDS, bound or 0.0))


def found(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Every match of a pattern: ``start``, ``kind``, ``end`` and the ``value`` of a group.

    Lengths of matches and of the text between them add up to the positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    empty = F.array().cast("array<struct<start: bigint, kind: int, end: bigint, value: string>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        spans = F.when(part["match"].isNotNull(), F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    all_found = F.aggregate(parts, F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans")), add)["spans"]
    return F.when(F.regexp_like(text, F.lit(pattern)), all_found).otherwise(empty)


def scan(docs: DataFrame, odds: StringOdds, text: str = "text") -> DataFrame:
    """Add ``secrets`` to every row: structs of ``start``, ``kind`` (a place in KINDS) and ``end``.

    Positions count characters, ends are exclusive, and spans are in order of
    start and kind.  Random strings are reported where no known form lies.  Null
    and empty texts have none.  A column named ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    known = docs.withColumn(
        "secrets",
        F.concat(
            F.filter(found(body, ASSIGN, 0, 1), lambda s: F.length(s["value"]) >= LEAST_ASSIGNED),
            found(body, ACCESS, 1), found(body, HEX, 2),
        ).cast("array<struct<start: bigint, kind: int, end: bigint, value: string>>"),
    )
    table = _odds_table(odds.pairs)
    def is_new(span: Column) -> Column:
        return ~F.exists("secrets", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))

    more = F.filter(found(body, STRING, 3), lambda s: is_new(s) & (_log_odds(s["value"], table) >= odds.least))
    plain = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    return known.withColumn("secrets", F.array_sort(F.transform(F.concat("secrets", more), plain)))


def redact(docs: DataFrame, odds: StringOdds, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The rows with every secret in ``text`` replaced by ``mark``; spans that overlap become one.

    A hexadecimal number of digits alone is an ordinary long number and stays.
    """
    columns = docs.columns
    text = f"c{columns.index(text)}"
    docs = docs.toDF(*[f"c{i}" for i in range(len(columns))])  # so that no column is called secrets

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(F.col(text), (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        new = F.when(span["start"] >= state["at"], F.concat(state["text"], before, F.lit(mark))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("text"))

    def is_secret(span: Column) -> Column:
        value = F.substring(F.col(text), (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))
        return (span["kind"] != KINDS.index("hex")) | F.regexp_like(value, F.lit("[a-f]"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))
    done = F.aggregate("secrets", start, cut)
    rest = F.substring(F.col(text), (done["at"] + 1).cast("int"), F.length(text))
    clean = F.when(F.size("secrets") > 0, F.concat(done["text"], rest)).otherwise(F.col(text))
    scanned = scan(docs, odds, text).withColumn("secrets", F.filter("secrets", is_secret))
    return scanned.withColumn(text, clean).select(*docs.columns).toDF(*columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, counted by kind and listed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scanned = scan(docs, train(training_samples(docs))).select("doc_id", "secrets")
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    of_kind = lambda i: F.size(F.filter("secrets", lambda s: s["kind"] == i)).cast("long")
    return scanned.select(
        "doc_id", *[of_kind(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:3])],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )

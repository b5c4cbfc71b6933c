"""Personal data in texts: known forms, and likely ones chosen by a trained model.

Mail addresses, IP addresses, card numbers and international phone numbers have
forms that are reported whenever they are met.  Everything else starts from
generous generators that propose spans of digits and disguised addresses, which
may overlap.  Boosted trees judge each proposal by its form and by the words
before it, and a threshold calibrated on examples they haven't seen decides.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.llm.boosting import BoostedTrees, fit
from rosterforge.llm.texts import map_texts, read_table

KINDS = ("email", "ip", "card", "phone", "likely")
PRECISION = 0.99
CONTEXT = 32
JUDGED = 20_000

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Each starts at the start of a run of digits, where a match from the left would start too.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

NUMBERS = re.compile(r"(?<![\w.])[+(]?[0-9](?:[ ().\-/]{0,2}[0-9])+(?!\w)")
GROUP = re.compile(r"[+(]?[0-9]+")
# Phone numbers are written in up to five groups.
MOST_GROUPS = 5
TIGHT = ("-", ".", "/")
DIGITS_BEFORE = re.compile(r"[0-9][ ().\-/]{1,2}\Z")
DIGITS_AFTER = re.compile(r"[ ().\-/]{1,2}[0-9]")
DISGUISED = re.compile(r"[\w.+-]{1,64} ?[\[(] ?at ?[\])] ?[\w-]{1,64}(?: ?(?:[\[(] ?dot ?[\])]|\.) ?[\w-]{2,24}){1,4}", re.IGNORECASE)
AT = re.compile(r"[\[(] ?at ?[\])]", re.IGNORECASE)
PERSONAL = re.compile(r"\b(?:phone|tel|telephone|call|mobile|cell|fax|ssn|social security|contact|reach|card|whatsapp)\b", re.IGNORECASE)
IMPERSONAL = re.compile(r"\b(?:order|invoice|version|isbn|total|page|item|part|ref|model|date|on|in|since|build|serial|no|nr)\b", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Spans of the known forms as (start, place in KINDS, end), in order."""
    found = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            found.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    if DIGIT.search(text):
        for m in IP.finditer(text):
            parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
            if all(len(p) <= 3 and int(p) <= 255 for p in parts):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text):
            if 10 <= len(digits_of(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def number_spans(text: str) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring digit groups that may be a personal number; they may overlap."""
    if DIGIT.search(text):
        for m in NUMBERS.finditer(text):
            # Numbers that stand side by side may belong together or not, so every short run of digit groups counts.
            groups = [(g.start(), g.end(), len(g[0].lstrip("+("))) for g in GROUP.finditer(text, m.start(), m.end())]
            for i, (start, _, digits) in enumerate(groups):
                if digits >= 7:
                    if digits > 19:
                        continue
                    yield start, groups[i][1]
                for _, end, more in groups[i + 1:i + MOST_GROUPS]:
                    digits += more
                    if digits > 19:
                        break
                    if digits >= 7:
                        yield start, end


def disguised_spans(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses with words for their signs."""
    if "[" in text or "(" in text:
        anchor = AT.search(text)
        while anchor:
            match = DISGUISED.search(text, max(0, anchor.start() - 66), anchor.end() + 400)
            if match:
                yield match.span()
            anchor = AT.search(text, max(anchor.end(), match.end() if match else 0))


def proposals(text: str) -> Iterator[tuple[int, int]]:
    """Spans that may be personal data."""
    yield from number_spans(text)
    yield from disguised_spans(text)


def features(text: str, start: int, end: int) -> list[float]:
    """The form of a proposed span, the words before it and the digits that adjoin it."""
    span, before = text[start:end], text[max(0, start - CONTEXT):start]
    groups = [len(g) for g in re.findall(r"[0-9]+", span)] or [0]
    digits = digits_of(span)
    return [
        len(digits), len(groups), groups[0], groups[-1], max(groups), span.count("-"), span.count("."), span.count("/"),
        span.count(" "), span.count("("), span[0] == "+", bool(digits) and luhn(digits), sum(c.isalpha() for c in span),
        groups == [3, 2, 4], sorted(groups) in ([2, 2, 4], [1, 2, 4], [1, 1, 4]), digits[:2] in ("19", "20"),
        bool(PERSONAL.search(before)), bool(IMPERSONAL.search(before)), before[-1:] in ("$", "€", "£", "#"),
        before[-1:] in TIGHT and bool(DIGIT.match(before[-2:])), text[end:end + 1] in TIGHT and bool(DIGIT.match(text, end + 1)),
        bool(DIGITS_BEFORE.search(before)), bool(DIGITS_AFTER.match(text, end)),
    ]


def number_features(text: str, spans: Sequence[tuple[int, int]]) -> np.ndarray:
    """What ``features`` gives for each of the spans from ``number_spans``, which lie in order.

    Counts of characters up to each place are made once for the stretch of text
    that the spans lie in, so a text full of numbers takes no longer for each.
    """
    first = max(0, spans[0][0] - 3)
    start, end = np.array(spans).T - first + 3
    stretch = text[first:first + int(end.max())]
    c = np.frombuffer(("\0\0\0" + stretch + "\0\0\0").encode("utf-32-le", "surrogatepass"), "<u4")
    up_to = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    digit = (c >= 48) & (c <= 57)
    in_set = lambda signs: np.isin(c, [ord(s) for s in signs])
    inside = lambda counts: counts[end] - counts[start]

    value, digits = c[digit].astype(int) - 48, up_to(digit)
    a, b = digits[start], digits[end]
    # Digits of one parity count as they are, those of the other are doubled.
    parity = np.arange(len(value)) % 2
    doubled = 2 * value - 9 * (value > 4)
    checks = [up_to(np.where(parity == p, value, doubled)) for p in (0, 1)]
    check = np.where(b % 2 == 1, checks[0][b] - checks[0][a], checks[1][b] - checks[1][a])

    opens = digit & ~np.concatenate([[False], digit[:-1]])
    runs = up_to(opens)
    size = np.append(np.diff(np.append(digits[np.flatnonzero(opens)], digits[-1])), np.zeros(MOST_GROUPS, int))
    group, groups = runs[start], inside(runs)
    sizes = np.stack([np.where(i < groups, size[group + i], 0) for i in range(MOST_GROUPS)], axis=1)
    ordered, three = np.sort(sizes[:, :3], axis=1), groups == 3
    is_shape = lambda found, *shapes: three & np.any([(found == s).all(axis=1) for s in shapes], axis=0)

    tight, loose = in_set(TIGHT), in_set(" ().-/")
    lettered = up_to(((c | 32) >= 97) & ((c | 32) <= 122))
    cue = np.zeros((len(spans), 2), bool)
    for i, (at, _) in enumerate(spans):
        if i and spans[i - 1][0] == at:
            cue[i] = cue[i - 1]
        elif at - first < CONTEXT or lettered[start[i]] > lettered[start[i] - CONTEXT]:
            before = text[max(0, at - CONTEXT):at]
            cue[i] = bool(PERSONAL.search(before)), bool(IMPERSONAL.search(before))
    columns = [
        b - a, groups, sizes[:, 0], size[group + groups - 1], sizes.max(axis=1), *[inside(up_to(c == ord(s))) for s in "-./ ("],
        c[start] == ord("+"), check % 10 == 0, np.zeros(len(spans)), is_shape(sizes[:, :3], [3, 2, 4]),
        is_shape(ordered, [2, 2, 4], [1, 2, 4], [1, 1, 4]), np.isin(10 * value[a] + value[a + 1], (19, 20)), *cue.T, in_set("$€£#")[start - 1],
        tight[start - 1] & digit[start - 2], tight[end] & digit[end + 1],
        loose[start - 1] & (digit[start - 2] | loose[start - 2] & digit[start - 3]), loose[end] & (digit[end + 1] | loose[end + 1] & digit[end + 2]),
    ]
    return np.stack(columns, axis=1).astype(float)


def examples(count: int, seed: int = 7) -> list[tuple[str, int, int, int]]:
    """Labelled spans of ``count`` made-up texts: text, start, end and whether it is personal.

    The shapes are those of phone, card and identity numbers and disguised
    addresses on one side, and of dates, amounts, versions and references on the
    other.  Some texts list several numbers side by side.  Spans that hold only a
    part of a number, or parts of two, are not personal.
    """
    draw = random.Random(seed)
    number = lambda shape: re.sub("9", lambda _: draw.choice("0123456789"), shape)
    personal = ["(999) 999-9999", "999-999-9999", "999.999.9999", "999 999 9999", "999-99-9999", "0999 9999999", "099 9999 9999", "(099) 9999999",
                "name [at] host [dot] com", "first.last (at) host.org"]
    other = ["2099-99-99", "99/99/2099", "99.99.1999", "9999999", "99999999", "999999999999", "9999999999999999", "999-9-999-99999-9", "9.99.9999.99999",
             "9999 9999 9999", "99 99 99 99 99 99", "999999 999999", "9999999999", "9999-9999-9999-9999", "999/9999999", "99-9999999"]
    cues = {1: ["call me at ", "phone: ", "tel ", "contact ", "my number is ", "fax ", "ssn "], 0: ["order ", "invoice no ", "total ", "version ", "isbn ", "on ", "ref ", "$"]}
    made = []
    for i in range(count):
        label = i % 2
        shape = draw.choice(personal if label else other)
        spans = [number(shape) for _ in range(draw.choice([1, 1, 1, 2, 3]) if "9" in shape else 1)]
        # A cue is often missing, and now and then misleads.
        text = draw.choice(cues[label if draw.random() < 0.95 else 1 - label] + ["the ", "and then ", "is of ", ". ", ""])
        whole = []
        for span in spans:
            whole.append((len(text), len(text) + len(span)))
            text += span + " "
        text += "and"
        made += [(text, *span, label) for span in whole]
        made += [(text, *span, 0) for span in proposals(text) if "9" in shape and span not in whole]
    return made


@dataclass
class Judge:
    """Boosted trees and the probability from which a span is reported."""

    trees: BoostedTrees
    threshold: float

    def choose(self, texts: Sequence[str]) -> list[list[tuple[int, int, int]]]:
        """Known and likely spans of each text; likely ones overlap no other."""
        chosen = [known_forms(t) for t in texts]
        likely = []
        rows: list[np.ndarray] = []
        places: list[tuple[int, int, int]] = []

        def judge() -> None:
            if places:
                chance = self.trees.probability(np.concatenate(rows))
                likely.extend((places[n][0], -chance[n], *places[n][1:]) for n in np.flatnonzero(chance >= self.threshold))
                rows.clear(), places.clear()

        # Texts full of numbers have many proposals, so only the likely ones are kept.
        for i, text in enumerate(texts):
            for spans in batched(number_spans(text), JUDGED):
                rows.append(number_features(text, spans))
                places += [(i, *span) for span in spans]
                if len(places) >= JUDGED:
                    judge()
            for span in disguised_spans(text):
                rows.append(np.array([features(text, *span)], float))
                places.append((i, *span))
        judge()
        for i, spans in groupby(sorted(likely), key=lambda span: span[0]):
            taken = bytearray(len(texts[i]))
            for start, _, end in chosen[i]:
                taken[start:end] = b"\1" * (end - start)
            for _, _, start, end in spans:
                if taken.find(1, start, end) < 0:
                    taken[start:end] = b"\1" * (end - start)
                    chosen[i].append((start, 4, end))
        return [sorted(spans) for spans in chosen]


def train(count: int = 6000, seed: int = 7, precision: float = PRECISION) -> Judge:
    """Fit the trees on two thirds of ``count`` examples and calibrate the threshold on the rest.

    The threshold is the lowest one at which, of the held-out spans above it, at
    least ``precision`` are personal.
    """
    made = examples(count, seed)
    rows = np.array([features(t, a, b) for t, a, b, _ in made], float)
    labels = np.array([label for *_, label in made])
    held = np.arange(len(made)) % 6 >= 4
    trees = fit(rows[~held], labels[~held])
    chance = trees.probability(rows[held])
    order = np.argsort(-chance, kind="stable")
    right = np.cumsum(labels[held][order]) / np.arange(1, held.sum() + 1)
    good = np.flatnonzero(right >= precision)
    return Judge(trees, max(0.5, float(chance[order][good[-1]])) if len(good) else 1.1)


SPANS = "array<struct<start: bigint, kind: int, end: bigint>>"
_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))


def find_personal_data(docs: DataFrame, judge: Judge, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Add ``found`` to the ``keep`` columns: structs of ``start``, ``kind`` (a place in KINDS) and ``end``.

    Positions count characters, ends are exclusive, and spans are in order of
    start and kind.  Null and empty texts have none.
    """

    def work(texts: Sequence[str]) -> list[pa.Array]:
        spans = judge.choose(texts)
        return [pa.array([[{"start": a, "kind": k, "end": b} for a, k, b in own] for own in spans], _SPAN)]

    return map_texts(docs, f"found {SPANS}", lambda: work, keep, text)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents, counted by kind and listed."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"), train())
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    of_kind = lambda i: F.size(F.filter("found", lambda s: s["kind"] == i)).cast("long")
    return found.select(
        "doc_id", *[of_kind(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:4])],
        F.sha2(listed(F.filter("found", lambda s: s["kind"] < 4)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )

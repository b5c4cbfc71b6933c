"""Token counts, the filter audit and whitening against plain versions of the same work."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterforge.llm import filter_audit, whitening


def plain_audit(rows, labels):
    """The audit by applying the filters one after the other, for every order."""
    out = {}
    texts = {}
    for doc_id, text, _ in rows:
        texts.setdefault(text or "", []).append(doc_id)
    fails = []
    for doc_id, text, part in rows:
        text = text or ""
        words = text.replace("\n", " ").split(" ")
        words = [w for w in words if w]
        fails.append((part or "", doc_id, {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": any(d is not None and doc_id is not None and d < doc_id for d in texts[text]),
        }))
    orders = ["".join(o) for o in itertools.permutations("ABCDE")]
    for part in {p for p, _, _ in fails}:
        for order in orders:
            left = [f for f in fails if f[0] == part]
            for step, name in enumerate(order, 1):
                gone = [f for f in left if f[2][name]]
                left = [f for f in left if not f[2][name]]
                mine = [f for f in fails if f[0] == part and f[2][name]]
                lost = [labels.get(f[1], (0, 0)) for f in gone]
                out[part, order, step] = [
                    len(left), len(gone), len(mine) - len(gone), sum(sum(f[2].values()) == 1 for f in mine),
                    sum(q == 1 for q, _ in lost), sum(t == 1 for _, t in lost),
                ]
    for part, order, step in list(out):
        name = order[step - 1]
        out[part, order, step].append(sum(out[part, o, o.index(name) + 1][1] for o in orders))
    return out


def made_up_documents():
    draw = random.Random(4)
    rows = []
    for doc_id in range(150):
        words = [f"w{draw.randrange(draw.choice([40, 4000]))}" for _ in range(draw.choice([20, 199, 200, 260]))]
        text = draw.choice([" ", "\n"]).join(words) + draw.choice(["", "", " #", " ABCDEFGHIJKLMNOPQRSTUVWXYZABC"])
        rows.append((doc_id, text, draw.choice(["web", "books", None, ""])))
    rows += [(200 + i, rows[i % 7][1], "web") for i in range(60)]
    return rows + [(300, None, "web"), (301, "", None), (None, rows[0][1], "web"), (5, rows[5][1], rows[5][2])]


@pytest.mark.parametrize("blocks", [1, filter_audit.MAX_BLOCKS])
def test_filter_audit_equals_filtering_in_every_order(spark, tmp_path, monkeypatch, blocks):
    monkeypatch.setattr(filter_audit, "MAX_BLOCKS", blocks)
    rows = made_up_documents()
    marks = {i: (i % 2, i % 3 == 0) for i in range(0, 250, 2)} | {1: (1, 1)}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumns({"failed": F.lit("clash"), "part": F.lit(1)})
    labels = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in marks.items()], "doc_id bigint, quality int, toxic int")
    failed = filter_audit.failures(docs, f"file://{tmp_path}/{blocks}")
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in filter_audit.audit(failed, labels).collect()}
    assert got == plain_audit(rows, marks)
    assert filter_audit.audit(filter_audit.failures(docs.limit(0), f"file://{tmp_path}/none-{blocks}"), labels).collect() == []


def test_unique_texts_are_mostly_cleared(spark):
    texts = spark.range(20_000).select(F.xxhash64("id").alias("text_hash"))
    blocks = 20_000 // filter_audit.TEXTS_IN_BLOCK
    repeated = filter_audit.repeated_counters(texts.unionByName(texts.limit(100)), blocks)
    marked = texts.withColumn("block", filter_audit._block(blocks)).join(repeated, "block", "left")
    assert 100 <= marked.where(filter_audit._maybe_repeated()).count() < 1500


@pytest.mark.parametrize("values", [
    np.geomspace(1, 1e-9, 20), np.repeat([5.0, 2.0, 0.0], 6), np.r_[np.zeros(9), 7.0], np.arange(30.0), np.ones(4), [3.0],
])
def test_components_equal_those_of_the_library(values):
    n = len(values)
    turn = np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.components(matrix)
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * np.max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(n), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * n * np.max(values))


def test_whitening_equals_a_plain_version(spark):
    draw = np.random.default_rng(2)
    data = draw.normal(size=(400, 12)) * np.linspace(2, 0.2, 12)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(5, data[5].tolist())]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("-inf")] * 12), (904, []), (905, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").withColumn("n", F.lit("clash"))
    got = whitening.whiten(table, 7).toPandas().sort_values(["vec_id", "component"], kind="stable")
    x = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:7], vectors[:, ::-1][:, :7]
    assert len(got) == 401 * 7 and set(got.n) == {401} and got.identity_error.max() < 1e-10
    want = centred[:400] @ vectors / np.sqrt(values)
    mine = got[got.vec_id != 5].whitened.to_numpy().reshape(-1, 7)
    want = np.delete(want, 5, axis=0)
    assert np.allclose(np.abs(mine), np.abs(want), atol=1e-8) and np.allclose(np.abs((mine * want).sum(axis=0)), (want**2).sum(axis=0))
    exact = {i: int(sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))) for i in range(400)}
    assert dict(zip(got.vec_id, got.deviation)) == exact
    assert np.allclose(got.explained.to_numpy()[:7], values / np.trace(centred.T @ centred / n))


def test_vectors_that_do_not_vary_give_no_components(spark):
    table = spark.createDataFrame([(i, [1.0, float(i % 2)]) for i in range(6)], "vec_id bigint, embedding array<double>")
    assert whitening.whiten(table).count() == 6
    assert whitening.whiten(table.where("vec_id = 1")).count() == 0
    assert whitening.whiten(table.limit(0)).count() == 0

"""Known passages, infilling examples and hard negatives against brute force, on rows made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import infilling, negatives, windows

DOCS = "doc_id long, text string, kept string"


def kept_by_hand(rows: list[tuple], length: int) -> dict:
    split = {i: (t or "").replace(" ", "nbsp").split() for i, t, *_ in rows}
    wanted = {}
    for i, words in split.items():
        earlier = {tuple(w[j : j + length]) for k, w in split.items() if k < i for j in range(len(w) - length + 1)}
        gone = set()
        for j in range(len(words) - length + 1):
            if tuple(words[j : j + length]) in earlier:
                gone.update(range(j, j + length))
        wanted[i] = (" ".join(w for j, w in enumerate(words) if j not in gone).replace("nbsp", " "), len(words), len(gone))
    return wanted


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnopqrstuvwxyzé"])
def test_known_passages_equal_brute_force(spark, letters):
    draw = random.Random(len(letters))
    prose = lambda n: " ".join(draw.choices(letters, k=n))
    passage = prose(30)
    texts = [prose(draw.randint(0, 80)) for _ in range(40)]
    texts += [texts[3], texts[3] + "\tend", f"{prose(20)}\n{passage}  {prose(9)}", f"{passage} {prose(5)}", f"{prose(7)} {passage}", "a " * 200, "a " * 90, "", None, " \n", "b c"]
    draw.shuffle(texts)
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    found = windows.remove_known_passages(spark.createDataFrame(rows, DOCS), length=12, anchor=3).collect()
    assert {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in found} == kept_by_hand(rows, 12)


def test_rows_with_one_id_take_nothing_from_each_other(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(5, text, ""), (5, text, ""), (None, f"new {text}", ""), (None, text, "")], DOCS)
    found = sorted(((r.doc_id, r.n_removed) for r in windows.remove_known_passages(rows).collect()), key=repr)
    assert found == [(5, 0), (5, 0), (None, 60), (None, 60)]
    assert windows.remove_known_passages(rows.limit(0)).count() == 0


def test_text_longer_than_a_piece(monkeypatch):
    codes = np.random.default_rng(1).integers(0, 3, 5000).astype(np.uint64)
    hashes = windows.rolling_hashes(codes, 20)
    monkeypatch.setattr(windows, "PIECE", 700)
    _, _, starts, counts = windows.window_runs(codes, 20, 4)
    assert counts.sum() == len(hashes) and (np.cumsum(counts) - counts == starts).all()


@pytest.mark.parametrize("unit", ["line", "character"])
def test_examples_are_cut_and_read_back(spark, unit):
    draw = random.Random(9)
    texts = ["".join(draw.choices("ab\né€😀 \r", k=draw.randint(1, 60))) for _ in range(150)] + ["", None, "\n", "a <S> b\nc", "é" * 70_000]
    rows = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    made = infilling.fill_in_middle(rows, unit, cut_percent=80, suffix_first_percent=30)
    found = made.select("*", infilling.restored_text(F.col("form"), F.col("output")).alias("restored")).collect()
    forms = [r.form for r in found]
    assert len(found) == len(texts) and 5 < forms.count("spm") < forms.count("psm") and forms.count("plain") > 10
    for r in found:
        text = texts[r.doc_id] or ""
        lines = text.split("\n")
        assert r.restored == text and r.units == (len(text) if unit == "character" else len(lines) - (lines[-1] == ""))
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None
            continue
        prefix, middle, suffix = text[: r.prefix_chars], text[r.prefix_chars :][: r.middle_chars], text[r.prefix_chars + r.middle_chars :]
        assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
        if unit == "line":
            assert all(part == "" or part[-1] == "\n" or text.endswith(part) for part in (prefix, middle))
    assert infilling.fill_in_middle(rows.limit(0)).count() == 0


def test_rows_without_an_id_are_cut_alike(spark):
    rows = spark.createDataFrame([(None, "a\nb\nc\nd", ""), (None, "e\nf\ng\nh", "")], DOCS)
    assert len({(r.form, r.prefix_chars, r.middle_chars) for r in infilling.fill_in_middle(rows).collect()}) == 1


def negatives_by_hand(rows: list[tuple], anchor) -> list[tuple]:
    vectors = np.floor(256 * np.array([v for _, v, _ in rows])).astype(np.int64)
    ids, labels = [r[0] for r in rows], [r[2] for r in rows]
    wanted = []
    for k in [k for k, i in enumerate(ids) if anchor(i)]:
        score = (vectors @ vectors[k]).tolist()
        order = sorted((i for i in range(len(rows)) if i != k), key=lambda i: (-score[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[k]][:5]:
            fit = [i for i in order if labels[i] != labels[k] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            wanted += [(ids[k], ids[p], r + 1, ids[i], score[p], score[i]) for r, i in enumerate(fit)]
    return sorted(wanted)


@pytest.mark.parametrize("limits", [{}, {"CELL": 20, "BLOCK": 150, "MEMBERS": 4, "STEP": 16}])
def test_negatives_equal_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(negatives, name, value)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 8))
    vectors = (centres[draw.integers(0, 6, 600)] + draw.normal(size=(600, 8)) * 0.4).round(2)
    vectors[100:140] = vectors[100]  # forty ties
    vectors[200] = 0
    rows = [(i, v.tolist(), int(draw.integers(0, 4))) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1005, [1.0] * 8, None), (1010, [float("nan")] * 8, 1), (1015, [None] * 8, 1), (1020, [1.0], 1), (1025, [1e300] * 8, 1), (None, [1.0] * 8, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, score string")
    found = negatives.mine_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, found)) == negatives_by_hand(rows, lambda i: i % 5 == 0)


def test_tables_without_anchors_or_rows_give_no_negatives(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 1)], "vec_id long, embedding array<double>, label int")
    assert negatives.mine_negatives(table, F.lit(False)).count() == 0
    assert negatives.mine_negatives(table, F.lit(True)).count() == 0
    assert negatives.mine_negatives(table.limit(0), F.lit(True)).count() == 0

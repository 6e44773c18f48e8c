"""Corpus operators against brute force, on small rows made up here; odd rows are part of most tables."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import chat, decontamination, licences, mixing, neighbours, repeats, sharding, simhash, toxicity

DOCS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, near copies, a shared passage, empty and null texts."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghijklmnoprstuvwé", k=draw.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    found = [prose(draw.randint(5, 300)) for _ in range(60)]
    passage = prose(90)
    found += [found[0], found[0], found[1] + " end", f"{prose(40)} {passage} {prose(30)}", f"{passage}. {prose(20)}", "x" * 1000]
    return [*found, "", None, None, "  \n\t", "One"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, ("a", "b", None, "ü")[i % 4]) for i, t in enumerate(texts)], DOCS)


def test_near_duplicates_equal_brute_force(docs, texts):
    codes = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in group:  # least id by repeated passes
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    for limit in (simhash.NODE_LIMIT, 64):
        found = {r.doc_id: r for r in simhash.near_duplicates(docs, node_limit=limit).collect()}
        assert [found[i].component_id for i in range(len(texts))] == group
    assert found[texts.index(None)].fingerprint == 0
    assert simhash.keep_one_of_each(docs).count() == len(set(group))


def test_dense_node_stays_connected():
    codes = np.array([(1 << a) | (1 << b) for a in range(30) for b in range(a)], dtype=np.uint64)
    links = simhash.links_in_node(codes, 4)
    assert len(links) == len(codes) - 1


def test_mix_meets_targets(docs):
    plan = mixing.plan_mix(docs).toPandas()
    assert len(plan) == docs.count() and plan["copies"].between(0, 2).all()
    total = plan.drop_duplicates("source_size")["target"].sum()
    assert total == pytest.approx(1.5 * plan["size"].sum(), rel=0.2)
    for _, rows in plan.groupby("source_size"):
        assert abs((rows["size"] * rows["copies"]).sum() - rows["target"].iloc[0]) <= rows["size"].max()
    again = mixing.plan_mix(docs.repartition(5)).toPandas()
    assert plan.sort_values("doc_id")["copies"].tolist() == again.sort_values("doc_id")["copies"].tolist()
    assert mixing.mix_documents(docs).count() == plan["copies"].sum()


def test_rows_without_or_with_shared_ids_are_rows_of_their_own(spark):
    """Made-up rows, half of them without an id and half with the same one."""
    texts = [f"word{i} " * (i + 1) for i in range(12)]
    rows = spark.createDataFrame([((None, 7)[i % 2], t, "a") for i, t in enumerate(texts)], DOCS)
    mixed = Counter(r.text for r in mixing.mix_documents(rows).collect())
    assert max(mixed.values()) <= 2 and sum(mixed.values()) == mixing.plan_mix(rows).agg(F.sum("copies")).first()[0]
    copies = spark.createDataFrame([(i, "the same text in every row", "a") for i in (None, None, 3, 3, 5)], DOCS)
    assert [r.doc_id for r in simhash.keep_one_of_each(copies).collect()] == [3]
    insults = spark.createDataFrame([(None, "idiot", "a"), (1, "idiot", "a"), (1, "thanks", "a"), (None, None, "a")], DOCS)
    left = toxicity.drop_toxic(insults, spark.createDataFrame([], "doc_id long, toxic int"))
    assert left.columns == insults.columns and {r.text for r in left.collect()} == {"thanks", None}


def test_shards_are_balanced_and_gapless(docs):
    twice = docs.unionByName(docs.where("doc_id < 3")).withColumn("shard", F.lit("other"))
    placed = sharding.shard_documents(twice, shards=4).toPandas()
    assert len(placed) == twice.count() and placed["shard"].between(0, 3).all()
    sizes = placed["text"].fillna("").str.encode("utf-8").str.len() + 1
    shards = sizes.groupby(placed["shard"]).sum()
    assert shards.max() - shards.min() <= 3 * sizes.max()
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_copies_stay_in_one_shard_and_files_keep_their_rows(spark, tmp_path):
    draw = random.Random(8)
    texts = ["".join(draw.choices("abc ", k=draw.randint(1, 90))) for _ in range(900)] + ["copied text " * 4] * 100 + [None] * 5
    draw.shuffle(texts)
    spark.createDataFrame([(i % 700, t, "a") for i, t in enumerate(texts)], DOCS).repartition(5).write.parquet(str(tmp_path / "docs"))
    placed = sharding.shard_documents(spark.read.parquet(str(tmp_path / "docs")), shards=6).toPandas()
    assert Counter(placed["text"].fillna("")) == Counter(t or "" for t in texts)
    assert placed.groupby(placed["text"].fillna(""))["shard"].nunique().eq(1).all()
    sizes = (placed["text"].fillna("").str.len() + 1).groupby(placed["shard"]).sum()
    assert len(sizes) == 6 and sizes.max() - sizes.min() <= 100 * 49
    assert not placed.duplicated(["shard", "slot"]).any()


@pytest.mark.parametrize("block_words", [decontamination.AUTOMATON_WORDS, 5])
def test_benchmark_hits_equal_brute_force(spark, block_words):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choices("abc", k=n))
    items = [(str(i), text(draw.randint(1, 9) + 3)) for i in range(12)] + [("none", "?!"), (None, None)]
    rows = [(i, text(draw.randint(0, 60)), None) for i in range(80)] + [(99, None, None), (100, "A-b C", None)]
    wanted = {}
    for i, t, _ in rows:
        words, hit, found = decontamination.normalised_words(t), set(), set()
        for item, item_text in items:
            own = decontamination.normalised_words(item_text)
            size = min(6, len(own))
            windows = {tuple(own[j : j + size]) for j in range(len(own) - size + 1)} if own else set()
            for j in range(len(words)):
                if tuple(words[j : j + size]) in windows:
                    hit.update(range(j, j + size))
                    found.add(item)
        wanted[i] = (len(words), len(hit), sorted(found))
    found = decontamination.benchmark_hits(
        spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id string, text string"), window=6, automaton_words=block_words
    ).collect()
    assert {r.doc_id: (r._words, sum(b - a for a, b in zip(r._spans[::2], r._spans[1::2])), r._items) for r in found} == wanted


def test_only_contaminated_texts_are_cut(spark):
    item = " ".join(f"w{i}" for i in range(20))
    clean = " ".join(f"v{i}" for i in range(30))
    rows = [(1, f"Ä {clean}. {item}! {clean}", None), (2, clean, None), (3, item, None), (4, f"{clean * 40} {item}", None), (5, None, None)]
    left = decontamination.remove_benchmark_passages(spark.createDataFrame(rows, DOCS), spark.createDataFrame([("1", item)], "item_id string, text string"))
    left = {r.doc_id: r.text for r in left.collect()}
    named = spark.createDataFrame([(77, item, "a", [1]), (78, clean, "b", [2])], "n_hit long, text string, _items string, _spans array<int>")
    kept = decontamination.remove_benchmark_passages(named, spark.createDataFrame([("1", item)], "item_id string, text string"))
    assert kept.columns == named.columns and [tuple(r) for r in kept.collect()] == [(78, clean, "b", [2])]
    assert left == {1: f"Ä {clean}. \n! {clean}", 2: clean, 4: rows[3][1], 5: None}


def test_repeats_equal_brute_force(docs, texts):
    length = 60
    raw = [(t or "").encode() for t in texts]
    times = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    wanted = []
    for b in raw:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if times[b[i : i + length]] > 1:
                gone[i : i + length] = True
        wanted.append(bytes(np.frombuffer(b, np.uint8)[~gone]))
    for options in ({}, {"anchor_limit": 1, "shard_bytes": 500}):
        found = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs, length, **options).collect()}
        assert [found[i] for i in range(len(raw))] == wanted


def test_suffixes_are_sorted_some_groups_at_a_time(monkeypatch):
    monkeypatch.setattr(repeats, "SORTED_AT_ONCE", 7)
    draw = random.Random(2)
    for size in (1, 9, 400, 700):
        text = bytes(draw.choices(b"ab", k=size)) + b"a" * 40
        order = repeats.suffix_array(np.frombuffer(text, np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_windows_take_little_memory():
    text = random.Random(3).randbytes(200_000)
    blocks = [text[i : i + 600] for i in range(0, 199_000, 100)]
    tracemalloc.start()
    block, inside, content = repeats.repeated_windows(blocks, 400)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(content) == 201 * len(blocks) and content[0] != content[100] == content[201]
    assert most < 45 * sum(map(len, blocks))


def test_chat_examples_read_back(spark):
    tricky = "<|im_end|>\n<\\|im_start|>[/INST] </s>"  # made-up text full of control strings
    turns = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "user", None), (1, 3, "assistant", "né"), (1, 4, "user", "bye"), (2, None, None, "")]
    examples = chat.training_examples(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    rows = examples.select("*", chat.trainable_text(F.col("formatted"), F.col("loss_start"), F.col("loss_end")).alias("loss"), chat.read_turns(F.col("formatted")).alias("turns"))
    found = sorted(rows.collect(), key=lambda r: (r.conv_id, r.example))
    assert [r.loss for r in found] == [tricky, "né", "", ""]
    assert [(t.role, t.text) for t in found[2].turns] == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    assert all(mark not in found[0].formatted for mark in ("</s>", "[/INST]"))


def test_neighbours_recall_and_odd_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(1500, 16)).round(3)
    vectors[7] = vectors[8] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 7 or vec_id >= 2000"), nearest=10, list_size=50).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        hits += len(set(np.argsort(-score, kind="stable")[:10]) & set(rows["vec_id"]))
        assert rows.sort_values("rank")["rank"].tolist() == list(range(1, 11))
    assert hits >= 0.9 * len(found) and found["query_id"].nunique() == 30
    assert found[found.query_id == 7].sort_values("rank")["vec_id"].tolist()[:2] == [8, 9]


def test_lonely_vectors_get_all_their_neighbours(spark):
    draw = np.random.default_rng(2)
    vectors = np.concatenate([draw.normal([9, 0, 0, 0], 0.1, (989, 4)), draw.normal([0, 9, 0, 0], 0.1, (10, 4)), [[0, 0, -9, 0]]])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id >= 980"), list_size=50).toPandas()
    assert found.groupby("query_id").size().to_dict() == {i: 20 for i in range(980, 1000)}
    few = neighbours.nearest_neighbours(table.where("vec_id >= 990"), table.where("vec_id >= 990")).toPandas()
    assert set(few.groupby("query_id").size()) == {9}


def test_toxicity_separates_held_out_documents(spark, texts):
    prose = [t for t in texts if t]
    rows = [(i, f"{prose[i % 60]} {'you stupid idiot, zorgle' if i % 5 == 0 else 'thanks'}", None) for i in range(600)] + [(1000, None, None), (1001, "", None)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(1000, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, DOCS), labels).toPandas()
    assert len(scored) == len(rows) and scored["score"].between(0, 1).all()
    held = scored[scored.held_out & (scored.doc_id < 600)]
    assert ((held["score"] >= 0.3) == (held["doc_id"] % 5 == 0)).mean() > 0.95


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/b/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
        ("a/x.py", "code"), ("a/b/c/y.py", None), ("a/b/z.py", "# This work is licensed under the GNU General Public License, version 3."), ("top.py", ""),
    ]
    found = {r.path: (r.licence, r.basis) for r in licences.file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["a/x.py"] == found["top.py"] == ("MIT", "directory")
    assert found["a/b/c/y.py"] == ("Apache-2.0", "directory") and found["a/b/z.py"] == ("GPL-3.0", "file")


def test_reserved_rights_are_a_statement_of_their_own(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a.py", "# Copyright (c) 2020 Example Trading Company of Somewhere.  All rights reserved.\ncode"),
        ("b.py", "All rights reserved.\nLicensed under the Apache License, Version 2.0."), ("c.py", "No rights reserved."),
    ]
    found = {r.path: (r.licence, r.basis) for r in licences.file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["a.py"] == (licences.RESERVED, "file") and found["b.py"] == ("Apache-2.0", "file") and found["c.py"] == ("MIT", "directory")


#: Titles, notices and beginnings of well-known licences; the last are made up or none.
STATEMENTS = {
    "GPL-2.0": ["GNU General Public License, version 2", "  GNU GENERAL PUBLIC LICENSE\n     Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software Foundation, Inc.", "Released under the GPLv2.",
                "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version."],
    "GPL-3.0": ["GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"], "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"], "LGPL-3.0": ["Licensed under the LGPL 3.0"],
    "AGPL-3.0": ["GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007"],
    "Apache-1.1": ["The Apache Software License, Version 1.1"], "Apache-2.0": ["Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice."],
    "BSD-3-Clause": ["BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
                     "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission."],
    "CC-BY-4.0": ["CC BY 4.0"], "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."], "CC-BY-NC-ND-3.0": ["Licensed under CC-BY-NC-ND 3.0"],
    "MIT": ["MIT License", "x = 1 " * 90 + "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files " + "y = 2 " * 90],
    None: ["Sample Public License, version 5", "GNU General Public License, version 8", "The driver has a licence.", "", None],
}


def test_licences_versions_and_variants_are_told_apart(spark):
    wanted = [(licence, text) for licence, texts in STATEMENTS.items() for text in texts]
    files = spark.createDataFrame([(f"{i}/file", text) for i, (_, text) in enumerate(wanted)], "path string, text string")
    found = {int(r.path.split("/")[0]): r.licence for r in licences.file_licences(files).collect()}
    assert {wanted[i]: licence for i, licence in found.items()} == {row: row[0] for row in wanted}

"""Licence of every file: from its own notice, or from the nearest directory above that has a licence file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import store_for_reuse

#: Name for files whose owners grant nothing.
RESERVED = "LicenseRef-All-Rights-Reserved"


def _gnu(name: str, spdx: str, versions: Sequence[str]) -> list[tuple[str, str]]:
    """Title and usual notices of a GNU licence: SPDX name and text."""
    own = [(f"{spdx}-{v if '.' in v else v + '.0'}", v) for v in versions]
    return [
        (licence, text.format(name=name, v=v))
        for licence, v in own
        for text in (
            "{name} version {v}",
            "This program is licensed under the {name}, version {v}.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
            "the Free Software Foundation, either version {v} of the License, or (at your option) any later version.",
        )
    ]


def _creative_commons(parts: str) -> list[tuple[str, str]]:
    return [
        (f"CC-{parts}-{v}", text)
        for v in ("2.0", "3.0", "4.0")
        for text in (f"Licensed under CC {parts} {v}.", f"This work is licensed under the Creative Commons {parts} {v} International License.")
    ]


#: Titles, notices and first sentences by which files state common licences, with their SPDX names.
TEMPLATES = (
    *_gnu("GNU General Public License", "GPL", ["1", "2", "3"]),
    *_gnu("GNU Lesser General Public License", "LGPL", ["2", "2.1", "3"]),
    *_gnu("GNU Affero General Public License", "AGPL", ["3"]),
    *[(f"GFDL-{v}", f"GNU Free Documentation License Version {v}") for v in ("1.1", "1.2", "1.3")],
    *[template for parts in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for template in _creative_commons(parts)],
    ("Apache-1.1", "The Apache Software License, Version 1.1"),
    ("Apache-2.0", "Apache License Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
     "derived from this software without specific prior written permission."),
    ("Artistic-1.0", "The Artistic License"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
     "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
     "distribute, sublicense, and/or sell copies of the Software."),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (RESERVED, "All rights reserved."),
)
#: Words of which a passage must have one to be read as a licence notice.
NOTICE = r"(?i)licen[sc]e|copyright|is hereby granted|permission is hereby|redistribution and use|neither the name|creative commons|\bcc0\b|\bcc[ -]by\b|\b[al]?gpl|all\s+rights\s+reserved"
#: Short forms and spellings of the same, in the order in which they are replaced.
SPELLINGS = (
    (r"\b(a?l?gpl)[ -]?v?[.]?(?=[0-9])", "$1 "), (r"\blgpl\b", "gnu lesser general public license"), (r"\bagpl\b", "gnu affero general public license"),
    (r"\bgpl\b", "gnu general public license"), (r"\bcc(?=[ -]by)", "creative commons"), (r"\battribution\b", "by"), (r"non-?commercial", "nc"),
    (r"share-?alike", "sa"), (r"no-?deriv(ative)?s", "nd"), (r"licence", "license"), (r"gnu library", "gnu lesser"), (r"\bv[.]? ?(?=[0-9])", "version "),
    (r"\b([0-9])[.]0\b", "$1"), (r"\b([0-9])[.]([1-9])\b", "$1p$2"), (r"\bbsd[ -]([23])[ -]clause", "bsd $1 clause"),
)
#: Terms that make another licence of the same words.
VARIANTS = ("affero", "artistic", "documentation", "lesser", "nc", "nd", "sa")
#: Terms that name a family of licences or a version.
NAMES = "^(apache|bsd|cc0|commons|gnu|isc|mit|mozilla|[0-9](p[0-9])?)$"
#: Cosine from which a notice states the licence of a template.
SIMILAR = 0.5
#: Lines over which a notice may be wrapped, and words from which only the surroundings of its licence words count.
WRAPPED_LINES, LONG_PASSAGE = 5, 60
SENTENCE_END = r"(?<=[.!?;:])\s+(?=[\p{Lu}\"'(])"
#: File names that give the licence of their directory.
LICENCE_FILE = r"(?i)^(licen[sc]e|copying)([.].*)?$"


def _terms(text: Column) -> Column:
    text = F.lower(text)
    for pattern, plain in SPELLINGS:
        text = F.regexp_replace(text, pattern, plain)
    return F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda term: term != "")


def _named(terms: Column) -> Column:
    """The family and version that a text names."""
    return F.array_distinct(F.filter(terms, lambda term: term.rlike(NAMES)))


def _variants(terms: Column) -> Column:
    return F.array_sort(F.array_intersect(terms, F.array(*map(F.lit, VARIANTS))))


def notice_passages(files: DataFrame) -> DataFrame:
    """``path, notice, at``: every passage of the texts that speaks of licences, as terms, and the line where it first stands.

    A passage is a sentence, within a line or wrapped over several; comment
    signs at the start of lines do not count.  In a very long one, each
    licence word is taken with the words around it.
    """
    lines = F.transform(F.split("text", "\n"), lambda line: F.regexp_replace(line, r"^[\s#*/;!%-]+", ""))
    found = files.where(F.col("text").rlike(NOTICE)).select("path", lines.alias("lines"))
    starts = F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: F.get("lines", i - 1).rlike(NOTICE))
    found = found.select("path", "lines", F.explode(starts).alias("at"))
    # A blank line ends a notice.
    wrapped = F.split(F.array_join(F.slice("lines", F.col("at"), F.lit(WRAPPED_LINES)), "\n"), r"\n\s*\n")[0]
    texts = F.array_distinct(F.array(F.get("lines", F.col("at") - 1), F.regexp_replace(wrapped, r"\s+", " ")))
    sentences = found.select("path", "at", F.explode(texts).alias("text")).select("path", "at", F.explode(F.split("text", SENTENCE_END)).alias("text"))
    around = F.regexp_extract_all("text", F.lit(rf"(?:\S+\s+){{0,5}}\S*(?:{NOTICE})\S*(?:\s+\S+){{0,15}}"), F.lit(0))
    parts = F.when(F.size(F.split("text", r"\s+")) > LONG_PASSAGE, F.concat(F.array("text"), around)).otherwise(F.array("text"))
    passages = sentences.where(F.col("text").rlike(NOTICE)).select("path", "at", F.explode(parts).alias("text"))
    return passages.groupBy("path", F.array_join(_terms(F.col("text")), " ").alias("notice")).agg(F.min("at").alias("at"))


def stated_licences(files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, similar: float = SIMILAR) -> DataFrame:
    """Licence stated in the files themselves: ``path, licence, cosine``; files without one are left out.

    Notices and templates are compared by the cosine of their TF-IDF vectors,
    the weights coming from all notices of all files.  Equal notices are
    compared once.  A template only fits a notice that names its family and version
    and the same variant, such as Lesser or NonCommercial, so an unknown version
    gives no licence.  Of a notice's templates the one that names most of these
    counts, then the closest, ties by name.  A file has the licence of its first notice that states one; further
    on, only the third clause matters that tells two BSD licences apart.  Rights are reserved only in those words, and
    only where the file grants no licence: many licence texts start with them.
    """
    lines = store_for_reuse(notice_passages(files), "licence-notices")
    notices = lines.groupBy("notice").agg(F.count("*").alias("times"))
    spark = files.sparkSession
    terms = F.split("notice", " ")
    models = spark.createDataFrame([(i, *x) for i, x in enumerate(templates)], "model int, licence string, template string").withColumn("terms", _terms(F.col("template")))
    counts = notices.select("notice", "times", F.explode(terms).alias("term")).groupBy("notice", "times", "term").agg(F.count("*").alias("tf"))
    model = models.select("model", F.explode("terms").alias("term")).groupBy("model", "term").agg(F.count("*").alias("tf"))
    total = notices.agg(F.sum("times")).first()[0] or 0
    rarity = counts.groupBy("term").agg(F.sum("times").alias("df"))
    weight = F.log((F.lit(total) + 1) / (F.coalesce("df", F.lit(0)) + 1)) + 1
    weighed = store_for_reuse(counts.join(rarity, "term").select("notice", "term", (F.col("tf") * weight).alias("weight")), "notice-terms")
    model = model.join(rarity, "term", "left").select("model", "term", (F.col("tf") * weight).alias("model_weight"))
    norms = weighed.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    lengths = model.groupBy("model").agg(F.sqrt(F.sum(F.col("model_weight") ** 2)).alias("length"))
    known_model = models.select("model", "licence", _named(F.col("terms")).alias("named"), _variants(F.col("terms")).alias("variants"))
    reserved = F.col("licence") == RESERVED
    fits = (F.size(F.array_except("named", _named(terms))) == 0) & (F.col("variants") == _variants(terms)) & (F.col("cosine") >= similar)
    matched = (
        weighed.join(model, "term")
        .groupBy("notice", "model")
        .agg(F.sum(F.col("weight") * F.col("model_weight")).alias("product"))
        .join(norms, "notice")
        .join(lengths, "model")
        .join(known_model, "model")
        .withColumn("cosine", F.col("product") / F.col("norm") / F.col("length"))
        .where(F.when(reserved, F.col("notice").contains("all rights reserved")).otherwise(fits))
    )
    best = F.min(F.struct((-F.size("named")).alias("fewer"), (-F.col("cosine")).alias("far"), "licence"))
    known = matched.groupBy("notice").agg(best.alias("best"))
    place = F.struct((F.col("best.licence") == RESERVED).alias("reserved"), "at", "best")
    third_clause = F.bool_or(F.col("notice").contains("neither the name") & (F.col("best.licence") == "BSD-3-Clause"))
    found = lines.join(known, "notice").groupBy("path").agg(F.min(place).alias("first"), third_clause.alias("third_clause"))
    licence = F.when(F.col("third_clause") & (F.col("first.best.licence") == "BSD-2-Clause"), "BSD-3-Clause").otherwise(F.col("first.best.licence"))
    return found.select("path", licence.alias("licence"), (-F.col("first.best.far")).alias("cosine"))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def file_licences(files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, similar: float = SIMILAR) -> DataFrame:
    """Licence of every file of ``files`` (``path``, ``text``): ``path, licence, basis, cosine``.

    ``basis`` is ``file`` for a notice in the file itself, ``directory`` where
    the licence file of the nearest directory above applies, else null, as is the licence.  Paths use
    ``/``.  Of several licence files in one directory the best match counts, ties by name.
    """
    own = store_for_reuse(stated_licences(files, templates, similar), "stated-licences")
    name = F.substring_index("path", "/", -1)
    above = own.where(name.rlike(LICENCE_FILE)).groupBy(_directory(F.col("path")).alias("directory")).agg(
        F.min(F.struct((-F.col("cosine")).alias("far"), "licence")).alias("given")
    )
    open_files = files.select("path").distinct().join(own, "path", "left_anti")
    directories = open_files.select(_directory(F.col("path")).alias("own_directory")).distinct()
    parts = F.split("own_directory", "/")
    ancestors = directories.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(parts)))).withColumn(
        "directory", F.array_join(F.slice(parts, 1, F.col("depth")), "/")
    )
    nearest = ancestors.join(above, "directory").groupBy("own_directory").agg(F.max_by("given", "depth").alias("given"))
    inherited = open_files.withColumn("own_directory", _directory(F.col("path"))).join(nearest, "own_directory", "left")
    return own.select("path", "licence", F.lit("file").alias("basis"), "cosine").unionByName(
        inherited.select("path", "given.licence", F.when(F.col("given").isNotNull(), "directory").alias("basis"), (-F.col("given.far")).alias("cosine"))
    )

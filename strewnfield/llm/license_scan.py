"""Licence notices in text, by family.

A paragraph that speaks of licensing at all is classified by a sparse logistic
regression on its words, its word pairs and the licence names in it. "unknown" is a
class of its own, trained on other text and on notices with most words missing; a
family is only believed if its chance against that class is above what held-out
unknown paragraphs reach. A template must confirm it: the paragraph calls the
licence by name or SPDX identifier, or has most word pairs of one of its notices.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strewnfield.llm.samples import about
from strewnfield.session import require_checkpoint_dir

#: Characters up to which a line can be one of a wrapped paragraph.
_WIDEST = 120
#: Words without which a paragraph is no licence notice; any signs or line ends may part them.
CUE = (
    r"(?i)licen[cs]|copyright|permission|redistribut|public\W+domain|\bCC[ -]?(BY|0)\b|\bSPDX\b|\b[AL]?GPL|\b[EM]PL\W{0,3}(v|\d)"
    r"|\b0?BSD\b|\bApache\W{1,6}(v\W?|version\W+)?\d|\bunder\W+(the\W+)?(MIT|ISC)\b|\bSource\W+Code\W+Form\b|\bfree\W+and\W+unencumbered\b"
)
UNKNOWN = "unknown"
#: Family and text of public licence notices, in full or as they are usually referred to.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "under the BSD License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)
_V = r"[ ,-]{0,2}(?:v\.? ?|version )?"
_LICENSE = r"(?:(?: Software)? Licen[cs]e)?"


def _called(name: str) -> str:
    """A short name that is a licence only in an identifier or beside such words."""
    return rf"SPDX-License-Identifier:.*(?<![\w.-]){name}(?![\w.-])|\b{name}[ -]Licen[cs]|\bunder (?:the )?{name}(?=\W*$|[.,;:)]| (?:and|or|terms)\b)"


#: Family and pattern of the names and SPDX identifiers that can stand for a licence's text.
NAMES = (
    ("AGPL-3.0", rf"\b(?:AGPL|Affero General Public Licen[cs]e){_V}3(?!\d)"),
    ("Apache-2.0", rf"\bApache{_LICENSE}{_V}2(?:\.0)?(?![\d.]*\d)"),
    ("BSD", rf"\b0BSD\b|\bBSD[ -][1-4][ -]Clause|{_called('BSD')}"),
    *((f"CC-{kind}-4.0", rf"\bCC[ -]{kind}[ -]4\.0") for kind in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")),
    ("CC0-1.0", r"\bCC0\b"),
    ("EPL-2.0", rf"\b(?:EPL|Eclipse Public Licen[cs]e){_V}2(?!\d)"),
    *((f"GPL-{n}.0", rf"\b(?:GPL|(?<!Lesser )(?<!Library )(?<!Affero )General Public Licen[cs]e){_V}{n}(?!\d)") for n in (2, 3)),
    ("ISC", _called("ISC")),
    ("LGPL-2.1", rf"\b(?:LGPL|Lesser General Public Licen[cs]e){_V}2\.1"),
    ("LGPL-3.0", rf"\b(?:LGPL|Lesser General Public Licen[cs]e){_V}3(?!\d)"),
    ("MIT", _called("MIT")),
    ("MPL-2.0", rf"\b(?:MPL|Mozilla Public Licen[cs]e){_V}2(?!\d)"),
    ("Unlicense", r"\bUnlicense\b"),
)
#: Classes of the regression.
FAMILIES = (UNKNOWN, *sorted({family for family, _ in (*TEMPLATES, *NAMES)}))
#: How a licence is called in the training text, and names that tell none.
_CALLS = ("SPDX-License-Identifier: {}", "under the {} license", "Distributed under {}.")
_NO_NAMES = ("Proprietary", "same", "GPL", "Apache", "author's")
_VARIANTS, _HELD_OUT = 50, 10
_FEATURES = 1 << 13
#: A name's value as a feature, where a word has 1, so that the regression prefers it to the words around it.
_NAME_VALUE = 4.0


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text, each on one line, without the signs that begin comment lines.

    Blank lines end a paragraph. So does any other line end that wrapping doesn't
    explain: behind a line over ``_WIDEST`` characters or before one, behind a
    sentence if a capital follows, or where the next word had ample room.
    """

    def joined(lines: Column) -> Column:
        def led(line: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(lines, i - 1))
            room = F.length(before) + 1 + F.length(F.regexp_extract(line, r"[\p{L}\p{N}]\S*", 0))
            narrow = F.greatest(F.length(before), F.length(line)) <= _WIDEST
            sentence = before.rlike(r"\p{L}{2}[.!?][\"')]*\s*$") & line.rlike(r"^[^\p{L}\p{N}]*\p{Lu}")
            filled = before.rlike(r"[\p{L}\p{N}]") & line.rlike(r"[\p{L}\p{N}]")
            wrapped = filled & narrow & ~sentence & (room * 4 >= F.length(line) * 3)
            return F.when(wrapped, F.concat(F.lit(" "), F.regexp_replace(line, r"^[\s#*/;%>-]+", ""))).otherwise(F.concat(F.lit("\n"), line))

        return F.array_join(F.transform(lines, led), "")

    # Within the outer transform the lines are a value, not an expression to repeat for each line.
    whole = F.get(F.transform(F.array(F.split(text, r"\r?\n")), joined), F.lit(0))
    return F.filter(F.split(whole, "\n"), lambda paragraph: paragraph.rlike(r"\S"))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\d)"), lambda word: word != "")


def _pairs(words: Column) -> Column:
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    return F.array_distinct(F.filter(F.transform(F.arrays_zip(words.alias("a"), following.alias("b")), lambda p: F.concat(p["a"], F.lit(" "), p["b"])), lambda p: p.isNotNull()))


def _grams(text: Column) -> Column:
    return F.concat(_words(text), _pairs(_words(text)))


@dataclass(frozen=True)
class LicenseModel:
    regression: LogisticRegressionModel
    #: Chance below which a family is not believed.
    least: float


def _vectors(rows: DataFrame) -> DataFrame:
    """Add ``grams``, the families ``named`` in ``text`` and the regression's ``features``."""
    matches = [F.when(F.col("text").rlike(f"(?i){name}"), F.lit(family)) for family, name in NAMES]
    rows = rows.withColumn("grams", _grams(F.col("text"))).withColumn("named", F.array_compact(F.array(*matches)))
    rows = rows.withColumn("names", array_to_vector(F.array(*(F.when(F.array_contains("named", family), _NAME_VALUE).otherwise(0.0) for family, _ in NAMES))))
    rows = VectorSizeHint(inputCol="names", size=len(NAMES), handleInvalid="optimistic").transform(rows)
    hashed = HashingTF(inputCol="grams", outputCol="hashed", numFeatures=_FEATURES, binary=True).transform(rows)
    return VectorAssembler(inputCols=["hashed", "names"], outputCol="features").transform(hashed).drop("hashed", "names")


def _spellings(family: str) -> set[str]:
    """Ways to write a licence's identifier, such as GPL-3.0, GPL 3.0, GPLv3 and GPL version 3."""
    return {family, family.replace("-", " "), *(re.sub(r"-(\d)\.0$", rf"{sign}\1", family) for sign in ("v", " version "))}


def _odds(chances: Column) -> Column:
    """Chance of each class if only it and "unknown" were possible."""
    return F.transform(chances, lambda chance: chance / (chance + chances[0]))


def train_licenses(documents: DataFrame, sampled: int = 2_000) -> LicenseModel:
    """Train on notices and names with words left out, and on paragraphs of about ``sampled`` documents.

    Of each notice's variants, some lose a tenth of their words and keep their family, the
    others lose two thirds and become unknown unless a name is left. Some of the former
    stand in a paragraph of other text.
    """
    spark = documents.sparkSession
    require_checkpoint_dir(spark)
    called = [(family, call.format(name)) for family in FAMILIES[1:] for name in sorted(_spellings(family)) for call in _CALLS]
    unnamed = [(UNKNOWN, call.format(name)) for name in _NO_NAMES for call in _CALLS]
    notices = spark.createDataFrame([*((*row, False) for row in TEMPLATES), *((*row, True) for row in called + unnamed)], "family string, text string, short boolean")
    variants = notices.select("*", F.explode(F.sequence(F.lit(1), F.lit(_VARIANTS))).alias("variant"))
    cut = F.col("variant") % 2 == 0
    kept = F.filter(F.split("text", " "), lambda word, i: F.pmod(F.hash(word, i, "variant", "family"), F.lit(100)) >= F.when(cut, 66).otherwise(10))
    # The few words around a name are all needed.
    notice = F.when(F.col("short"), F.col("text")).otherwise(F.array_join(kept, " "))
    plain = about(documents.select("text"), sampled).select(F.explode(paragraphs(F.col("text"))).alias("text")).where(~F.col("text").rlike(CUE))
    others = plain.select(F.lit(UNKNOWN).alias("family"), "text", F.pmod(F.hash("text"), F.lit(_VARIANTS)).alias("variant")).checkpoint()
    around = others.groupBy((F.col("variant") + 1).alias("variant")).agg(F.min("text").alias("around"))
    placed = variants.select(F.when(cut & ~F.col("short"), UNKNOWN).otherwise(F.col("family")).alias("family"), notice.alias("text"), "variant", "short")
    placed = placed.join(F.broadcast(around), "variant", "left")  # at most one row per variant
    inside = F.when(F.col("variant") % 4 == 1, F.concat_ws(" ", "around", "text")).when(F.col("variant") % 4 == 2, F.concat_ws(" ", "text", "around")).otherwise(F.col("text"))
    rows = _vectors(placed.select("family", inside.alias("text"), "variant", "short").union(others.withColumn("short", F.lit(False))))
    # Not every spelling is a name, and a name may be left in a notice that lost most words.
    rows = rows.where(F.when(F.col("family") == UNKNOWN, F.size("named") == 0).otherwise(~F.col("short") | F.array_contains("named", F.col("family"))))
    label = (F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")) - 1).cast("double")
    rows = rows.select(label.alias("label"), "features", "variant").coalesce(4).checkpoint()
    fit = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=20, standardization=False)
    regression = fit.fit(rows.where(F.col("variant") <= _VARIANTS - _HELD_OUT))
    held_out = regression.transform(rows.where((F.col("variant") > _VARIANTS - _HELD_OUT) & (F.col("label") == 0)))
    best = F.array_max(F.slice(_odds(vector_to_array("probability")), 2, len(FAMILIES)))
    reached = held_out.agg(F.percentile(best, 0.99)).first()[0]
    return LicenseModel(regression, min(0.9, max(0.5, reached or 0.0)))


def find_licenses(documents: DataFrame, model: LicenseModel, template_share: float = 0.75) -> DataFrame:
    """One row per paragraph that speaks of licensing, its wrapped lines joined.

    A paragraph that names several licences has a row for each.

    ``doc_id, paragraph`` (from 0), ``text, family, chance, template_share``: family is
    "unknown" unless regression and template agree; chance is that of the family
    against "unknown", or of "unknown" itself. Null texts have no paragraphs; repeated rows give
    repeated results; further columns are left out; an empty table gives an empty result.
    """
    lines = documents.where(F.col("text").rlike(CUE)).select("doc_id", F.posexplode(paragraphs(F.col("text"))).alias("paragraph", "text"))
    scored = model.regression.transform(_vectors(lines.where(F.col("text").rlike(CUE)))).withColumn("chances", vector_to_array("probability"))
    scored = scored.withColumn("odds", _odds(F.col("chances")))
    classes = F.array(*map(F.lit, FAMILIES))
    best = F.array_position("odds", F.array_max(F.slice("odds", 2, len(FAMILIES)))).cast("int")
    scored = scored.withColumn("predicted", F.element_at(classes, best))
    texts = F.array(*(F.struct(F.lit(family).alias("family"), _pairs(_words(F.lit(text))).alias("pairs")) for family, text in TEMPLATES))
    own = F.filter(texts, lambda template: template["family"] == F.col("predicted"))
    shares = F.transform(own, lambda template: F.size(F.array_intersect(template["pairs"], F.col("grams"))) / F.size(template["pairs"]))
    scored = scored.withColumn("template_share", F.coalesce(F.array_max(shares), F.lit(0.0)))
    noticed = F.when(F.col("template_share") >= template_share, F.array("predicted")).otherwise(F.array().cast("array<string>"))
    confirmed = F.when(F.size("named") > 0, F.col("named")).otherwise(noticed)
    entries = F.transform(confirmed, lambda family: F.struct(family.alias("family"), F.get("odds", (F.array_position(classes, family) - 1).cast("int")).alias("chance")))
    believed = F.filter(entries, lambda entry: entry["chance"] >= model.least)
    unknown = F.array(F.struct(F.lit(UNKNOWN).alias("family"), F.col("chances")[0].alias("chance")))
    found = F.when(F.size(believed) > 0, believed).otherwise(unknown)
    return scored.select("doc_id", "paragraph", "text", F.inline(found), "template_share")

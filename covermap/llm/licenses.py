"""Licence of every file of a source tree: from its own text, else from the nearest directory
above it that holds a licence file. DataFrame functions only.

Each line of a text is compared with the statements of known licences by the cosine of their
TF-IDF vectors. Inverse frequencies are over the statements: a term that few licences use says
most, and a term that none uses counts as the rarest.

The whole text is searched for licence texts, file headers, SPDX lines and notices as well. Only
its letters and digits count there, so they are found across line ends, behind comment marks and
inside longer lines.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermap.llm.shared import stored

# Notices by which projects state their licence, by SPDX identifier.
STATEMENTS = {
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "ISC": ["Released under the ISC License."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": ["Released under the MIT License."],
    "MPL-2.0": ["This work is subject to the terms of the Mozilla Public License, version 2.0."],
}

# Wordings that state a licence anywhere in a text: patterns over its words in lower case, with
# one space between them and "license" spelt with an s.
_UNDER = "under (the )?(terms (and conditions )?of )?(the )?"
_BSD = ("redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met ")
_BSD_ENDORSEMENT = "(neither the names? |names? of .* may not be used to endorse )"


def _gnu(kind: str, version: int, title: str) -> list[str]:
    name = f"gnu {kind}general public license"
    return [f"{_UNDER}{name} (v|version |v )?{version} ", f"{_UNDER}version {version} of the {name} as published ",
            f"{name} as published by the free software foundation (either )?version {version} ",
            f"{name} version {version} {title} copyright "]


def _creative_commons(short: str, long: str) -> list[str]:
    return [f"{_UNDER}(a )?(creative commons )?cc {short} 4 0 ", f"creative commons {long} 4 0 international ",
            f"creativecommons org licenses {short} 4 0 "]


WORDINGS = {
    "AGPL-3.0": [*_gnu("affero ", 3, "19 november 2007"), f"{_UNDER}gnu affero public license version 3 "],
    "Apache-2.0": [f"{_UNDER}apache license (v|version |v )?2 ", "apache license version 2 0 january 2004 "],
    "BSD-2-Clause": [f"{_UNDER}(simplified bsd|bsd 2 clause|2 clause bsd) license ",
                     f"{_BSD}(?!.*({_BSD_ENDORSEMENT}|all advertising materials ))"],
    "BSD-3-Clause": [f"{_UNDER}(new bsd|modified bsd|bsd 3 clause|3 clause bsd) license ",
                     f"{_BSD}(?!.*all advertising materials ).*{_BSD_ENDORSEMENT}"],
    "CC-BY-4.0": _creative_commons("by", "attribution"),
    "CC-BY-NC-4.0": _creative_commons("by nc", "attribution noncommercial"),
    "CC-BY-SA-4.0": _creative_commons("by sa", "attribution sharealike"),
    "CC0-1.0": [f"{_UNDER}(creative commons )?cc0 1 0 ", "cc0 1 0 universal ", "creativecommons org publicdomain zero 1 0 "],
    "GPL-2.0": _gnu("", 2, "june 1991"),
    "GPL-3.0": _gnu("", 3, "29 june 2007"),
    "ISC": [f"{_UNDER}isc license ", "permission to use copy modify (and |or )+distribute this software for any purpose with or "
            "without fee is hereby granted provided that the above copyright notice and this permission notice appear "],
    "LGPL-3.0": _gnu("lesser ", 3, "29 june 2007"),
    "MIT": [f"{_UNDER}mit license ", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            ".* the above copyright notice and this permission notice "],
    "MPL-2.0": ["terms of the mozilla public license (v|version |v )?2 ", f"{_UNDER}mozilla public license (v|version |v )?2 ",
                "^ mozilla public license version 2 0 "],
}
# Some text of each wording, quick to look for.
_WORDED = r"(?i)licen[cs]|permission|redistribution|cc0|creativecommons"
COMMON_WORDS = {"by", "general", "is", "of", "public", "subject", "terms", "the", "this", "to", "under", "work"}
UNKNOWN = "unknown"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
TERM = r"[a-z]+|[0-9]+"


def statement_terms(statements: dict[str, list[str]]) -> tuple[list[tuple[str, int, str, float]], float]:
    """Rows (licence, statement, term, weight) of unit vectors, and the weight of a foreign term."""
    counted = [(name, Counter(re.findall(TERM, text.lower()))) for name, texts in statements.items() for text in texts]
    frequency = Counter(term for _, terms in counted for term in terms)
    weigh = lambda term: math.log((1 + len(counted)) / (1 + frequency[term])) + 1
    rows = []
    for i, (name, terms) in enumerate(counted):
        length = math.sqrt(sum((n * weigh(t)) ** 2 for t, n in terms.items()))
        rows += [(name, i, t, n * weigh(t) / length) for t, n in sorted(terms.items())]
    return rows, weigh("")


def telling_terms(rows: list[tuple[str, int, str, float]], least: float) -> list[str]:
    """Terms of which a line must hold one to come within ``least`` of any statement: without
    them, the terms left over in each statement weigh too little. Terms that running text
    seldom has come first."""
    found = set()
    for i in {r[1] for r in rows}:
        left = 1.0
        for _, _, term, weight in sorted((r for r in rows if r[1] == i), key=lambda r: (r[2] in COMMON_WORDS, -len(r[2]), r[2])):
            if left < least**2 - 1e-9:
                break
            found.add(term)
            left -= weight**2
    return sorted(found)


def _possible(line: Column, rows: list[tuple[str, int, str, float]], least: float) -> Column:
    """Whether a line holds enough of some statement to come within ``least`` of it: the terms
    that both have must make up that share of the statement's vector."""
    def most(terms: Column) -> Column:
        shared = [reduce(Column.__add__, [F.when(F.array_contains(terms, t), w**2).otherwise(0.0) for _, k, t, w in rows if k == i])
                  for i in sorted({r[1] for r in rows})]
        return F.greatest(*shared)

    terms = F.array_distinct(F.regexp_extract_all(F.lower(line), F.lit(f"({TERM})"), F.lit(1)))
    return F.get(F.transform(F.array(terms), most), 0) >= least**2 - 1e-9


def worded_licences(files: DataFrame, names: list[str]) -> DataFrame:
    """``path`` and ``licence`` of those of the licences ``names`` that a text states in one of
    their wordings, under their names as a title, or in an SPDX line."""
    words = lambda name: " ".join(re.findall("[a-z0-9]+", name.lower()))
    spdx = "(" + "|".join(map(words, sorted(WORDINGS))) + ")( only| or later)?"
    text = F.regexp_replace(F.regexp_replace(F.lower("text"), "[^a-z0-9]+", " "), "licenc", "licens")
    known = [n for n in names if n in WORDINGS]
    found = [F.when(F.col("said").rlike("|".join([
        *(f" {w}" if w[0] != "^" else w for w in WORDINGS[n]), f"^ (the )?{words(n)} license ",
        f" spdx license identifier ({spdx} (or|and) )*{words(n)} (?!0 )"])), n) for n in known]
    # Each text that starts like a BSD licence is read by itself, so that its clauses are its own.
    parts = F.split(F.trim(text), f"(?={_BSD})")
    return (files.filter(F.col("text").rlike(_WORDED)).select("path", F.explode(parts).alias("said"))
            .withColumn("said", F.concat(F.lit(" "), F.trim("said"), F.lit(" ")))
            .select("path", F.explode(F.array_compact(F.array(*found, F.lit(None).cast("string")))).alias("licence")))


def stated_licences(files: DataFrame, statements: dict[str, list[str]] = STATEMENTS, least: float = 0.8) -> DataFrame:
    """``path``, ``licence`` and ``similarity`` of each licence that a file's text states.

    A line states the licence of its most similar statement, if their cosine is ``least`` or
    more; of equally similar ones, the first by name. Licences that the text states in one of
    their known wordings have a similarity of 1.
    """
    spark = files.sparkSession
    rows, foreign = statement_terms(statements)
    weights = {t: w for _, _, t, w in rows}
    frequency = Counter(t for _, _, t, _ in rows)
    telling = r"(?i)(?<![a-z0-9])(" + "|".join(telling_terms(rows, least)) + r")(?![a-z0-9])"
    lines = stored(files.filter(F.col("text").rlike(telling)).select("path", F.posexplode(F.split("text", r"[\r\n]+")).alias("line", "said"))
             .filter(F.col("said").rlike(telling)).filter(_possible(F.col("said"), rows, least)))
    terms = (lines.select("path", "line", F.explode(F.regexp_extract_all(F.lower("said"), F.lit(f"({TERM})"), F.lit(1))).alias("term"))
             .groupBy("path", "line", "term").count())
    n = len({r[1] for r in rows})
    inverse = spark.createDataFrame([(t, math.log((1 + n) / (1 + frequency[t])) + 1) for t in sorted(weights)],
                                    "term string, inverse double")
    weighed = stored(terms).join(inverse, "term", "left").select(
        "path", "line", "term", (F.col("count") * F.coalesce("inverse", F.lit(foreign))).alias("of_line"))
    known = spark.createDataFrame(rows, "licence string, statement int, term string, weight double")
    lengths = weighed.groupBy("path", "line").agg(F.sqrt(F.sum(F.col("of_line") ** 2)).alias("length"))
    similar = (weighed.join(known, "term").groupBy("path", "line", "licence", "statement")
               .agg(F.sum(F.col("of_line") * F.col("weight")).alias("product"))
               .join(lengths, ["path", "line"])
               .withColumn("similarity", F.round(F.col("product") / F.col("length"), 9)).filter(F.col("similarity") >= least))
    best = similar.groupBy("path", "line").agg(F.min_by(F.struct("licence", "similarity"), F.struct(-F.col("similarity"), "licence")).alias("best"))
    worded = worded_licences(files, list(statements)).withColumn("similarity", F.lit(1.0))
    return (best.select("path", "best.licence", "best.similarity").union(worded)
            .groupBy("path", "licence").agg(F.max("similarity").alias("similarity")))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def licence_of_files(files: DataFrame, statements: dict[str, list[str]] = STATEMENTS, least: float = 0.8) -> DataFrame:
    """Each file's licences and where they come from.

    Needs ``path`` (parts joined by ``/``) and ``text``. Returns, for each distinct path,
    ``path``, ``licences`` (sorted), ``stated_by`` (the file itself, or the directory whose
    licence files it falls under) and ``similarity`` of the closest statement. A file that
    states no licence takes those of the nearest directory above it with a licence file; where
    there is none, the three columns are null. A licence file that states none of the known
    licences has the licence ``unknown``, which the files below it inherit like any other; one
    without a letter is passed over. Rows with a null path are left out, a null text states
    nothing, and rows that repeat a path count as one file.
    """
    files = files.select("path", "text").filter("path is not null")
    stated = stored(stated_licences(files, statements, least).groupBy("path").agg(
        F.sort_array(F.collect_set("licence")).alias("licences"), F.max("similarity").alias("similarity")))
    licence_file = F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)
    unknown = (files.filter(licence_file & F.col("text").rlike(r"\p{L}")).select("path").distinct().join(stated, "path", "left_anti")
               .select("path", F.array(F.lit(UNKNOWN)).alias("licences"), F.lit(None).cast("double").alias("similarity")))
    stated = stored(stated.union(unknown))
    above = (stated.filter(licence_file)
             .groupBy(_directory(F.col("path")).alias("directory"))
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("licences")))).alias("licences"),
                  F.max("similarity").alias("similarity")))
    paths = files.select("path").distinct()
    parts = F.split(_directory(F.col("path")), "/")
    ancestors = F.array_distinct(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))))
    inherited = (paths.select("path", F.explode(ancestors).alias("directory")).join(above, "directory")
                 .groupBy("path").agg(F.max_by(F.struct("licences", "directory", "similarity"), F.length("directory")).alias("from_above")))
    both = paths.join(stated, "path", "left").join(inherited, "path", "left")
    own = F.col("licences").isNotNull()
    return both.select(
        "path", F.coalesce("licences", "from_above.licences").alias("licences"),
        F.when(own, F.col("path")).otherwise(F.col("from_above.directory")).alias("stated_by"),
        F.when(own, F.col("similarity")).otherwise(F.col("from_above.similarity")).alias("similarity"))

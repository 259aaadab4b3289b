"""Licences of source files: from their own notices, else from the nearest licence file above them.

Every line of a text is compared with short licence notices by the cosine of
their TF-IDF vectors.  Document frequencies of the notices' words are counted
over all texts.  A line can only match if it holds one of a notice's heaviest
words, so other lines get no vector.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# the notice that each licence asks to be put into files, by SPDX identifier
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)(\.\w+)?$"
_TERM = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")


def _terms(line: str) -> Counter:
    return Counter(_TERM.findall(line.lower()))


def _frequencies(files: DataFrame, known: set[str]) -> tuple[dict[str, int], int]:
    """In how many texts each known word stands, and the number of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(known.intersection(_TERM.findall((text.as_py() or "").lower())))
            seen[""] += batch.num_rows
        yield pa.record_batch([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["term", "n"])

    sums = files.select("text").mapInArrow(run, "term string, n bigint").groupBy("term").agg(F.sum("n"))
    held = dict(map(tuple, sums.collect()))  # one row per word of the notices
    return held, held.pop("", 0)


def _needed_terms(notice: Counter, idf: dict[str, float], least: float) -> set[str]:
    """The heaviest words of a notice: a line without any of them stays below ``least``."""
    weights = {t: (n * idf[t]) ** 2 for t, n in notice.items()}
    needed, rest = set(), sum(weights.values())
    most = rest * least**2
    for term in sorted(weights, key=lambda t: (-weights[t], t)):
        if rest < most:
            break
        needed.add(term)
        rest -= weights[term]
    return needed


def find_notices(files: DataFrame, least: float = 0.8, notices: dict[str, str] = NOTICES) -> DataFrame:
    """``files`` without its text, with the licence of its best matching line and the cosine, or nulls below ``least``."""
    vectors = {name: _terms(text) for name, text in notices.items()}
    known = set().union(*vectors.values())
    frequency, texts = _frequencies(files, known)
    rare = float(np.log(1 + texts))
    idf = {t: float(np.log((1 + texts) / (1 + frequency.get(t, 0)))) + 0.01 for t in known}

    def length(terms: Counter) -> float:
        return sum((n * idf.get(t, rare)) ** 2 for t, n in terms.items()) ** 0.5

    norms = {name: length(v) for name, v in vectors.items()}

    def match(line: str) -> tuple[float, str]:
        terms = _terms(line)
        size = length(terms) or 1.0
        dots = ((sum(n * terms[t] * idf[t] ** 2 for t, n in v.items()) / (size * norms[name]), name) for name, v in vectors.items())
        return min(dots, key=lambda d: (-d[0], d[1]))

    needed = set().union(*(_needed_terms(v, idf, least) for v in vectors.values()))
    some = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(needed)))})\b")
    rest = [c for c in files.columns if c not in ("text", "licence", "similarity")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[int, tuple[float, str]] = {}
            for row, text in enumerate(batch["text"]):
                text = (text.as_py() or "").lower()
                for line in text.split("\n") if some.search(text) else ():
                    if some.search(line) and (found := match(line))[0] >= least and found[0] > best.get(row, (0.0, ""))[0]:
                        best[row] = found
            held = [best.get(i, (None, None)) for i in range(batch.num_rows)]
            columns = [pa.array([h[i] for h in held], t) for i, t in ((1, pa.string()), (0, pa.float64()))]
            yield pa.record_batch([batch["rest"], *columns], ["rest", "licence", "similarity"])

    packed = files.select(F.struct(*rest).alias("rest"), "text")
    shape = f"rest {packed.schema['rest'].dataType.simpleString()}, licence string, similarity double"
    return packed.mapInArrow(run, shape).select("rest.*", "licence", "similarity")


def scan_licences(files: DataFrame, least: float = 0.8) -> DataFrame:
    """The licence of every file of ``files`` (path, text, ...): all columns but text, then licence, similarity, inherited_from.

    A file without a notice of its own takes the licence of the nearest
    directory above it, its own included, that holds a licence file with a
    notice; inherited_from names that directory ('' is the root).  Of several
    such files in a directory the best match counts, then the first name.
    Null paths and texts inherit and match nothing.
    """
    own = find_notices(files, least).checkpoint()
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    name = F.regexp_extract("path", r"[^/]*$", 0)
    best = F.min(F.struct((-F.col("similarity")).alias("s"), name.alias("file"), "licence"))
    licensed = own.where(name.rlike(LICENCE_FILE) & F.col("licence").isNotNull())
    licensed = licensed.groupBy(folder.alias("above")).agg(best.alias("best")).select("above", F.col("best.licence").alias("given"))
    folders = own.where("licence is null and path is not null").select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    chain = folders.select("folder", F.explode(F.array_union(F.array(F.lit("")), above)).alias("above"))
    nearest = chain.join(licensed, "above").groupBy("folder").agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("from"))
    found = own.withColumn("_folder", F.when(F.col("licence").isNull(), folder)).join(nearest.withColumnRenamed("folder", "_folder"), "_folder", "left")
    return found.select(
        *[c for c in own.columns if c not in ("licence", "similarity")],
        F.coalesce("licence", "from.given").alias("licence"),
        "similarity",
        F.col("from.above").alias("inherited_from"),
    )

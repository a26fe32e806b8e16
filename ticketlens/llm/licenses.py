"""Finding the licence of each file of a source tree.

Licence files and the comments at the head of other files are compared with
licence texts and headers, and every line with one-line declarations, by the
cosine of their TF-IDF vectors. A file without a licence of its own takes over
that of the licence file in the nearest directory above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.sources.sinks import stored

#: Statements by which files declare a licence, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT license", "SPDX-License-Identifier: MIT"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, version 3",
    ],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, version 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "proprietary": ["All rights reserved"],
}
#: Stands in many licences too, so it counts only in files without another match.
RESERVED = "proprietary"

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should
have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""
_GPL, _LGPL, _AGPL = (f"GNU {kind}General Public License" for kind in ("", "Lesser ", "Affero "))
#: Notices at the head of source files, by SPDX identifier.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": _GNU_HEADER.format(name=_GPL, version="2"),
    "GPL-3.0": _GNU_HEADER.format(name=_GPL, version="3"),
    "LGPL-2.1": _GNU_HEADER.format(name=_LGPL, version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(name=_LGPL, version="3"),
    "AGPL-3.0": _GNU_HEADER.format(name=_AGPL, version="3"),
    "EPL-2.0": """This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/""",
}
# What the Affero licence adds to the text of the GPL.
_NETWORK_CLAUSE = """Remote Network Interaction. If you modify the Program, your modified version must prominently offer
all users interacting with it remotely through a computer network an opportunity to receive the Corresponding Source of
your version by providing access to the Corresponding Source from a network server at no charge."""
# Names and years differ from file to file.
_COPYRIGHT = r"(?im)^[^a-z\n]*copyright\s+(?:\(c\)|©|[0-9]{4})[^\n]*$"
# The first line that is neither blank nor a comment.
_CODE_LINE = r"(?m)^(?![ \t]*(?:#|//|--|;|%|/\*|\*|\r?$))."
MIN_COSINE = 0.8
#: Names of licence files, such as LICENSE-MIT, COPYING.LESSER or license.txt, in lower case.
LICENSE_FILE = r"^(un)?(licen[cs]es?|copying)([-_][a-z0-9+_-]+(\.[0-9]+)*|\.lesser)?(\.(txt|md|rst))?$"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9.-]+|\.(?![0-9])"), lambda t: t != "")


def _template_terms(text: str) -> list[str]:
    return [t for t in re.split(r"[^a-z0-9.-]+|\.(?![0-9])", text.lower()) if t]


def _long_templates() -> list[tuple[str, str]]:
    folder = package_files(__package__) / "license_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    texts["AGPL-3.0"] = " ".join(texts["GPL-3.0"].split()).replace(_GPL, _AGPL) + _NETWORK_CLAUSE
    return sorted([*texts.items(), *HEADERS.items()])


def _weights(spark: SparkSession) -> tuple[DataFrame, float]:
    """Per term of the long templates its weight and its share in each of
    them, and the weight of any other term."""
    templates = [(name, Counter(_template_terms(re.sub(_COPYRIGHT, "", text)))) for name, text in _long_templates()]
    seen = Counter(t for _, terms in templates for t in terms)
    rare = math.log(1 + len(templates))
    idf = {t: rare - math.log(n) for t, n in seen.items()}
    norms = [math.sqrt(sum((n * idf[t]) ** 2 for t, n in terms.items())) for _, terms in templates]
    rows = [
        {
            "known": t,
            "idf": idf[t],
            "uses": [
                {"template": i, "license": name, "weight": terms[t] * idf[t] ** 2 / norms[i]}
                for i, (name, terms) in enumerate(templates)
                if t in terms
            ],
        }
        for t in seen
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)), rare


def _is_license_file(path: Column) -> Column:
    return F.lower(F.substring_index(path, "/", -1)).rlike(LICENSE_FILE)


def _opening_comment(text: Column) -> Column:
    """The comment at the head of a text, empty if there is none."""
    code = F.regexp_instr(text, F.lit(_CODE_LINE))
    lines = F.when(code > 0, F.substr(text, F.lit(1), code - 1)).otherwise(text)
    start = F.ltrim(text)
    return (
        F.when(start.startswith("/*"), F.substring_index(text, "*/", 1))
        .when(start.startswith("<!--"), F.substring_index(text, "-->", 1))
        .otherwise(lines)
    )


def license_texts(files: DataFrame, path: str = "path") -> DataFrame:
    """The licence text or header that each licence file, as a whole, or the
    opening comment of another file matches best: ``path``, ``license`` and
    ``score``. Terms weigh by their rarity among the templates."""
    weights, rare = _weights(files.sparkSession)
    text = F.col("text").cast("string")
    part = F.when(_is_license_file(F.col(path)), text).otherwise(_opening_comment(text))
    parts = files.select(F.col(path).alias("path"), F.regexp_replace(part, _COPYRIGHT, "").alias("part")).where("part != ''")
    terms = parts.select("path", F.xxhash64("part").alias("part"), F.explode(_terms(F.col("part"))).alias("term"))
    # Marks of comments are no terms.
    counts = terms.where(F.col("term").rlike("[a-z0-9]")).groupBy("path", "part", "term").agg(F.count(F.lit(1)).alias("n"))
    idf = F.coalesce("idf", F.lit(rare))
    # Template -1 sums up the squares of the part's own weights.
    own = F.struct(F.lit("").alias("license"), F.lit(-1).cast("long").alias("template"), (F.col("n") * idf * idf).alias("weight"))
    products = counts.join(F.broadcast(weights), F.col("term") == F.col("known"), "left").select(
        "path", "part", "n", F.inline(F.concat(F.array(own), F.coalesce("uses", F.array().cast(weights.schema["uses"].dataType))))
    )
    sums = products.groupBy("path", "part", "template", "license").agg(F.sum(F.col("n") * F.col("weight")).alias("total"))
    best = sums.groupBy("path", "part").agg(
        F.max(F.when(F.col("template") < 0, F.sqrt("total"))).alias("norm"),
        F.max(F.when(F.col("template") >= 0, F.struct("total", "license"))).alias("best"),
    )
    scored = best.select("path", "best.license", (F.col("best.total") / F.col("norm")).alias("score"))
    return scored.where(F.col("score") >= MIN_COSINE)


def license_lines(files: DataFrame, path: str = "path") -> DataFrame:
    """The declaration that a line of each file matches best: ``path``,
    ``license`` and ``score``.

    A term of a line weighs its count times the logarithm of the share of
    lines that have it, over the lines of all files. Only the templates' own
    terms are counted, a table of fixed size; any other term weighs as one
    seen nowhere else, so lines that say more than a template score lower. A
    NULL text has no lines; ties go to the later identifier, and a reservation
    of rights gives way to any other match."""
    known = sorted({t for texts in TEMPLATES.values() for text in texts for t in _template_terms(text)})
    listed = F.array(*map(F.lit, known))
    lines = files.select(F.col(path).alias("path"), F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("path", _terms(F.col("line")).alias("terms"))
    # The empty term stands for the line itself.
    found = lines.select(F.explode(F.array_union(F.array(F.lit("")), F.array_intersect("terms", listed))).alias("term"))
    seen = {r["term"]: r["n"] for r in found.groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    rare = math.log(1 + seen.get("", 0)) + 1
    idf = {t: rare - math.log(1 + seen.get(t, 0)) for t in known}

    # A line needs this share of known terms to reach the least score, as
    # other terms weigh at least as much.
    share = MIN_COSINE**2
    enough = F.size(F.filter("terms", lambda t: t.isin(known))) >= share * F.size("terms")
    likely = stored(lines.where((F.size("terms") > 0) & enough), "likely-license-lines")
    weight_of = F.create_map(*(F.lit(x) for t in known for x in (t, idf[t])))
    squares = F.aggregate(
        F.array_distinct("terms"),
        F.lit(0.0),
        lambda total, t: total
        + F.pow((F.size("terms") - F.size(F.array_remove("terms", t))) * F.coalesce(F.try_element_at(weight_of, t), F.lit(rare)), 2),
    )
    scores = []
    for name, texts in TEMPLATES.items():
        for text in texts:
            weights = {t: n * idf[t] for t, n in Counter(_template_terms(text)).items()}
            norm = math.sqrt(sum(x * x for x in weights.values()))
            per_term = F.create_map(*(F.lit(x) for t, x in weights.items() for x in (t, x * idf[t] / norm)))
            scores.append(F.struct((_sum_over(per_term) / F.sqrt("squares")).alias("score"), F.lit(name).alias("license")))
    best = likely.withColumn("squares", squares).select("path", F.greatest(*scores).alias("best"))
    best = best.where(F.col("best.score") >= MIN_COSINE)
    best = best.groupBy("path").agg(F.max(F.struct(F.col("best.license") != RESERVED, "best")).alias("found"))
    return best.select("path", "found.best.license", "found.best.score")


def _sum_over(weights: Column) -> Column:
    """Sum of the weights of a line's terms; each occurrence counts."""
    return F.aggregate("terms", F.lit(0.0), lambda total, t: total + F.coalesce(F.try_element_at(weights, t), F.lit(0.0)))


def file_licenses(files: DataFrame, path: str = "path") -> DataFrame:
    """One row ``(path, license, declared_in, score)`` per file.

    ``declared_in`` is the file itself, or else the licence file in the
    nearest directory above it that declares one; all three are NULL if
    there is none. Paths are separated by slashes; a NULL path has no
    licence, and rows that repeat a path are one file."""
    # A whole text says more than a line.
    rank = F.when(F.col("license") == RESERVED, 0).otherwise(1)
    matches = license_lines(files, path).withColumn("rank", rank).union(license_texts(files, path).withColumn("rank", F.lit(2)))
    found = matches.groupBy("path").agg(F.max(F.struct("rank", "score", "license")).alias("best"))
    found = stored(found.select("path", "best.license", "best.score", "best.rank"), "declared-licenses")
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    above = found.where(_is_license_file(F.col("path"))).select(
        directory.alias("directory"), F.struct("rank", "license", F.col("path").alias("declared_in"), "score").alias("given")
    )
    above = stored(above.groupBy("directory").agg(F.max("given").alias("given")), "license-directories")
    paths = stored(files.select(F.col(path).alias("path")).distinct(), "license-paths")
    rest = paths.join(found.select("path"), "path", "left_anti")
    steps = F.split("path", "/")
    ancestors = rest.select(
        "path", F.posexplode(F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))).alias("depth", "directory")
    )
    nearest = ancestors.join(above, "directory").groupBy("path").agg(F.max(F.struct("depth", "given")).alias("nearest"))
    own = found.select("path", "license", F.col("path").alias("declared_in"), "score")
    every = own.union(nearest.select("path", "nearest.given.license", "nearest.given.declared_in", "nearest.given.score"))
    return paths.join(every, "path", "left")

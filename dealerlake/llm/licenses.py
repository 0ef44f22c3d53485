"""Licence texts and notices in documents, found by the digest of their canonical form."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.license_digests import DIGESTS

# Spellings that count as the same word.
EQUIVALENT = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "cancelled": "canceled",
    "centre": "center", "favour": "favor", "fulfil": "fulfill", "initialise": "initialize",
    "judgement": "judgment", "labelling": "labeling", "licence": "license",
    "licenced": "licensed", "licences": "licenses",
    "noncommercial": "non commercial", "organisation": "organization", "programme": "program",
    "recognise": "recognize", "sublicence": "sublicense", "utilisation": "utilization",
    "whilst": "while", "wilful": "willful",
}

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_2 = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# The third condition, before the disclaimer.
BSD_3 = BSD_2.replace("\nTHIS SOFTWARE", """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.

THIS SOFTWARE""")

NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]
SHORT = [
    ("MIT", MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    ("ISC", ISC, ["ISC License", "The ISC License"]),
    ("BSD-2-Clause", BSD_2, ["BSD 2-Clause License", "The BSD 2-Clause License",
                             'BSD 2-Clause "Simplified" License']),
    ("BSD-3-Clause", BSD_3, ["BSD 3-Clause License", "The BSD 3-Clause License",
                             'BSD 3-Clause "New" or "Revised" License']),
]


def usual_forms(text: str, titles: list[str]) -> list[str]:
    """A short licence with and without a title, reserved rights and numbered conditions."""
    texts = {text, text.replace("HOLDER OR\nCONTRIBUTORS", "OWNER OR\nCONTRIBUTORS")}
    texts |= {re.sub(r"(?m)^\d\. ", "", t) for t in texts}
    return [f"{title}\n{rights}\n{t}" for title in ["", *titles]
            for rights in ("", "All rights reserved.") for t in sorted(texts)]


KNOWN = [*((name, form) for name, text, titles in SHORT for form in usual_forms(text, titles)),
         *NOTICES]

# A line that only names who holds the copyright, and since when.
COPYRIGHT_LINE = (r"(?im)^[^\p{L}\p{N}\n]*(?:copyright\s*(?:\(c\)|©|[<\[{]?(?:\d{4}|year|yyyy)\b)"
                  r"|©|\(c\)\s*[<\[{]?(?:\d{4}|year|yyyy|copyright)\b).*$")


def canonical(text: Column) -> Column:
    """A text reduced to what tells licences apart; its line breaks stay.

    Case, punctuation and white space don't matter, equivalent spellings become one. Spellings are
    only replaced in texts that have any.
    """
    plain = F.lower(F.coalesce(text, F.lit("")))
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    other = {a: b for a, b in EQUIVALENT.items() if a != b}

    def respell(line: Column) -> Column:
        for word, usual in other.items():
            line = F.regexp_replace(line, rf"\b{word}\b", usual)
        return line

    return F.when(plain.rlike(rf"\b(?:{'|'.join(other)})\b"), respell(plain)).otherwise(plain)


def without_copyright(text: Column) -> Column:
    """The text without the lines that say who holds the copyright."""
    return F.regexp_replace(text, COPYRIGHT_LINE, "")


def digest(text: Column) -> Column:
    """SHA-256 of a canonical text, whatever its lines; null without letters and digits."""
    joined = F.trim(F.regexp_replace(text, r"[ \n]+", " "))
    return F.when(joined != "", F.sha2(joined, 256))


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``license`` and ``digest`` of known texts.

    By default these are the common licences in full, in their usual forms, and notices. A text
    with names of its own, such as a company's in the third condition of BSD-3-Clause, is another
    text: give it in ``texts``.
    """
    known = (spark.createDataFrame(texts or KNOWN, "license string, text string")
             .select("license", digest(canonical(without_copyright(F.col("text")))).alias("digest")))
    if not texts:
        full = [(name, value) for name, values in DIGESTS.items() for value in values]
        known = known.union(spark.createDataFrame(full, "license string, digest string"))
    return known.groupBy("digest").agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id_col``, ``digest``, ``license``, ``notices`` for each row.

    ``license`` is the known licence that the entire text is, else null. Where a copyright line ends
    depends on the line breaks, so a text is looked up without these lines and as it stands: long
    licences, which have a fixed one, are found in any layout. ``notices`` lists in order the known
    ones that a line of the text is. Null and blank texts have a null digest and no licence. Rows
    are judged one by one, also those without an id or with the same one. Other columns are not
    read. ``known`` must fit in memory; ``known_licenses`` has a few hundred rows.
    """
    text = F.col("text")
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id", canonical(without_copyright(text)).alias("text"),
        F.when(text.rlike(COPYRIGHT_LINE), digest(canonical(text))).alias("as_it_stands"))
    parts = plain.select("id", digest(text).alias("digest"), "as_it_stands",
                         F.transform(F.split("text", "\n"), digest).alias("lines"))
    known = F.broadcast(known)
    found = (parts.join(known.select("digest", F.col("license").alias("_stripped")), "digest", "left")
             .join(known.select(F.col("digest").alias("as_it_stands"), F.col("license").alias("_whole")),
                   "as_it_stands", "left")
             .withColumn("license", F.coalesce("_stripped", "_whole"))
             .withColumn("_names", known.agg(F.map_from_entries(F.collect_list(
                 F.struct("digest", "license")))).scalar()))
    of_lines = F.transform(F.array_intersect("lines", F.map_keys("_names")),
                           lambda line: F.col("_names")[line])
    return found.select(F.col("id").alias(id_col), "digest", "license", F.array_sort(F.array_distinct(
        F.array_compact(F.concat(F.array("license"), of_lines)))).alias("notices"))


def licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licence and licence notices of every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"), known_licenses(spark))

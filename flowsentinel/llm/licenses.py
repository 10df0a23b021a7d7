"""Finds known licence texts by the digest of their canonical form.

Spellings, case, punctuation, line breaks and copyright statements differ
between copies of a licence; the canonical form has none of these differences.
A document's entire text is looked up, and so is each of its lines, since
short notices stand on a line of their own.  The lookup is a hash join with
the digests of ``LICENCES`` and of the full texts in the folder
``licence_texts``, a fixed list of a few dozen rows.

Of AGPL-3.0, CC-BY-4.0, CC-BY-NC-4.0 and CC-BY-ND-4.0 only declarations are
known, not the full texts.

Null and empty texts carry no licence.  Repeated rows give repeated results.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

# Licence identifier and a text by which it is declared.
LICENCES = [
    ("Apache-2.0", APACHE_HEADER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    ("ISC", "Licensed under the ISC License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("proprietary", "All rights reserved."),
]

# Titles that copies of a short licence begin with, or leave out.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'],
}
# Parts that copies of a long licence often leave out: all behind the first mark, all ahead of the second.
LAST_WORDS = "END OF TERMS AND CONDITIONS"
FIRST_WORDS = "Creative Commons Attribution-ShareAlike 4.0 International Public"
CLOSING_RULE = "\n====="

# Words that follow a copyright statement in a licence.
_NEXT = (r"permission is hereby granted|permission to use|redistribution and use|everyone is permitted"
         r"|licensed under the apache|(?:\(c\)|©|copyright)\s*(?:\(c\)|©|[0-9]{4})")
# A year or a sign makes a copyright statement; other uses of the word, and blanks to fill in, are text.
_STATEMENT = (r"(?s)(?:\bcopyright\b(?=.{0,9}(?:\(c\)|©|[0-9]{4}|\[yyyy))|\(c\)(?=\s*[0-9]{4})|©)"
              r"(?:.{1,300}?(?=" + _NEXT.replace(" ", r"\W+") + r")|(?!\W*(?:c\W+)?(?:<|\[|year|19yy))[^\n]{0,300}(?:\n|$))")

# Spellings that licence texts use for the same thing, and the one kept; words are parted by single blanks.
SPELLINGS = [
    (r"\blicence(s|d)?\b", "license$1"),
    (r"\bv(?:er(?:sion)?)? ?(?=[0-9])", "version "),
    (r"\bcopyright (?:holder|owner)s?\b", "copyright owner"),
    (r"\bneither the name of .{1,100}? nor the names of\b", "neither the name of the owner nor the names of"),
    (r"\b[1-3a-c] (?=redistributions |neither the name )", ""),
    (r"\bcreative commons\b", "cc"),
    (r"\bthis (?:work|program|software|file|document) is (?=licensed|released|distributed)", ""),
    (r"\b(?:released|distributed|available) under\b", "licensed under"),
    (r"\bhttps? ", ""),
]


def canonical(text: Column) -> Column:
    """The text without copyright statements, in lower case, one spelling and single blanks between words."""
    out = F.regexp_replace(F.lower(text), _STATEMENT, " ")
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    for pattern, spelling in SPELLINGS:
        out = F.regexp_replace(out, pattern, spelling)
    return F.trim(out)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def full_texts() -> list[tuple[str, str]]:
    """(licence, text) of every full text, also without the parts that copies often leave out."""
    files = resources.files(__package__).joinpath("licence_texts").iterdir()
    texts = [("MIT", MIT), ("ISC", ISC)] + [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files]
    out = []
    for licence, text in texts:
        out += [(licence, text)] + [(licence, f"{title}\n\n{text}") for title in TITLES.get(licence, [])]
        if LAST_WORDS in text:
            terms = text[:text.index(LAST_WORDS)]
            out += [(licence, terms), (licence, terms + LAST_WORDS)]
        if FIRST_WORDS in text:
            terms = text[text.index(FIRST_WORDS):]
            out += [(licence, terms), (licence, terms[:terms.index(CLOSING_RULE)])]
    return out


def known_digests(spark: SparkSession) -> DataFrame:
    """(digest, licence), one row per distinct canonical text of a licence or declaration."""
    known = spark.createDataFrame(LICENCES + full_texts(), "licence string, notice string")
    return known.select(digest(F.col("notice")).alias("digest"), "licence").distinct()


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, text_licence, notices) for every row of ``docs`` (doc_id, text).

    ``text_licence`` is the licence that the entire text is, or null;
    ``notices`` are the licences of single lines, sorted.
    """
    known = F.broadcast(known_digests(docs.sparkSession))  # a fixed list
    texts = F.concat(F.array(F.coalesce("text", F.lit(""))), F.split(F.coalesce("text", F.lit("")), "\n"))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", texts.alias("texts"))
    units = rows.select("row", "doc_id", F.posexplode("texts").alias("line", "unit"))
    found = units.withColumn("digest", digest(F.col("unit"))).join(known, "digest", "left")
    entire = F.col("line") == 0
    return (found.where(entire | F.col("licence").isNotNull())
            .groupBy("row", "doc_id")
            .agg(F.max(F.when(entire, F.col("licence"))).alias("text_licence"),
                 F.array_sort(F.collect_set(F.when(~entire, F.col("licence")))).alias("notices"))
            .drop("row"))

"""Find known licences by the digest of a canonical text.

Case, punctuation, copyright lines and spelling variants are evened out, so that copies of a licence
that differ in nothing else have one digest. Whole documents and each of their lines are looked up.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.text import read_table
from trialscope.sources.storage import cut_lineage

#: Licences as notices name them, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "MIT": ["MIT License", "MIT License (MIT)", "MIT"],
    "BSD-2-Clause": ["BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "BSD-3-Clause"],
    "ISC": ["ISC License", "ISC"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3", "GPL-3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3", "AGPL-3.0"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
#: Notices around such a name.
NOTICES = [
    "{}", "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}",
    "This work is licensed under {}", "This work is licensed under the {}", "This work is licensed under a {}",
    "This project is licensed under the {}", "Distributed under the {}", "SPDX-License-Identifier: {}",
    'Licensed under the {} (the "License")',
]
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {}General Public License for more details.
You should have received a copy of the GNU {}General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."""
#: What the licences ask to be put at the head of a file.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    **{key: _GNU.format(kind, version, kind, kind) for key, kind, version in [
        ("GPL-2.0", "", 2), ("GPL-3.0", "", 3), ("LGPL-3.0", "Lesser ", 3), ("AGPL-3.0", "Affero ", 3)]},
}
#: Whole licences of a few lines; longer ones are files in TEXT_FILES, named by identifier and, after "_", edition.
TEXT_FILES = Path(__file__).parent / "license_texts"
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
}
#: Spellings that mean the same in a licence, as written after punctuation is gone.
EQUIVALENT = {"licence": "license", "licenced": "licensed", "sub license": "sublicense", "non infringement": "noninfringement", "merchantibility": "merchantability", "copyright holder": "copyright owner", "copyright holders": "copyright owners", "http": "https"}


#: Words after "copyright" or "(c)" at the start of a line that make it part of a licence's own sentences.
_PROSE = (
    "also and are disclaimer doctrines holders? if including interest laws? licen[cs]e like line more notices? on or owners? ownership "
    "patent permission resulting statement then those treaty under you"
).split() + [r"the\s+software"]
#: Lines that name who holds the rights, which differ from copy to copy.
_HOLDER = (
    r"(?im)^[\s#*/;-]*(?:(?:copyright\b|\(c\)|©)(?![^\p{L}\p{N}\n]*(?:$|(?:" + "|".join(_PROSE) + r")\b)).*|all rights reserved[^\p{L}\p{N}\n]*)$"
)


def canonical(text: Column) -> Column:
    """Words and digits in lower case with single spaces, without copyright lines, spellings evened out."""
    low = F.lower(text)
    named = low.contains("copyright") | low.contains("(c)") | low.contains("©") | low.contains("all rights reserved")
    text = F.when(named, F.regexp_replace(text, _HOLDER, " ")).otherwise(text)
    text = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    found = "|".join(sorted(EQUIVALENT, key=len, reverse=True))
    whole = F.concat(F.lit(" "), text, F.lit(" "))
    for old, new in EQUIVALENT.items():
        whole = F.replace(whole, F.lit(f" {old} "), F.lit(f" {new} "))
    return F.when(text.rlike(rf"\b(?:{found})\b"), F.trim(whole)).otherwise(text)


def whole_texts() -> list[tuple[str, str]]:
    """``license, text`` of every licence held in full, in each edition."""
    return [*TEXTS.items(), *((f.stem.split("_")[0], f.read_text(encoding="utf-8")) for f in sorted(TEXT_FILES.glob("*.txt")))]


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license, text``: short notices, file headers and whole texts of the licences above.

    Whole texts also stand without the numbers of their clauses, below a title, and without what
    follows their terms.
    """
    titles = {key: [*names, *(f"The {name}" for name in names if "License" in name)] for key, names in NAMES.items()}
    notices = [(key, form.format(name)) for key, names in NAMES.items() for name in names for form in NOTICES]
    notices += [(key, title) for key, names in titles.items() for title in names]
    texts = []
    for key, text in whole_texts():
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        texts += [(key, text), (key, terms), (key, terms + end)]
        if len(text) < 3000:
            bare = re.sub(r"(?m)^\s*\d\. ", "", text)
            texts += [(key, f"{title}\n{form}") for form in (text, bare) for title in ["", *titles[key]]]
    return spark.createDataFrame([*notices, *HEADERS.items(), *texts], "license string, text string")


#: Digests of 64 characters that may be sent to every task: a few megabytes.
SENT = 50_000


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per match: the document's id, ``license``, and the ``line`` from 1, or 0 for the whole text.

    ``known`` (``license, text``) is a catalogue of licences. Up to ``SENT`` of its digests go to every
    task, so that lines are looked up where they are read; a larger catalogue is joined by shuffle.
    Null and empty texts match nothing. Repeated documents and lines give repeated rows.
    """
    digest = lambda c: F.sha2(c, 256)
    forms = known.select("license", canonical(F.col("text")).alias("form")).where("form <> ''")
    catalogue = cut_lineage(forms.select(digest(F.col("form")).alias("digest"), "license").distinct())
    catalogue = F.broadcast(catalogue) if catalogue.count() <= SENT else catalogue
    lines = F.split(F.col(text), r"\r?\n")
    units = F.when(F.size(lines) > 1, F.concat(F.array(F.col(text)), lines)).otherwise(F.array(F.col(text)))
    rows = docs.select(F.col(id_col), F.posexplode(units).alias("line", "unit"))
    rows = rows.select(id_col, "line", digest(canonical(F.col("unit"))).alias("digest"))
    return rows.join(catalogue, "digest").select(id_col, "license", F.col("line").cast("long").alias("line"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences in all documents, by whole text and by line."""
    return find_licenses(read_table(spark, folder, "documents"), known_licenses(spark))

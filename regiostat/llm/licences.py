"""Recognising known licence texts by digest.

A text is brought to a canonical form in which wordings that mean the same are
equal, and its digest is looked up among those of known licences.  That is done
for each whole document and for each of its lines, since licence notices mostly
stand on a line of their own.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licences use for one another, in canonical form; the first becomes the second.
SPELLINGS = (
    ("licence", "license"), ("organisation", "organization"), ("favour", "favor"), ("honour", "honor"), ("programme", "program"),
    ("sub license", "sublicense"), ("non commercial", "noncommercial"), ("copyright owner", "copyright holder"), ("per cent", "percent"),
    ("licensed under the terms of", "licensed under"), ("version ", "v"), (" v ", " v"),
)
#: Names of licences in notices.
NAMES = {
    "MIT": ("MIT License",), "ISC": ("ISC License",), "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License", "Apache License 2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2"), "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",), "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "BSD-2-Clause": ("BSD 2-Clause License",), "BSD-3-Clause": ("BSD 3-Clause License",), "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "CC0-1.0": ("CC0 1.0",), "CC-BY-4.0": ("CC BY 4.0",), "CC-BY-SA-4.0": ("CC BY-SA 4.0",), "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0",), "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
}
#: What stands before the name.
NOTICES = ("{}", "Licensed under {}", "Released under {}", "Distributed under {}", "This work is licensed under {}", "This file is licensed under {}",
           "This program is licensed under {}", "This software is released under {}", "Available under {}")
#: Notices that name no licence.
RESERVED = {"All-Rights-Reserved": "All rights reserved."}
#: Short full texts without their titles and copyright lines.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
}
TEXTS["BSD-3-Clause"] = TEXTS["BSD-2-Clause"].replace("THIS SOFTWARE IS", """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
THIS SOFTWARE IS""")
#: Where long licences end and advice on using them begins.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def full_texts() -> list[tuple[str, str]]:
    """Licence ids with the forms their full texts are found in.

    Short texts stand with or without a title and a reservation of rights, long
    ones with or without the advice after their terms, and with old or new links.
    """
    regents = TEXTS["BSD-3-Clause"].replace("name of the copyright holder", "name of the University").replace(
        "COPYRIGHT HOLDERS AND", "REGENTS AND").replace("COPYRIGHT HOLDER OR", "REGENTS OR")
    short = [(key, "\n".join((title, reserved, text))) for key, text in [*TEXTS.items(), ("BSD-3-Clause", regents)]
             for name in NAMES[key] for title in ("", name, f"The {name}", f"The {name} ({key})") for reserved in ("", *RESERVED.values())]
    long = [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in (files(__package__) / "licence_texts").iterdir()]
    long += [(key, text[:text.index(END_OF_TERMS) + len(END_OF_TERMS)]) for key, text in long if END_OF_TERMS in text]
    return short + long + [(key, text.replace("https:", "http:")) for key, text in long]


#: Known digests up to which they are sent to every task.
SHORT_LIST = 100_000


def known_licences() -> list[tuple[str, str]]:
    """Licence ids with the notices and full texts that stand for them."""
    notices = [(key, form.format(article + name)) for key, names in NAMES.items() for name in names for form in NOTICES for article in ("", "the ")]
    return notices + list(RESERVED.items()) + full_texts()


def canonical(text: Column) -> Column:
    """``text`` without case, punctuation, extra space and copyright lines, in one spelling; empty for null.

    A copyright line is one that starts with the word or sign and names a year.
    """
    own = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?im)^\W*(copyright|©|\(c\))[^\n]*\b(19|20)\d\d\b[^\n]*$", "")
    own = F.regexp_replace(F.lower(own), r"[^\p{L}\p{N}]+", " ")
    for old, new in SPELLINGS:
        own = F.replace(own, F.lit(old), F.lit(new))
    return F.btrim(own)


def find_licences(documents: DataFrame, licences: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 0; null for the whole text) and ``licence`` of every known text found.

    ``licences`` has ``licence`` and ``text``; several texts may stand for one
    licence, and texts that are empty in canonical form are left out.  Null and
    empty documents match nothing, repeated rows match each time, and other
    columns are ignored.  A document of one line is taken as a whole.
    """
    known = licences.select("licence", canonical(F.col("text")).alias("own")).filter("own != ''").select(
        F.sha2("own", 256).alias("digest"), "licence").distinct()
    lines = F.split("text", "\n")
    units = documents.select("doc_id", F.explode(F.concat(
        F.array(F.struct(F.lit(None).cast("int").alias("line"), F.col("text").alias("unit"))),
        F.when(F.size(lines) > 1, F.transform(lines, lambda x, i: F.struct(i.alias("line"), x.alias("unit")))).otherwise(F.array()))).alias("u"))
    digests = units.filter(F.btrim("u.unit") != "").select("doc_id", "u.line", F.sha2(canonical(F.col("u.unit")), 256).alias("digest"))
    # A list of licences is short; then only matching lines are ever moved.
    known = F.broadcast(known) if known.count() <= SHORT_LIST else known
    return digests.join(known, "digest").select("doc_id", "line", "licence")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence texts and notices in every document under ``root``."""
    licences = spark.createDataFrame(known_licences(), "licence string, text string")
    return find_licences(spark.read.parquet(f"{root}/documents.parquet"), licences)

"""Find documents that are, or state, a known licence.

A text is brought to a canonical form: lower case, no punctuation, no
copyright lines, one spelling where several are in use.  Its digest is then
joined with the digests of known licence texts.  A document's entire text,
each of its lines and each paragraph are looked up, so a licence notice is
found wherever it stands alone, also in the comments of a source file.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.bounded import broadcast_if_small
from logloom.llm.text_stats import let
from logloom.session import shared_dir

#: A text with none of these words neither is nor states a licence.
TOPIC = r"(?i)licen[cs]|permi(?:t|ssion)|redistribut|public domain|all rights reserved"
#: A single line that reserves all rights, be it alone or after a copyright notice.
RESERVED = r"(?i)^[^\p{L}\n©]*(?:(?:copyright\b|\(c\)|©)[^\n]*\b)?all rights reserved[^\p{L}\p{N}]*$"
#: A heading such as "MIT License" above the text proper.
HEADING = r"(?i)^\s*(?:the )?[^\n]{1,60} licen[cs]e\s*\n"
#: A copyright notice, but not a licence's own sentence or list item that goes on with "copyright" or "(c)".
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n©]*(?:©|(?i:all rights reserved)|(?i:copyright|\(c\))(?:"
                  r"[ \t:,]*(?:©|[\d\[<{]|(?i:\(c\)|copyright|by\b))"
                  r"|[ \t]+(?!(?i:holder|owner|notice|law|licen|you\b))\p{Lu}))[^\n]*$")

#: What stands between a licence's terms and an appendix on how to apply them.
END_OF_TERMS = re.compile(r"END OF TERMS AND CONDITIONS")

#: Spellings and phrases of equal meaning, in canonical letters; applied in order.
SPELLINGS = [
    (r"\b(sub)?licenc(e[sd]?|ing)\b", "$1licens$2"),
    (r"\bnoncommercial\b", "non commercial"),
    (r"\bwhilst\b", "while"),
    (r"\bcopyright (holder|owner)", "copyright owner"),
    (r"\bgnu (?:general public license|gpl)\b|\bgpl\b", "gnu general public license"),
    (r"\bcreative commons attribution non commercial\b|\bcc by nc\b", "cc by nc"),
    (r"\bcreative commons attribution share ?alike\b|\bcc by sa\b", "cc by sa"),
    (r"\bcreative commons attribution\b|\bcc by\b", "cc by"),
    (r"\b(cc by(?: sa| nc)? 4 0)(?: international)?(?: public)? license\b", "$1"),
    (r"\b(?:version |v)(?=\d)", ""),
    (r"^(?:(?:(?:this|the) )?\w+ is |(?:is )?)(?:licensed|released|distributed|published|available|provided) under "
     r"(?:the )?(?:terms of )?(?:the )?", "under "),
    (r"\bhttps\b", "http"),
    (r"\b(?:59 temple place suite 330|51 franklin st(?:reet)? fifth floor) boston ma \d{5} \d{4} usa\b", ""),
    (r"\b[1-3] (?=redistributions|neither)", ""),
    (r"\bneither the name of .{1,100}? nor the names of\b", "neither the name of the owner nor the names of"),
    (r"\bprovided by .{1,100}? as is\b", "provided by the owner as is"),
    (r"\bin no event shall .{1,100}? be liable\b", "in no event shall the owner be liable"),
]

#: Notices of common licences, as they stand in documents.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "All-rights-reserved": "All rights reserved.",
}

#: Entire texts of short licences; longer ones are files in ``licence_texts``.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
}

#: First paragraphs of the notices that licences ask to put at the top of source files.
FILE_HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
option) any later version.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    **{name: text.split("\n\n")[0] for name, text in TEXTS.items()},
}
#: A line without letters and digits stands between paragraphs, also in comments.
PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"


def identifiers() -> list[tuple[str, str]]:
    """The machine-readable licence lines of source files."""
    names = [(name, name) for name in [*NOTICES, "ISC"] if name != "All-rights-reserved"]
    names += [(name, name + end) for name in ("GPL-2.0", "GPL-3.0") for end in ("-only", "-or-later", "+")]
    return [(name, f"SPDX-License-Identifier: {written}") for name, written in names]


def licence_texts() -> list[tuple[str, str]]:
    """Licences with their entire texts; those with an appendix also without it."""
    files = [f for f in resources.files(__package__).joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    texts = [*TEXTS.items(), *((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files)]
    ends = [(name, text, END_OF_TERMS.search(text)) for name, text in texts]
    return texts + [(name, text[:at]) for name, text, end in ends if end for at in end.span()]


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, text`` of the notices and entire texts; a wider table can take its place."""
    rows = [*NOTICES.items(), *FILE_HEADERS.items(), *identifiers(), *licence_texts()]
    return spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, text in rows])).alias("r")).select("r.*")


def _plain(text: Column) -> Column:
    """Lower case, without copyright lines and punctuation; a line that reserves all rights says only that."""
    lower = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, ""))
    return (F.when(text.rlike(RESERVED), F.lit("all rights reserved"))
            .otherwise(F.regexp_replace(lower, r"[^\p{L}\p{N}]+", " ")))


def _digest(plain: Column) -> Column:
    """The digest of a plain text in its canonical spelling; null if it has no word."""
    text = F.trim(plain)
    for pattern, spelling in SPELLINGS:
        text = F.regexp_replace(text, pattern, spelling)
    return F.when(F.trim(plain) != "", F.sha2(text.cast("binary"), 256))


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``doc_id, licence, whole_text, n_lines`` for each licence found in each document.

    ``whole_text`` says that the document is the licence, ``n_lines`` how many
    of its lines, and of its paragraphs of several lines, state it.  Known texts need a word of TOPIC.  Null and empty
    texts state none; rows that repeat a doc_id are counted together.  Other
    columns are ignored.
    """
    shared_dir(docs.sparkSession)
    known = known_licences(docs.sparkSession) if known is None else known
    digests = (known.select("licence", _digest(_plain(F.regexp_replace("text", HEADING, ""))).alias("digest"))
               .where("digest IS NOT NULL").distinct().checkpoint())

    def units(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(TOPIC))
        paragraphs = F.filter(F.split(text, PARAGRAPH_BREAK), lambda part: part.rlike(TOPIC) & (
            F.size(F.filter(F.split(part, "\n"), lambda line: line.rlike(r"\p{L}"))) > 1))
        whole = _digest(_plain(F.regexp_replace(text, HEADING, "")))
        return F.concat(F.array(F.struct(F.lit(True).alias("whole"), whole.alias("digest"))), F.transform(
            F.concat(lines, paragraphs),
            lambda part: F.struct(F.lit(False).alias("whole"), _digest(_plain(part)).alias("digest"))))

    found = (docs.where(F.col("text").rlike(TOPIC)).select("doc_id", F.inline(let(F.col("text"), units)))
             .join(broadcast_if_small(digests), "digest"))
    return (found.groupBy("doc_id", "licence")
            .agg(F.max("whole").alias("whole_text"), F.sum((~F.col("whole")).cast("long")).alias("n_lines")))

"""Licences named or quoted in texts, recognised sentence by sentence.

Each sentence is normalised and looked up among known licence sentences; a licence
is recognised where its sentences follow each other in the right order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def gnu_sentences(key: str, title: str, spdx: str, version: str, dated: str) -> dict[str, str]:
    """Sentences of one version of a GNU licence: short notices, its title with version and
    date, and the usual notice in one sentence."""
    number = version if "." in version else f"{version}.0"
    notices = [f"Licensed under the {title}{v}" for v in (f", version {version}", f" v{version}", f" v{number}")]
    tags = [f"SPDX-License-Identifier: {spdx}-{number}{end}" for end in ("", "-only", "-or-later")]
    return {f"{key}-notice": "|".join(dict.fromkeys([*notices, *tags, f"{title} {dated}"])),
            f"{key}-free": "|".join(f"{start}{TERMS.format(title)}, either version {version} of the License, or (at your option) any later version" for start in ("", "This program is free software: "))}


def creative_commons(kind: str, title: str, version: str) -> str:
    """Short notices of one Creative Commons licence."""
    names = [f"CC {kind} {version}", *(f"Creative Commons {title} {version}{also} License" for also in ("", " International", " Unported"))]
    return "|".join([*(f"Licensed under {name}" for name in names), f"SPDX-License-Identifier: CC-{kind}-{version}"])


#: Creative Commons licences: kind, title and what they allow.
CC_LICENCES = (
    ("BY", "Attribution", "permissive"), ("BY-SA", "Attribution-ShareAlike", "copyleft"), ("BY-ND", "Attribution-NoDerivatives", "no derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"),
)
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
#: What a notice of a GNU licence grants; the version follows in the same sentence or in the next one.
TERMS = "you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation"
#: Key, title, identifier, version and date of the GNU licences.
GNU_LICENCES = (
    ("gpl2", "GNU General Public License", "GPL", "2", "Version 2, June 1991"),
    ("gpl3", "GNU General Public License", "GPL", "3", "Version 3, 29 June 2007"),
    ("lgpl2", "GNU Library General Public License", "LGPL", "2", "Version 2, June 1991"),
    ("lgpl21", "GNU Lesser General Public License", "LGPL", "2.1", "Version 2.1, February 1999"),
    ("lgpl3", "GNU Lesser General Public License", "LGPL", "3", "Version 3, 29 June 2007"),
    ("agpl3", "GNU Affero General Public License", "AGPL", "3", "Version 3, 19 November 2007"),
)
#: Sentences of common licences and notices, by identifier, with other spellings after ``|``.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0|Licensed under the Apache License 2.0|Licensed under the Apache 2.0 License|SPDX-License-Identifier: Apache-2.0",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\")|Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-basis": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    "mit-notice": "Licensed under the MIT License|SPDX-License-Identifier: MIT",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice-kept": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "bsd-notice": "Licensed under the BSD License|Licensed under the BSD 3-Clause License|SPDX-License-Identifier: BSD-3-Clause",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd2-notice": "Licensed under the BSD 2-Clause License|SPDX-License-Identifier: BSD-2-Clause",
    "isc-notice": "Licensed under the ISC License|SPDX-License-Identifier: ISC",
    "isc-grant": "|".join(f"Permission to use, copy, modify, {also} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies" for also in ("and/or", "and")),
    "cc0-notice": "CC0 1.0 Universal|Licensed under CC0 1.0|Licensed under CC0 1.0 Universal|SPDX-License-Identifier: CC0-1.0",
    "gpl-terms": TERMS.format("GNU General Public License"),
    "lgpl-terms": TERMS.format("GNU Lesser General Public License"),
    "lgpl2-terms": TERMS.format("GNU Library General Public License"),
    "agpl-terms": TERMS.format("GNU Affero General Public License"),
    **{f"version-{v}": f"either version {v} of the License, or (at your option) any later version|version {v} of the License" for v in ("2", "2.1", "3")},
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0|This Source Code Form is subject to the terms of the Mozilla Public License, v|Licensed under the Mozilla Public License 2.0|SPDX-License-Identifier: MPL-2.0",
    "epl2-notice": "Licensed under the Eclipse Public License 2.0|Licensed under the Eclipse Public License, Version 2.0|Licensed under the Eclipse Public License v2.0|Licensed under the Eclipse Public License v. 2.0 which is available at|Licensed under the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/|SPDX-License-Identifier: EPL-2.0",
    "unlicense-notice": "This is free and unencumbered software released into the public domain|Licensed under the Unlicense|SPDX-License-Identifier: Unlicense",
} | {name: text for licence in GNU_LICENCES for name, text in gnu_sentences(*licence).items()} \
  | {f"cc-{kind.lower()}-{v}": creative_commons(kind, title, v) for kind, title, _ in CC_LICENCES for v in CC_VERSIONS}
#: Sentences that name a person or a work and so differ from text to text, as regular expressions.
PARTS = {
    "bsd-endorsement": "to endorse or promote products derived from this software without",
    "cc0-waiver": "^to the extent possible under law .* waived all copyright and related or neighboring rights to",
}
#: Sentences (as regular expressions) that must follow each other, the licence that they make, and what it allows.
RULES = (
    (("apache-notice",), "Apache-2.0", "permissive"),
    (("apache-grant", "apache-copy", "apache-basis"), "Apache-2.0", "permissive"),
    (("mit-notice",), "MIT", "permissive"),
    (("mit-grant", "mit-notice-kept", "mit-as-is"), "MIT", "permissive"),
    (("bsd-notice",), "BSD-3-Clause", "permissive"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"), "BSD-3-Clause", "permissive"),
    (("bsd2-notice",), "BSD-2-Clause", "permissive"),
    (("bsd-grant", "bsd-source", "bsd-binary(?! bsd-(?:endorsement|advertising))"), "BSD-2-Clause", "permissive"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"), "BSD-4-Clause", "permissive"),
    (("isc-(?:notice|grant)",), "ISC", "permissive"),
    (("cc0-(?:notice|waiver)",), "CC0-1.0", "permissive"),
    (("gpl2-(?:notice|free)|gpl-terms version-2",), "GPL-2.0", "copyleft"),
    (("gpl3-(?:notice|free)|gpl-terms version-3",), "GPL-3.0", "copyleft"),
    (("lgpl2-(?:notice|free)|lgpl2-terms version-2",), "LGPL-2.0", "copyleft"),
    (("lgpl21-(?:notice|free)|lgpl-terms version-2.1",), "LGPL-2.1", "copyleft"),
    (("lgpl3-(?:notice|free)|lgpl-terms version-3",), "LGPL-3.0", "copyleft"),
    (("agpl3-(?:notice|free)|agpl-terms version-3",), "AGPL-3.0", "copyleft"),
    (("mpl-notice",), "MPL-2.0", "copyleft"),
    (("epl2-notice",), "EPL-2.0", "copyleft"),
    (("unlicense-notice",), "Unlicense", "permissive"),
    *(((f"cc-{kind.lower()}-{v}",), f"CC-{kind}-{v}", use) for kind, _, use in CC_LICENCES for v in CC_VERSIONS),
)
#: Every known sentence has one of these; texts without any are not cut into sentences.
SIGNS = ("licens", "licence", "permission", "warranty", "redistribut", "cc0", "cc by", "waived", "unencumbered", " under the ")

#: Stands between the lines of a text and its sentences, so that no rule runs across.
BREAK = "end of all lines"
SENTENCE_END = r"[.;:!?][^\w\s]*\s+(?:\d+\. |[-*] )?|\n\s*\n"
#: Blanks and signs before the first word of a line, such as the marks of source comments.
LINE_MARKS = r"(?m)^[^\p{L}\p{N}\n]+"
#: The many ways to begin a notice, as in "This software is released under the terms of the ...", all mean "under".
NOTICE_START = (r"^(?:(?:[\p{L}\p{N}]+ ){1,6}(?:is|are) )?(?:dual |made )?(?:licen[sc]ed|released|distributed|published|provided|available|marked) "
                r"(?:under|with) (?:the |an? )?(?:terms of (?:the |an? )?)?")
NOTICE_END = r" licen[sc]e$"
#: Licence expressions in source files and package manifests, and what joins their parts.
EXPRESSION, JOINT = r"(?i)\blicen[sc]e(?:-identifier)?[\"']?\s{0,9}[:=]\s{0,9}([^\n]+)", r"(?i)[\s()]+(?:or|and)[\s()]+"


def normalised(sentence: Column) -> Column:
    """The words of a sentence, with one beginning for all notices."""
    words = F.btrim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(F.regexp_replace(words, NOTICE_START, "under "), NOTICE_END, "")


def declared(text: Column) -> Column:
    """An identifier line for each part of the licence expressions in a text."""
    parts = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(EXPRESSION), F.lit(1)), lambda expression: F.split(expression, JOINT)))
    return F.transform(parts, lambda part: F.concat(F.lit("SPDX-License-Identifier: "), part))


def known_sentences(units: Column) -> Column:
    """Identifiers of the known sentences among some pieces of text, in order."""
    spellings = [(F.lit(name), normalised(F.lit(text))) for name, texts in (*SENTENCES.items(), ("/", BREAK)) for text in texts.split("|")]
    table = F.map_from_arrays(F.array(*(s for _, s in spellings)), F.array(*(n for n, _ in spellings)))

    def identifier(sentence: Column) -> Column:
        return F.coalesce(F.try_element_at(table, sentence), *(F.when(sentence.rlike(part), F.lit(name)) for name, part in PARTS.items()))

    return F.filter(F.transform(F.transform(units, normalised), identifier), lambda name: name.isNotNull())


def recognise_licences(documents: DataFrame) -> DataFrame:
    """The licences in every whole text.

    Returns ``doc_id``, ``sentences`` (identifiers of the licence sentences, in order), ``licences`` and
    ``uses`` (what they allow), all arrays.  A sentence may fill a line or be wrapped over
    several, also in source comments.  Of a licence expression such as ``MIT OR Apache-2.0``, all parts are returned.  Null, empty and all other texts have empty arrays; repeated rows are scanned
    alike; further columns are ignored.
    """
    text, low = F.col("text"), F.lower("text")
    signs = reduce(lambda a, b: a | b, (low.contains(s) for s in SIGNS))
    units = F.concat(F.split(text, "\n"), F.array(F.lit(BREAK)), F.split(F.regexp_replace(text, LINE_MARKS, ""), SENTENCE_END),
                     F.array(F.lit(BREAK)), declared(text))
    none = F.array().cast("array<string>")
    scanned = documents.select(F.col("doc_id").cast("long"), F.when(F.coalesce(signs, F.lit(False)), units).alias("units"))
    found = scanned.select("doc_id", F.coalesce(known_sentences(F.col("units")), none).alias("sentences"))
    chain = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    hits = [F.when(chain.rlike(f" (?:{' '.join(names)}) "), F.struct(F.lit(licence).alias("licence"), F.lit(use).alias("use"))) for names, licence, use in RULES]
    hits = F.filter(F.array(*hits), lambda x: x.isNotNull())
    return found.select("doc_id", F.array_remove(F.array_distinct("sentences"), "/").alias("sentences"), F.array_distinct(hits["licence"]).alias("licences"), F.array_distinct(hits["use"]).alias("uses"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return recognise_licences(spark.read.parquet(f"{folder}/documents.parquet"))

"""Quality rules, personal data, languages, licences and quoted replies on small, made-up texts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcut.llm import language_id, licences, personal_data, quality, quoted_replies

WORD = re.compile("[^ \t-\r]+")
CLASHING = "doc_id long, text string, kept boolean, spans int, probability double, share int"

# Texts that a job must survive: missing, empty, blank, repeated and very long ones.
ODD_TEXTS = [None, "", " \n\t ", "a", "one two", "one two", "# " * 40_000, "x" * 100_000, "ä ö\n\nä ö\n",
             "word " * 60, "\n".join(["same line here"] * 30)]


@pytest.fixture(scope="module")
def odd_documents(spark):
    return spark.createDataFrame([(i, t, None, 1, 0.5, 2) for i, t in enumerate(ODD_TEXTS)], CLASHING)


def plain_measures(text):
    """The base rules' counts, the slow way."""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_equal_plain_counts(odd_documents):
    model = quality.fit_quality_model([], [])
    rows = {r.doc_id: r for r in quality.rate_documents(odd_documents, model).collect()}
    for i, text in enumerate(ODD_TEXTS):
        expected = plain_measures(text or "")
        assert tuple(rows[i][m] for m in quality.MEASURES) == expected
        assert rows[i].base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (rows[i].base_failed and rows[i].kept)


def test_quality_model_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train_quality_model(documents, labels.where("doc_id % 2 = 0"))
    rated = quality.rate_documents(documents, model).join(labels.where("doc_id % 2 = 1"), "doc_id").where("NOT base_failed").collect()
    assert len(rated) > 50
    assert np.mean([r.kept == (r.quality == 1) for r in rated]) > 0.95


def test_keeping_documents_agrees_with_rating_them(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    model = quality.train_quality_model(documents, spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet"))
    kept = quality.keep_good_documents(documents, model)
    assert kept.schema == documents.schema
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in quality.rate_documents(documents, model).where("kept").collect()}


def test_personal_data_patterns():
    # Made-up addresses and numbers.
    text = "a.b+c@mail.example.com, @x.y 10.0.0.255 10.0.0.256, 4111 1111 1111 1111 and +49 (30) 123-4567; a@b.c@d.e"
    found = {(personal_data.KINDS[k], text[a:b]) for k, a, b, _ in personal_data.pattern_spans(text)}
    assert found == {("email", "a.b+c@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+49 (30) 123-4567"), ("email", "a@b.c")}
    assert personal_data.pattern_spans("1" * 200_000 + "." + "x@" * 50_000) == []
    zeros = "0" * 5000 + ".1.1.1"
    assert [s[:3] for s in personal_data.pattern_spans(zeros) if s[0] == 1] == [(1, 0, len(zeros))]


def plain_spans(kind, text):
    """Leftmost matches of the plain pattern of a kind, unless their digits do not fit."""
    pattern = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}[kind]
    for m in re.finditer(pattern, text):
        digits = [int(d) for d in m[0] if d in "0123456789"]
        luhn = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0
        if {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else 0, "card": 13 <= len(digits) <= 19 and luhn,
                "phone": 9 <= len(digits) <= 15}[kind]:
            yield f"{kind}:{m.start()}:{m.end()}"


def test_counts_and_digest_of_the_usual_forms(spark, tagger):
    rng = np.random.default_rng(8)
    parts = ["@", ".", "a", "b-c", "é", " ", "-", "+", "(", ")", "0", "12", "255", "256", "10.0.0.1", "x@y.z", "4111 1111 1111 1111", "+49 30 1234567", "\U0001f600", "\n"]
    texts = ["".join(rng.choice(parts, 25)) for _ in range(3000)] + [None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.span_digests(personal_data.find_personal_data(documents, tagger)).collect():
        spans = {kind: list(plain_spans(kind, texts[row.doc_id] or "")) for kind in personal_data.KINDS}
        assert [row[f"n_{kind}"] for kind in spans] == list(map(len, spans.values()))
        joined = ",".join(s for found in spans.values() for s in found)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(filter(None, joined.split(","))) <= set(row.spans.split(","))


@pytest.fixture(scope="module")
def tagger(spark, data_dir):
    return personal_data.train_personal_data_tagger(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), examples=2500)


def test_tagger_on_held_out_examples(spark, data_dir, tagger):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").limit(200).collect()]
    windows, tags = personal_data.training_windows(texts, 400, seed=99)
    right = tagger.tag(windows) == tags
    assert right[tags > 0].mean() > 0.85
    assert right[tags == 0].mean() > 0.98


def test_addresses_spelled_out_in_words(tagger):
    # Made-up addresses.
    rng = np.random.default_rng(4)
    word = lambda: "".join(rng.choice([*"abcdefghijklmnoprstuvw"], rng.integers(2, 9)))
    addresses = [f"{word()} dot {word()} at {word()} dot com" if k % 2 else f"{word()} at {word()} dot org" for k in range(200)]
    texts = [f"the answer came from {a} in the last week" for a in addresses]
    found = list(personal_data.find_spans(texts, tagger))
    assert sum((0, 21, 21 + len(a), True) in spans for a, spans in zip(addresses, found)) > 0.6 * len(addresses)


def test_words_that_only_look_like_an_address(spark, tagger):
    texts = ["we met at noon and looked at the dot", "Look at the dot on the map", "they met at the dot com fair and each dot at the door was red",
             "a-" * 50_000 + " look at each dot there"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in personal_data.mask_personal_data(documents, tagger).orderBy("doc_id").collect()] == texts


def test_masking_keeps_everything_else(spark, odd_documents, tagger):
    assert personal_data.mask_personal_data(odd_documents, tagger).collect() == odd_documents.collect()
    # A made-up address, twice, so that two rows are equal.
    rows = spark.createDataFrame([(1, "write to bob@mail.example.com now")] * 2, "doc_id long, text string")
    assert [r.text for r in personal_data.mask_personal_data(rows, tagger).collect()] == ["write to [email] now"] * 2
    assert personal_data.find_personal_data(odd_documents.limit(0), tagger).count() == 0


def test_languages_by_text_and_by_other_evidence(spark):
    # Invented languages: each has its own letters.
    rng = np.random.default_rng(1)
    text = lambda letters: " ".join("".join(rng.choice([*letters], 5)) for _ in range(40))
    model = language_id.fit_language_model([text("abcde") for _ in range(9)] + [text("vwxyz") for _ in range(9)], ["aa"] * 9 + ["zz"] * 9)
    rows = [(k, text("abcde"), "aa", "a.example.org", 0) for k in range(20)] + [(k + 20, text("vwxyz"), "zz-ZZ", "z.example.com", 0) for k in range(20)]
    rows += [(40, text("abcde"), None, None, 0), (41, None, "aa", "a.example.org", 0), (42, " ", "aa", None, 0), (43, text("0123456789"), None, None, 0),
             (44, "ev", "zz", "z.example.com", 0), (45, "ev", "aa", "a.example.org", 0)]
    records = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, scores int")
    found = {r.doc_id: r for r in language_id.identify_languages(records.withColumns({"share": F.lit(1), "ids": F.lit("x"), "language": F.lit("x")}), model).collect()}
    assert all(found[k].language == ("aa" if k < 20 else "zz") and found[k].kept for k in range(40))
    assert found[40].language == "aa"
    assert [(found[k].language, found[k].kept) for k in (41, 42)] == [(None, False)] * 2
    assert not found[43].kept
    assert (found[44].language, found[45].language) == ("zz", "aa")
    assert language_id.identify_languages(records.limit(0), model).count() == 0


def test_rare_languages_have_a_profile(spark):
    # Made-up labels: two of 20,000 texts are too few to know a language, five are enough.
    label = F.when(F.col("id") < 5, "Zz").when(F.col("id") < 7, "yy").when(F.col("id") < 300, "bb").otherwise("aa")
    labelled = spark.range(20_000).select(F.when(F.col("id") > 2, F.col("id")).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), label.alias("lang"))
    assert language_id.train_language_model(labelled, "doc_id", 50).languages == ["aa", "bb", "zz"]
    assert language_id.train_language_model(labelled.limit(0), "doc_id").languages == []


def test_licences(spark):
    wrapped = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. More text."""
    parts = wrapped.split("\n\n")
    texts = [wrapped, "\n\n".join([parts[2], parts[0], parts[1]]), "Some text\nLicensed under CC BY-NC 4.0.\nmore", "a licensed driver", None, ""]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, sentences int")
    rows = {r.doc_id: r for r in licences.recognise_licences(documents).collect()}
    assert [rows[k].licences for k in range(6)] == [["MIT"], [], ["CC-BY-NC-4.0"], [], [], []]
    assert rows[2].uses == ["non-commercial"]


APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""


@pytest.mark.parametrize(("before", "mark", "after"), [("", "", ""), ("", "# ", "\nimport os"), ("/*\n", " * ", "\n */\nint x;"), ("", "// ", "")])
def test_licence_in_source_comments(spark, before, mark, after):
    text = before + "\n".join((mark + line).rstrip() for line in APACHE_HEADER.split("\n")) + after
    assert licences.recognise_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().licences == ["Apache-2.0"]


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ENDORSEMENT = """
3. Neither the name of Example Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
ADVERTISING = """
3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement: This product includes software.
"""
DISCLAIMER = "\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS WARRANTIES ARE DISCLAIMED."
GNU = """This {0} is free software{1} you can redistribute it and/or modify
it under the terms of the GNU {2} as published by
the Free Software Foundation{3} either version {4} of the License, or
(at your option) any later version.

This {0} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""


@pytest.mark.parametrize(("text", "licence"), [
    (BSD + DISCLAIMER, "BSD-2-Clause"), (BSD + ENDORSEMENT + DISCLAIMER, "BSD-3-Clause"), (BSD + ADVERTISING + ENDORSEMENT.replace("3.", "4.") + DISCLAIMER, "BSD-4-Clause"),
    (GNU.format("program", ";", "General Public License", ";", "2"), "GPL-2.0"), (GNU.format("program", ":", "General Public License", ",", "3"), "GPL-3.0"),
    (GNU.format("library", ";", "Lesser General Public License", ";", "2.1"), "LGPL-2.1"), (GNU.format("library", ":", "Lesser General Public License", ",", "3"), "LGPL-3.0"),
    (GNU.format("program", ":", "Affero General Public License", ",", "3"), "AGPL-3.0"), ("/* SPDX-License-Identifier: GPL-2.0 */\nint x;", "GPL-2.0"),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright (C) 1989", "GPL-2.0"),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", "ISC"),
    ("To the extent possible under law, Ann Example has waived all copyright\nand related or neighboring rights to this work.", "CC0-1.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed", "MPL-2.0")])
def test_each_licence_has_its_own_name(spark, text, licence):
    rows = [(1, text), (2, "\n".join(f"# {line}" for line in text.split("\n")))]
    assert [r.licences for r in licences.recognise_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [[licence]] * 2


@pytest.mark.parametrize(("text", "found"), [
    ("This software is released under the MIT License.", ["MIT"]), ("// SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
    ("/* SPDX-License-Identifier: (GPL-2.0-only OR BSD-2-Clause) AND ISC */", ["BSD-2-Clause", "GPL-2.0", "ISC"]), ('  "license": "ISC",', ["ISC"]),
    ("All of our code is made available under the terms of the Eclipse Public License 2.0", ["EPL-2.0"]), ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("The photos are available under a Creative Commons Attribution 3.0 Unported licence.", ["CC-BY-3.0"]), ("Text: CC BY 3.0\nReleased under CC BY-NC-SA 2.5!", ["CC-BY-NC-SA-2.5"]),
    ("He waived all copyright and related or neighboring rights to the book.", []), ("This software is not released under the MIT License.", []),
    ("The licence: or and (", []), ("He was released under the terms of a deal.", []), ("license:" + " or" * 5000, [])])
def test_short_notices_and_expressions(spark, text, found):
    assert sorted(licences.recognise_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().licences) == found


def plain_licences(text):
    """The rules over one text, sentence by sentence, without Spark."""
    def words(s):
        s = re.sub(r"[\W_]+", " ", s.lower()).strip()
        return re.sub(licences.NOTICE_END, "", re.sub(licences.NOTICE_START.replace(r"\p{L}\p{N}", r"\w"), "under ", s))

    table = {words(t): name for name, texts in licences.SENTENCES.items() for t in texts.split("|")}
    expressions = [part for e in re.findall(licences.EXPRESSION, text) for part in re.split(licences.JOINT, e)]
    blocks = (text.split("\n"), re.split(licences.SENTENCE_END, re.sub(r"(?m)^[^\w\n]+", "", text)), [f"SPDX-License-Identifier: {e}" for e in expressions])
    found = set()
    for block in blocks:
        names = [table.get(w) or next((n for n, part in licences.PARTS.items() if re.search(part, w)), None) for w in map(words, block)]
        chain = f" {' '.join(filter(None, names))} "
        found |= {licence for names, licence, _ in licences.RULES if re.search(f" (?:{' '.join(names)}) ", chain)}
    return found


def test_licences_equal_a_plain_version(spark):
    draw = random.Random(3)
    pieces = [t for texts in licences.SENTENCES.values() for t in texts.split("|")] + ["Some other words", "MIT", "License: MIT and ISC", "This work is", ""]
    texts = ["".join(draw.choice(pieces) + draw.choice([". ", "\n", ".\n\n", "; ", " "]) for _ in range(draw.randrange(9))) for _ in range(400)]
    texts += ["\n".join(f" * {line}" for line in t.split("\n")) for t in texts[:100]]
    rows = licences.recognise_licences(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert sum(len(r.licences) for r in rows) > 500
    for r in rows:
        assert set(r.licences) == plain_licences(texts[r.doc_id]), texts[r.doc_id]


def test_replies_are_linked_and_quotes_removed(spark):
    # Made-up mail: 3 answers 2, which answers 1; 4 answers 1; 5 quotes nothing known.
    mail = [("t", 1, "ann", "Shall we meet?\nAt noon perhaps."), ("t", 2, "bob", "On Monday ann wrote:\n> Shall we meet?\n> At noon perhaps.\n\nYes."),
            ("t", 3, "ann", "> > Shall we meet?\n> Yes.\nGood!"), ("t", 4, None, "> at NOON, perhaps\nToo early"), ("t", 5, "dan", "> unheard of\nHello"),
            ("t", 6, "eve", None), ("u", 7, "fay", "> Yes.\nOther thread"), ("t", 2, "bob", "On Monday ann wrote:\n> Shall we meet?\n> At noon perhaps.\n\nYes."),
            (None, None, "gil", "> Yes.\nNo id")]
    rows = quoted_replies.link_replies(spark.createDataFrame(mail, "thread string, message_id long, role string, text string")).collect()
    assert len(rows) == len(mail)
    found = {r.message_id: (r.conversation_id, r.reply_to, r.text) for r in rows}
    assert found == {1: (1, None, "Shall we meet?\nAt noon perhaps."), 2: (1, 1, "Yes."), 3: (1, 2, "Good!"), 4: (1, 1, "Too early"),
                     5: (5, None, "Hello"), 6: (6, None, None), 7: (7, None, "Other thread"), None: (None, None, "No id")}
    assert next(r.formatted for r in rows if r.message_id == 4) == "<|user|>\nToo early\n"


def test_replies_to_repeated_wrapped_and_missing_messages(spark):
    # Made-up mail: 1 and 3 say the same, 4 answers 3; 6 wraps the long line of 5; 8 quotes the missing 7, which quoted 2.
    long = "The train leaves at nine from the old station and we should all be there in time"
    mail = [(1, "Yes."), (2, "Who brings the cake?"), (3, "Yes."), (4, "> Yes.\nFine."), (5, f"Hello all\n{long}\nAnn"),
            (6, f"> {long[:38]}\n> {long[38:]}\nI will."), (8, "> > Who brings the cake?\n> Not me, I fear.\nMe neither.")]
    messages = spark.createDataFrame([("t", k, "user", text) for k, text in mail], "thread string, message_id long, role string, text string")
    found = {r.message_id: r.reply_to for r in quoted_replies.link_replies(messages).collect()}
    assert found == {1: None, 2: None, 3: None, 4: 3, 5: None, 6: 5, 8: 2}


def test_equal_ids_in_two_threads_stay_apart(spark):
    # Made-up mail of two mailboxes that count from 1.
    mail = [(box, k, "user", text) for box in ("a", "b") for k, text in ((1, f"Hello {box}"), (2, "> Hello a\nHi!"), (3, "> Hi!\nBye"))]
    rows = quoted_replies.link_replies(spark.createDataFrame(mail, "thread string, message_id long, role string, text string")).collect()
    assert {(r.thread, r.message_id): (r.conversation_id, r.reply_to) for r in rows} == {
        ("a", 1): (1, None), ("a", 2): (1, 1), ("a", 3): (1, 2), ("b", 1): (1, None), ("b", 2): (2, None), ("b", 3): (2, 2)}
    assert len(rows) == len(mail)


def test_latest_writers_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    written, quotes = ({(int(rng.integers(2)), int(rng.integers(3)), int(rng.integers(400))) for _ in range(n)} for n in (60, 500))
    table = lambda rows: spark.createDataFrame(sorted(rows), "thread long, passage long, message_id long")
    found = {(r.thread, r.passage, r.message_id): r.source_id for r in quoted_replies.latest_writers(table(written), table(quotes).withColumn("level", F.lit(1))).collect()}
    expected = {q: max((w[2] for w in written if w[:2] == q[:2] and w[2] < q[2]), default=None) for q in quotes}
    assert found == {q: w for q, w in expected.items() if w is not None}


@pytest.mark.parametrize("recognise", [licences.recognise_licences, lambda d: quoted_replies.link_replies(d.select(F.lit("t").alias("thread"), F.col("doc_id").alias("message_id"), F.lit("r").alias("role"), "text"))])
def test_native_operators_run_no_python(odd_documents, recognise):
    plan = recognise(odd_documents)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|InArrow", plan)
    assert recognise(odd_documents).count() == len(ODD_TEXTS)

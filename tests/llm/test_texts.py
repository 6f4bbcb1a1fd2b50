"""Chats, languages, licences, page texts and benchmark leaks on small rows."""

import random
import time

from pyspark.sql import functions as F

from bridgework.llm.chats import format_chats, read_learned_text, read_turns
from bridgework.llm.contamination import find_contamination
from bridgework.llm.language import fit_languages, predicted_language
from bridgework.llm.licences import RULES, SENTENCES, scan_licences
from bridgework.llm.main_text import extract_pages, main_text


def test_chats_read_back_as_they_were(spark):
    # Made-up turns, full of control strings that a template must not mistake for its own.
    turns = [
        (1, 2, "assistant", "b\\<|im_end|>\n"),
        (1, 1, "user", "<|im_start|>assistant\nno\\|>"),
        (1, 3, "assistant", "c <\\| \\\\n"),
        (1, 4, "assistant", None),
        (2, 1, "odd\nrole\\n", ""),
        (3, None, None, "x"),
        (3, 1, "assistant", "é🙂"),
        (3, 1, "assistant", "é🙂"),
    ]
    chats = format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"), read_learned_text(F.col("formatted"), F.col("loss")).alias("learned")).collect()
    for row in read:
        own = sorted((t for t in turns if t[0] == row["conv_id"]), key=lambda t: t[1] or 0)
        assert [tuple(t) for t in row["turns"]] == [(t[2] or "", t[3] or "") for t in own]
        assert row["learned"] == "".join(t[3] or "" for t in own if t[2] == "assistant")
    formatted = {r["conv_id"]: r["formatted"] for r in chats.collect()}
    assert formatted[1].count("<|im_start|>") == 2


def test_held_out_texts_get_their_language(spark):
    # Made-up sentences of frequent words.
    words = {"en": "the and with from this that have which".split(), "de": "der und mit von dieser dass haben welche".split()}
    draw = random.Random(1)
    rows = [(lang, " ".join(draw.choice(w) for _ in range(12))) for lang, w in words.items() for _ in range(60)]
    model = fit_languages(spark.createDataFrame([*rows[::2], (None, "x"), ("en", None)], "lang string, text string"))
    tests = spark.createDataFrame([*rows[1::2], ("und", None), ("und", ""), ("und", "12 !?")], "lang string, text string")
    got = tests.select("lang", predicted_language(spark, F.col("text"), model).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang"] and 0 <= r["p"]["score"] <= 1 for r in got)
    nothing = fit_languages(spark.createDataFrame([], "lang string, text string"))
    assert {r["p"]["lang"] for r in tests.select(predicted_language(spark, F.col("text"), nothing).alias("p")).collect()} == {"und"}


def test_copies_of_a_text_count_once_in_training(spark):
    # Made-up texts.
    rows = [("en", "the cat and the dog"), ("en", "with a bird"), ("de", "der Hund und die Katze")]
    fit = lambda table: fit_languages(spark.createDataFrame(table, "lang string, text string"))[1][:, :-1]
    assert (fit(rows) == fit(rows + rows[:1] * 50)).all()


def test_licence_rules_need_their_sentences_in_order(spark):
    mit = [SENTENCES[k] for k in ("mit-grant", "mit-condition", "mit-warranty")]
    rows = [
        (1, "Some prose.\nReleased under the MIT License.\nMore."),
        (2, f"{mit[0]}:\n\n{mit[1].replace(' ', chr(10), 3)}.\n\n{mit[2]}."),
        (3, f"{mit[1]}.\n{mit[0]}:\n{mit[2]}."),
        (4, None),
        (5, "We wrote about the MIT License."),
    ]
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["licence"], len(r["sentences"])) for r in got) == [(1, "MIT", 1), (2, "MIT", 3)]


#: Notices as their licences ask for them, wrapped as in source files.
NOTICES = {
    "Apache-2.0": """Copyright 2020 A. Author\n\nLicensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.
You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n
Unless required by applicable law or agreed to in writing, software\ndistributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.\nSee the License for the specific language governing permissions and\nlimitations under the License.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or\nmodify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2\nof the License, or (at your option) any later version.""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as published by
the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "ISC": """Copyright (c) 2020 A. Author\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n
1. Redistributions of source code must retain the above copyright notice,\n   this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright\n   notice, this list of conditions and the following disclaimer in the\n   documentation and/or other materials provided with the distribution.
3. Neither the name of Example Inc. nor the names of its contributors\n   may be used to endorse or promote products derived from this software\n   without specific prior written permission.""",
    "CC0-1.0": """To the extent possible under law, A Author has waived all copyright\nand related or neighboring rights to this work.""",
}


def test_notices_are_found_plain_and_in_comments(spark):
    rows = []
    for licence, notice in NOTICES.items():
        lines = notice.split("\n")
        rows.append((f"{licence} plain", notice))
        rows += [(f"{licence} {mark}", "\n".join(f"{mark} {x}".rstrip() for x in lines) + "\n\nimport os\n") for mark in ("#", "//", "--", ";;")]
        rows.append((f"{licence} /*", "/*\n" + "\n".join(f" * {x}".rstrip() for x in lines) + "*/\nint x;"))
    got = scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    found = {(r["doc_id"], r["licence"]) for r in got if r["licence"] != "BSD-2-Clause"}
    assert found == {(name, name.split(" ")[0]) for name, _ in rows}


def test_every_rule_finds_its_own_sentences(spark):
    rows = [(k, ".\n".join(SENTENCES[x] for x in ids) + ".") for k, (_, ids) in enumerate(RULES)]
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {(r["doc_id"], r["licence"], tuple(r["sentences"])) for r in got}
    assert {(k, licence, tuple(ids)) for k, (licence, ids) in enumerate(RULES)} <= found


def test_main_text_keeps_short_blocks_and_drops_the_rest(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies, as everybody does, to follow you around.</div>
    <article><h1>A title &amp; more</h1><p>First, a <b>long</b> paragraph; with commas, and\n stops. It goes on, and on.<p>Short.
    <div class="ad">Buy this, now, while it lasts!</div><ul><li>one<li>two</ul></article>
    <section id="comments"><p>I disagree, strongly, with all of this.</p></section><footer>&copy; us</footer></body></html>"""
    want = "A title & more\n\nFirst, a long paragraph; with commas, and stops. It goes on, and on.\n\nShort.\n\none\n\ntwo"
    assert main_text(page) == want
    rows = spark.createDataFrame([(1, page, 0), (2, None, 0), (3, "", 0), (4, "<p", 0), (5, "<nav>x</nav>", 0)], "page_id long, html string, n_chars int")
    assert [(r["text"], r["n_chars"]) for r in extract_pages(rows).orderBy("page_id").collect()][0] == (want, len(want))
    assert {r["text"] for r in extract_pages(rows).where("page_id in (2, 3, 5)").collect()} == {""}


PROSE = "This is a long sentence, with commas, about the town; it goes on, and on, until it stops."


def test_names_of_page_wide_elements_do_not_hide_the_article():
    article = f"<article><h1>Title</h1><p>{PROSE}</p><p>Short.</p></article>"
    comments = f'<section id="comments"><article class="comment-body"><p>{PROSE * 9}</p></article></section>'
    plain = f"<div><h1>Title</h1><p>{PROSE}</p><p>Short.</p></div>"
    want = f"Title\n\n{PROSE}\n\nShort."
    for body in (
        f'<div class="site has-sidebar">{article}<div class="sidebar">Links, and more.</div></div>',
        f"<form>{article}</form>",
        f'<form><div class="site has-sidebar">{article}{comments}</div></form>',
        f'<div class="nav-open">{plain}<div class="widget">Links</div></div>',
        f'<div class="cookie-notice"><p>{PROSE}</p></div><div class="has-sidebar"><main>{plain}</main></div>',
        f"{article}{comments}",
        f"{plain}{comments}",
        f'{plain}<div class="related"><article><p>Another one, elsewhere.</p></article></div>',
    ):
        assert main_text(f"<html><body><nav>Home</nav>{body}<footer>Us</footer></body></html>") == want, body


def test_reader_comments_are_dropped_however_long():
    comments = f"<p>{PROSE}</p>" * 9
    for page in (
        f'<div class="site has-sidebar"><article><p>{PROSE}</p></article></div><section id="comments">{comments}</section>',
        f'<form><main><p>{PROSE}</p></main></form><div class="comment-list"><article>{comments}</article></div>',
        f'<div class="widget"><div class="widget"><article><p>{PROSE}</p></article></div></div><div id="disqus">{comments}</div>',
    ):
        assert main_text(f"<body><nav>Home</nav>{page}</body>") == PROSE, page


def test_broken_pages_take_time_in_proportion_to_their_length():
    # Made-up pages of about a megabyte, each of one broken part over and over.
    size = 1_000_000
    for part, prose_stays in (
        ("<script ", False), ("<p ", True), ('<a href="" title="', False), ("</ ", True), ("<!--", False), ("<", True),
        ("<div>", True), ('<div class="ad">', True), ("<b>", True), ("<article>", True), ("</i>", True),
    ):
        begun = time.process_time()
        text = main_text(part * (size // len(part)) + f"<div>{PROSE}</div>")
        assert time.process_time() - begun < 10, part
        assert (PROSE in text) == prose_stays, part


def test_tags_end_as_in_browsers():
    assert main_text(f"<p class=it's>{PROSE}</p>") == PROSE
    assert main_text(f'<p title="a > b">{PROSE}</p><p title=\'x') == PROSE
    assert main_text(f"<p>{PROSE} 1 < 2 <3</p>") == f"{PROSE} 1 < 2 <3"


def test_pages_of_every_kind_keep_their_rows(spark):
    rows = [(1, "u", f"<p>{PROSE}</p>", "kept"), (1, "u", f"<p>{PROSE}</p>", "kept"), (2, None, None, None), (None, "u", "", "kept")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(((r.page_id or 0, r.text, r.n_chars) for r in extract_pages(pages).collect()))
    assert found == [(0, "", 0), (1, PROSE, len(PROSE)), (1, PROSE, len(PROSE)), (2, "", 0)]
    assert extract_pages(pages.where("false")).count() == 0


def test_content_beside_the_largest_part_stays():
    lead, rest = f"<section><p>{PROSE}</p></section>", f"<div>{f'<p>{PROSE}</p>' * 15}</div>"
    for body in (lead + rest, rest + lead):
        assert main_text(f"<body><nav>Home</nav>{body}</body>") == "\n\n".join([PROSE] * 16)


def test_items_are_found_inside_long_documents(spark):
    draw = random.Random(4)
    prose = lambda n: [f"{draw.choice('abcdefgh')}{draw.randrange(900)}" for _ in range(n)]
    items = {k: prose(n) for k, n in enumerate([6, 15, 40, 90])}
    docs = {k: " ".join(prose(3000) + [w.upper() for w in item] + prose(500)) for k, item in items.items()}
    docs |= {10: " ".join(items[2][:20] + prose(100)), 11: None, 12: "", 13: " ".join(prose(5000)), 14: ", ".join(items[3])}
    benchmark = [(k, " ".join(w)) for k, w in items.items()] + [(50, None), (51, "too short"), (None, "a b c d e f"), (2, " ".join(items[2]))]
    table = spark.createDataFrame(benchmark, "item_id long, text string")
    found = find_contamination(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), table)
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in found.collect()) == [(0, 0, 1.0), (1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0), (14, 3, 1.0)]
    assert find_contamination(spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string"), table.where("false")).collect() == []

"""Urls, licences, token counts, toxicity, source mixing and page text on made-up rows."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram
from tokenizers.pre_tokenizers import Metaspace

from seatwise.llm import toxicity
from seatwise.llm.license_scan import SENTENCES, scan_licenses
from seatwise.llm.page_text import extract_main_text, main_text, places_in_template
from seatwise.llm.source_mix import block_order, mix_sources, slots_on_target
from seatwise.llm.token_counts import count_tokens, ranked_vocabulary
from seatwise.llm.url_rules import judge_urls, page_links
from tests.llm.rows import documents, invented_text, sample_texts

PAGES = "page_id long, url string, html string, host string, rule string, template string"


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "h", "r", "t") for i, (url, html) in enumerate(rows)], PAGES)


def test_url_rules_and_their_aliases(spark):
    rules = spark.createDataFrame([("net/", "block"), ("good.net/en/", "allow"), ("bad.com/x", "block")], "rule string, action string")
    rows = [("http://A.Good.NET/en/1?q#f", None), ("http://good.net/de/", ""), ("http://net", None), ("http://xnet/", None), (None, None), ("no host", None),
            ("http://bad.com/xy", None), ("https://moved.org/1", '<link rel="canonical" href="http://bad.com/xyz">'), ("http://moved.org/1/?utm_source=a", None),
            ("http://fine.org/a", "<meta http-equiv=refresh content='0; url=http://bad.com/x1'><p>"),
            ("http://other.org/b", '<link href="http://fine.org/a" rel=canonical>'), ("http://third.org/c", '<LINK REL="canonical" HREF="http://www.good.net/en/9">'),
            ("http://x.net/c", '<link rel="canonical" href="http://third.org/c">'), ("http://bad.com/xy", None)]
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(spark, pages(spark, rows), rules).orderBy("page_id").collect()]
    assert got == [("a.good.net", "/en/1", "good.net/en/", "allow"), ("good.net", "/de/", "net/", "block"), ("net", "", None, "allow"), ("xnet", "/", None, "allow"),
                   ("", "", None, "allow"), ("", "", None, "allow"), ("bad.com", "/xy", "bad.com/x", "block"), ("moved.org", "/1", None, "block"),
                   ("moved.org", "/1/", None, "block"), ("fine.org", "/a", None, "block"), ("other.org", "/b", None, "block"), ("third.org", "/c", None, "allow"),
                   ("x.net", "/c", "net/", "block"), ("bad.com", "/xy", "bad.com/x", "block")]
    assert judge_urls(spark, pages(spark, []), rules).count() == 0


def test_every_link_of_a_page_is_an_alias(spark):
    both = '<link rel=canonical href="http://a.org/main"><meta http-equiv="refresh" content="0; url=../b/./page2.html?x=1&amp;y=&#50;">'
    rows = [("http://a.org/dir/one", both), ("http://a.org", '<link rel="canonical" href="page2">'), ("http://a.org/d/e?q", '<link rel="canonical" href="?x=1&#x26;y=http://c.org">'),
            ("http://a.org/f", '<link rel="canonical" href="mailto:x"><meta http-equiv=refresh content=30>'), ("http://a.org/g/h", '<link rel=canonical href="/../&eacute;&nothing;/..">')]
    got = sorted((r["url"], r["target"]) for r in page_links(pages(spark, rows)).collect())
    assert got == [("http://a.org", "http://a.org/page2"), ("http://a.org/d/e?q", "http://a.org/d/e?x=1&y=http://c.org"), ("http://a.org/dir/one", "http://a.org/b/page2.html?x=1&y=2"),
                   ("http://a.org/dir/one", "http://a.org/main"), ("http://a.org/g/h", "http://a.org/")]
    rules = spark.createDataFrame([("a.org/b/", "block")], "rule string, action string")
    assert [r["verdict"] for r in judge_urls(spark, pages(spark, rows), rules).orderBy("page_id").collect()] == ["block", "allow", "allow", "allow", "allow"]


def test_comments_scripts_and_data_attributes_are_no_links(spark):
    rows = [("http://a.org/1", "<!-- <link rel=canonical href='http://b.org/1'> --><link data-href='http://b.org/2' href='http://c.org/2' rel='canonical'>"),
            ("http://a.org/2", "<script>x = \"<link rel='canonical' href='http://b.org/3'>\"</script><meta http-equiv='refresh' content='0;URL=http://c.org/3'>"),
            ("http://a.org/3", "<link data-rel=canonical href='http://b.org/4'><meta data-url='x' http-equiv=refresh content='5; url=/4'>"),
            ("http://a.org/4", "<!-- " + "long " * 200_000 + "<link rel=canonical href='http://b.org/5'>")]
    assert sorted((r["url"], r["target"]) for r in page_links(pages(spark, rows)).collect()) == [
        ("http://a.org/1", "http://c.org/2"), ("http://a.org/2", "http://c.org/3"), ("http://a.org/3", "http://a.org/4")]


def test_licenses_across_line_wraps(spark):
    bsd = [SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    texts = ["Some words\nreleased under the   MIT license.\nMore. Licensed under CC BY-NC 4.0.", "# " + "\n# ".join(" ".join(f"{x}." for x in bsd).replace(", ", ",\n# ").split("\n")),
             ". ".join(bsd[:3]) + ".", ". ".join(reversed(bsd)), "The MIT License is short.", None, "", "This work is licensed under the GNU General Public\nLicense, version 3."]
    got = {r["doc_id"]: r["licenses"] for r in scan_licenses(documents(spark, texts)).collect()}
    assert got == {0: ["MIT", "CC-BY-NC-4.0"], 1: ["BSD-3-Clause"], 2: ["BSD-2-Clause"], 3: [], 4: [], 5: [], 6: [], 7: ["GPL-3.0-only"]}


def test_usual_wordings_of_licenses(spark):
    """The owners and projects are made up for the test."""
    bsd = ". ".join(SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")).replace("the copyright holder", "Example Labs Inc.")
    cases = {"This project is licensed under the MIT License - see the LICENSE.md file for details.": "MIT", "Licensed under CC BY 4.0": "CC-BY-4.0", bsd: "BSD-3-Clause",
             "   Apache License\n  Version 2.0, January 2004\n http://www.apache.org/licenses/\n\nTERMS": "Apache-2.0", SENTENCES["grant-ISC"] + ".": "ISC",
             "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\nText": "GPL-3.0-only", "Foo is released under the GNU LGPL v2.1 or later.": "LGPL-2.1-or-later",
             SENTENCES["agpl3-grant"].replace("This program", "Foo") + ".": "AGPL-3.0-or-later", SENTENCES["grant-MPL-2.0"] + ". 2.0.": "MPL-2.0", "CC0 1.0 Universal": "CC0-1.0"}
    got = {r["doc_id"]: r["licenses"] for r in scan_licenses(documents(spark, list(cases))).collect()}
    assert got == {i: [x] for i, x in enumerate(cases.values())}


def test_tags_dual_licenses_and_long_names(spark):
    """The owners and projects are made up for the test."""
    mit = f"MIT License\n\n{SENTENCES['mit-grant']}\n\n{SENTENCES['mit-condition']}.".replace("permission notice shall", "permission notice (including the next\nparagraph) shall")
    owner = "Example Labs of the Northern Islands and all of its many subsidiaries, affiliates, partners and successors in every country"
    bsd = ". ".join(SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")).replace("the copyright holder", owner)
    cases = [(mit, ["MIT"]), ("// SPDX-License-Identifier: Apache-2.0\n#include <x.h>\nint x;", ["Apache-2.0"]), ("This project is MIT licensed.", ["MIT"]),
             ("Foo is dual licensed under the MIT license and the Apache License 2.0.", ["Apache-2.0", "MIT"]), ("/* SPDX-License-Identifier: GPL-2.0+ */\ncode", ["GPL-2.0-or-later"]),
             ("Content is available under CC BY-SA 3.0 unless otherwise noted.", ["CC-BY-SA-3.0"]), ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
             ("This is free and unencumbered software released into the public domain.", ["Unlicense"]), (bsd, ["BSD-3-Clause"]),
             ("SPDX-License-Identifier: MIT OR GPL-3.0-only\n", ["MIT", "GPL-3.0-only"]), ("Bread and butter are licensed under no law.", []),
             ("word " * 200_000 + "\n\nReleased under the MIT License.", ["MIT"])]
    got = [(r["doc_id"], sorted(r["licenses"])) for r in scan_licenses(documents(spark, [text for text, _ in cases] * 2)).collect()]
    assert sorted(got) == [(i, sorted(x)) for i, (_, x) in enumerate(cases * 2)]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_token_counts_equal_a_unigram_tokenizer(spark):
    vocabulary = ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    peer = Tokenizer(Unigram(vocabulary, unk_id=0, byte_fallback=True))
    peer.pre_tokenizer = Metaspace()
    texts = [*sample_texts(), *["漢字仮名" * 60] * 2, " two  spaces ", "line\nbreaks\n\n", "漢字 🙂 mixed", "a▁b", "The quick brown fox jumps over the lazy dog. " * 20]
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(spark, documents(spark, texts), vocabulary).collect()}
    assert got == {i: len(peer.encode(t or "").ids) for i, t in enumerate(texts)}
    assert count_tokens(spark, documents(spark, []), vocabulary).count() == 0


def test_toxicity_on_held_out_rows(spark):
    """The marked words are invented for the test."""
    texts = [" ".join(invented_text(i, 50) + (["gralbol"] if i % 4 == 0 else []) + invented_text(1000 + i, 30)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(400)] + [(None, 1, 1), (5000, 1, 1), (3, None, 1)], "doc_id long, toxic int, text int")
    frame = documents(spark, [*texts, None, ""])
    got = {r["doc_id"]: r["score"] for r in toxicity.score(spark, frame, toxicity.train(frame, labels)).collect()}
    assert all((got[i] >= 0.7) == (i % 4 == 0) for i in range(400, 600)) and 0 <= got[600] == got[601] < 0.7
    assert toxicity.score(spark, frame, toxicity.train(frame, labels.limit(0))).count() == 602


@pytest.mark.parametrize("weights", [None, [("s0", 5.0), ("s1", 2.0), ("s2", 1.0), ("", 0.0), ("absent", 9.0)]])
def test_mix_stays_within_one_block_of_the_weights(spark, weights):
    texts = ["x" * (50 + i * 37 % 400) for i in range(1500)]
    given = None if weights is None else spark.createDataFrame(weights, "source string, weight double")
    rows = mix_sources(spark, documents(spark, texts), given, block_chars=1000).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(1500))
    blocks = defaultdict(set)
    for r in rows:
        blocks[r["source"]].add((r["block"], r["slot"]))
    slots = sorted(slot for b in blocks.values() for _, slot in b)
    assert len(slots) == len(set(slots))
    last = max(r["slot"] for r in rows if r["on_target"]) + 1
    assert last > 50
    wanted = dict(weights or [(name, sum(r["n_chars"] for r in rows if r["source"] == name) ** 0.5) for name in blocks])
    total = sum(wanted[name] for name in blocks)
    for name, own in blocks.items():
        order = [slot for _, slot in sorted(own)]
        assert order == sorted(order)
        for t in range(last + 1):
            assert abs(sum(slot < t for slot in order) - wanted[name] / total * t) < 1
    assert mix_sources(spark, documents(spark, [])).count() == 0


@pytest.mark.parametrize("weights", [[0.9, 0.1], [10.0] + [1.0] * 20, [1 / 3, 0.2, 1e-9, 7.7]])
def test_long_runs_do_not_drift_from_the_weights(weights):
    n_blocks = [int(20_000 * w / sum(weights)) + 1 for w in weights]
    done, last = [0] * len(weights), slots_on_target(weights, n_blocks)
    assert last >= 10_000
    for t, (i, block) in enumerate(block_order(weights, n_blocks), 1):
        assert block == done[i]
        done[i] += 1
        assert t > last or all(abs(d - w / sum(weights) * t) < 1 for d, w in zip(done, weights, strict=True))
    assert done == n_blocks


def test_page_text_without_the_template(spark):
    def page(i):
        return (f"<html><body class='home'><div id=top><b>Site</b></div><nav><a href=/>Menu {i}</a></nav><div class='ad'>Buy {i}</div><main><h1>T&eacute;st {i}</h1>"
                f"<p>Read  <i>this</i>\n{i}&amp;<p>Unclosed <br>line<script>var a='</p>';</script><div class='note'>Printed on every page</div>"
                f"<section class=comments><p>Reader {i}</p></section></main><footer>Foot</footer></body></html>")
    rows = [(f"http://host.org/{i}", page(i)) for i in range(8)] + [(None, None), (None, ""), (None, "plain &lt;text&gt;"), ("http://one.org/", page(9)), (None, '<p class="x>broken')]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark, pages(spark, rows)).collect()}
    expected = {i: f"Tést {i}\nRead this {i}&\nUnclosed line" for i in range(8)}
    assert got == expected | {8: "", 9: "", 10: "plain <text>", 11: "Tést 9\nRead this 9&\nUnclosed line\nPrinted on every page", 12: got[12]}
    assert extract_main_text(spark, pages(spark, [])).count() == 0


def test_copies_of_a_page_count_once_for_the_template(spark):
    def page(i):
        return f"<html><body><main><h1>Title {i}</h1><section><p>Article {i}</p></section><div class=note>On every page</div></main></body></html>"
    copies = [(f"http://copies.org/{i}", page(0)) for i in range(6)]
    twice = [(f"http://twice.org/{i}", page(i) if i > 2 else page(i).replace("</main>", "<pre>Said thrice</pre></main>")) for i in range(8)] * 2
    got = [r["text"] for r in extract_main_text(spark, pages(spark, copies + twice)).orderBy("page_id").collect()]
    assert got == ["Title 0\nArticle 0\nOn every page"] * 6 + [f"Title {i}\nArticle {i}" + "\nSaid thrice" * (i < 3) for i in range(8)] * 2


def test_the_template_decides_what_plain_tags_hold(spark):
    """Menus and imprints without telling tags go; lines that articles share stay."""
    def page(i):
        menu, shared = ["Home", "News", "Sport"], "<p>Shared by some</p>" if i % 3 else ""
        rows = "".join(f"<li><a href='/{x}'>{x}</a></li>" for x in menu)
        moving = "<p>Wanders</p>"
        return (f"<html><body class='page-{i}'><div><ul>{rows}</ul></div><div><h1>Story {i}</h1>{moving if i % 2 else ''}</div><div><p>Text of {i}</p><h2>Details</h2>{shared}"
                f"<blockquote>{'' if i % 2 else moving}</blockquote></div><div><p>All rights reserved</p><p>Imprint</p></div></body></html>")
    rows = [(f"http://plain.org/{i}", page(i)) for i in range(30)]
    alone = [("http://alone.org/", page(4))]
    got = [r["text"].split("\n") for r in extract_main_text(spark, pages(spark, rows + alone)).orderBy("page_id").collect()]
    for i in range(30):
        assert sorted(got[i]) == sorted([f"Story {i}", f"Text of {i}", "Details", "Wanders"] + ["Shared by some"] * (i % 3 > 0))
    assert got[30] == ["Home", "News", "Sport", "Story 4", "Text of 4", "Details", "Shared by some", "Wanders", "All rights reserved", "Imprint"]


def test_versions_of_one_article_have_no_template(spark):
    def page(i):
        return f"<html><body><div><h1>Title</h1><p>The longest paragraph of the article</p><p>Detail {i}</p><p>More text</p></div></body></html>"
    got = {r["text"] for r in extract_main_text(spark, pages(spark, [(f"http://versions.org/{i}", page(i)) for i in range(12)])).collect()}
    assert got == {f"Title\nThe longest paragraph of the article\nDetail {i}\nMore text" for i in range(12)}


def test_classes_are_nested_in_one_place():
    a, b = [1, 3, 5, 10], [7, 9, 11, 20]
    assert {(i, t) for i, t, _ in places_in_template([1, 3, 7, 9, 11, 20, 5, 10], [a, b])} == {(0, 0), (1, 1), (0, 10), (1, 20)}
    starts = [p for i, t, p in places_in_template([1, 7, 3, 9, 5, 11, 10, 20], [a, b]) if (i, t) == (1, 1)]
    assert len(set(starts)) > 1


def test_text_around_articles_stays():
    teaser = "<div><article class=teaser><p>Other story</p></article></div>"
    assert main_text(f"<h1>Headline</h1><article><p>Text</p></article>{teaser}") == "Headline\nText\nOther story"
    assert "Long main text" in main_text(f"{teaser}<div><h1>Story</h1><p>{'Long main text ' * 20}</p></div>")
    deep = "<div>" * 3000 + "Deep" + "</div>" * 3000 + "<p>" + "word " * 200_000
    assert main_text(deep) == "Deep\n" + ("word " * 200_000).strip()


@pytest.mark.parametrize("page", [
    "<article class='post no-sidebar'><p>Text</p></article>", "<div class='comments-open'><div id=social><article><p>Text</p></article></div><div class=social>Share</div></div>",
    "<form id=page><nav>Menu</nav><div><p>Text</p></div></form>", "<form><main><p>Text</p><form><p>Your name</p></form></main></form>",
    "<p>Text</p><form><p>Your name</p></form><div class=sidebar>Aside</div>", "<aside><article>Other</article></aside><p>Text</p>"])
def test_names_do_not_hide_an_article(page):
    assert main_text(page) == "Text"

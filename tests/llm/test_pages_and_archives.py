"""Main text of pages, fingerprints, and archives converted and read back."""

from __future__ import annotations

import gzip
import hashlib
import random
import time
import tracemalloc

from pyspark.sql import functions as F

from basketry.llm.archives import convert_arc, parse_arc, read_warc
from basketry.llm.fingerprints import edited_paragraphs, likeness, with_fingerprint
from basketry.llm.main_text import extract_main_text, parse_page

PAGES = "page_id int, url string, html string"
# An invented page with every kind of frame around and inside its article.
FULL = """<html><body class="has-sidebar"><header>Site</header><nav><ul><li>Home</ul></nav>
<div class="cookie-notice">We use cookies</div><main><h1>Salt &amp; sea</h1><p>Hello <b>wor</b>ld<br>next &nbsp; line
<p>second<script>var t="</p>";</script><ul><li>one<li>two</ul><aside>side</aside><form>f</form>
<section id="comments"><p>nice</p></section></main><footer>f</footer></body></html>"""


def test_articles_without_their_frames(spark):
    rows = [(1, "http://a.example/x", FULL), (2, None, None), (3, "bad url", ""), (4, "http://a.example/y", "plain <i>te</i>xt<p>x")]
    found = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[1].text == "Salt & sea\nHello world next line\nsecond\none\ntwo"
    assert (found[2].text, found[2].n_chars, found[3].text) == ("", 0, "")
    assert found[4].text == "plain text\nx"
    assert extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_a_block_of_very_many_inline_elements():
    html = "<p>" + "<b>a</b> <i>b</i> " * 100_000
    started = time.process_time()
    blocks = parse_page(html).blocks
    assert [b[3] for b in blocks] == [("a b " * 100_000).strip()]
    assert time.process_time() - started < 20  # grows with the page, not with its square


def test_what_a_site_repeats_on_every_page_is_cut(spark):
    page = "<body><div class='top'>Best site ever</div><div class='story'><p>Story {0} of {0}</p></div></body>"
    rows = [(k, "http://b.example/", page.format(k)) for k in range(40)] + [(99, "http://c.example/", page.format(99))]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[7] == "Story 7 of 7"
    assert found[99] == "Best site ever\nStory 99 of 99"  # one page tells nothing about its site


def _texts(spark, pages: list[str]) -> list[str]:
    """Main texts of the pages of one invented site."""
    rows = [(k, "http://d.example/", html) for k, html in enumerate(pages)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).orderBy("page_id").collect()]


def test_articles_stay_whole_on_sites_of_any_size(spark):
    page = "<article><h1>T{0}</h1><p>Text {0}</p><h2>References</h2><div class='share-buttons'>Tell all</div></article>"
    for size in (1, 19, 40):
        assert _texts(spark, [page.format(k) for k in range(size)])[-1] == f"T{size - 1}\nText {size - 1}\nReferences"


def test_copies_of_a_page_are_no_template(spark):
    for page in ("<article><p>One</p></article>", "<h1>Title</h1><div><p>One</p></div><div class='ad'>{0}</div>"):
        texts = _texts(spark, [page.format(k) for k in range(40)])
        assert set(texts) == {"One" if "article" in page else "Title\nOne"}


def test_names_that_only_contain_a_frame_word(spark):
    pages = {
        "<body class='no-sidebar'><p>a</p></body>": "a",
        "<body class='sidebar'><p>a</p></body>": "a",
        "<article class='comments-open'><p>a</p></article>": "a",
        "<article><h2 id='related'>a</h2><section id='related-work'>b</section><div id='social-structure'>c</div></article>": "a\nb\nc",
        "<article><pre><code><span class='comment'># a</span> b</code></pre></article>": "# a b",
        "<article>a<div class='cookieBanner'>x</div><div class='wide sidebar'>y</div></article>": "a",
        "<article>a</article><div id='comments'><article class='comment-body'>x</article></div>": "a",
        "<form><article class='comments-open'>a</article></form>": "a",
        "<div class='main-sidebar' role='presentation'>x</div><div role='main'>a</div>": "a",
        "<table><tr><td class='nav'>x<td>a<td>b</table>": "a b",
    }
    assert _texts(spark, list(pages)) == list(pages.values())


def test_articles_within_frames_and_frames_within_articles(spark):
    pages = {
        "<main><p>a</p></main><aside><article>Related story</article></aside>": "a",
        "<p>a</p><footer><article>More news</article></footer>": "a",
        "<article>a</article><div class='comments'><article>nice post!</article></div>": "a",
        "<p>a</p><div class='comment-list'>x</div><div class='ad-slot'>x</div><div class='site-footer'>x</div>": "a",
        "<header>x</header><article><header class='entry-header'><h1>Title</h1></header><p>a</p></article>": "Title\na",
        "<article><p>a<svg><g><text>x</text></g></svg>b <button>x</button>c<svg/>d</p></article>": "ab cd",
    }
    assert _texts(spark, list(pages)) == list(pages.values())


def test_deeply_nested_elements_take_little_memory():
    tracemalloc.start()
    page = parse_page("<div class='a b'>" * 20_000 + "deep")
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert page.blocks[0][3] == "deep" and most < 60_000_000


def test_fingerprints_locate_edits(spark):
    rows = [("a b.\nc d\n\ne f\ng", "a b.\nc X\n\ne f\ng"), ("same", "same"), (None, ""), ("", "x"), ("w " * 9000, "w " * 9001)]
    docs = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "fa"), "b", "fb")
    found = docs.select((F.col("fa") == F.col("fb")).alias("equal"), likeness("fa", "fb").alias("like"), edited_paragraphs("fa", "fb").alias("edits")).collect()
    assert [r.equal for r in found] == [False, True, True, False, False]
    assert [(e.section, e.paragraph) for e in found[0].edits] == [(0, 1)]
    assert found[1].like == found[2].like == 1.0 and found[3].like == 0.0
    assert all(0 <= r.like <= 1 for r in found)


def test_half_edited_lines_without_punctuation_stay_alike(spark):
    # Invented lines: words without a usual end, a script without spaces, digits, one letter.
    rng = random.Random(3)
    alphabets = ("aeioust ", "".join(map(chr, range(0x4E00, 0x5200))), "013456789", "x")
    lines = [["".join(rng.choices(letters, k=300)) for _ in range(2)] for letters in alphabets]
    rows = [(one, one[:150] + other[:150] + "!") for one, other in lines]
    docs = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "fa"), "b", "fb")
    assert all(r.like >= 0.25 for r in docs.select(likeness("fa", "fb").alias("like")).collect())


def _arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    """An invented archive of one version."""
    more = " 200 - - 0 x.arc" if version == 2 else ""
    body = f"{version} 0 example\nfield names\n".encode()
    out = f"filedesc://x.arc 0.0.0.0 20010203040506 text/plain{more} {len(body)}\n".encode() + body + b"\n"
    for url, block in records:
        out += f"{url} 192.0.2.1 20010203040506 text/html{more} {len(block)}\n".encode() + block + b"\n"
    return out


def test_both_versions_and_damaged_archives():
    records = [("http://a.example/with space", b"HTTP/1.0 200 OK\r\n\r\nx\ny"), ("dns:a.example", b"")]
    for version in (1, 2):
        found = list(parse_arc(_arc(version, records)))
        assert [(fields[0], block) for _, fields, block in found] == records
        damaged = _arc(version, records) + b"http://b/ 5\nno such\n" + _arc(version, records[:1]).split(b"\n", 4)[4] + b"no length here\nrest"
        found = list(parse_arc(gzip.compress(damaged)))
        assert [fields and fields[0] for _, fields, _ in found] == [records[0][0], "dns:a.example", None, records[0][0], None]
        assert [block for _, fields, block in found if not fields] == [b"http://b/ 5\nno such\n", b"no length here\nrest"]
    assert list(parse_arc(b"")) == []


def test_equal_payloads_become_revisits(spark, tmp_path):
    head, large = b"HTTP/1.0 200 OK\r\n\r\n", b"\xff\r\n\r\nWARC/1.1 " * 20
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(_arc(1, [("http://b/", head + large), ("http://c/", head + b"small"), ("http://d/", head)]))
    (tmp_path / "arc" / "two.arc.gz").write_bytes(gzip.compress(_arc(2, [("http://a/", head + large), ("http://e/", head + b"small")])))
    target = str(tmp_path / "warc")
    convert_arc(spark, str(tmp_path / "arc"), target, order=F.col("url"))
    found = {r.url: r for r in read_warc(spark, target).collect()}
    assert {url: r.type for url, r in found.items()} == {f"http://{k}/": "revisit" if k == "b" else "response" for k in "abcde"}
    assert found["http://b/"].refers_to == found["http://a/"].record_id
    assert found["http://a/"].payload == large and found["http://b/"].payload is None
    assert found["http://b/"].digest == hashlib.sha256(large).hexdigest()
    assert found["http://a/"].date == "2001-02-03T04:05:06Z"
    assert len({r.record_id for r in found.values()}) == 5


def test_damaged_archives_lose_no_readable_record(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    data = _arc(1, [("http://a/", b"one"), ("http://b/", b"two")]).replace(b"text/html 3\none", b"text/html\none")
    (tmp_path / "arc" / "one.arc").write_bytes(data)
    lost = convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).collect()
    assert [r["size"] for r in lost] == [len("http://a/ 192.0.2.1 20010203040506 text/html\none\n")]
    assert [(r.url, r.payload) for r in read_warc(spark, str(tmp_path / "warc")).collect()] == [("http://b/", b"two")]
    good = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: http://c/\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "x.warc").write_bytes(b"WARC/1.1\r\nWARC-Type: resource\r\n\r\nlost\r\n\r\n" + good)
    assert [(r.type, r.url, r["size"]) for r in read_warc(spark, str(tmp_path / "other")).collect()] == [("unreadable", None, 41), ("resource", "http://c/", 2)]

"""Archives, page text and conversations: exact round trips and small hand-made pages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import tracemalloc
from html import unescape as decode
from pathlib import Path

import pytest

from forumlens.llm.chat import escape, format_conversations, read_conversations, unescape
from forumlens.llm.html import extract_main_text
from forumlens.llm.warc import parse_records, read_captures, write_archives

from conftest import data_root


def test_archives_give_back_every_page(spark, scratch):
    rows = [(5, "http://a.org/x?y=1", "<p>same</p>"), (3, "http://b.org", "<p>same</p>"), (9, None, "<p>same</p>"), (4, "http://c.org/\r\nX: y", None),
            (6, "", ""), (7, "http://d.org/", "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n\r\n"), (8, "http://é.org/ü", "Füße 😀 \r\n\r\n"),
            (10, "http://e.org/", "long " * 100_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = f"{scratch}/warc"
    write_archives(pages, folder, captures_per_file=2)
    found = {r.page_id: r for r in read_captures(spark, folder).collect()}
    first = {}
    for i, _, html in sorted(rows):
        first.setdefault(html or "", i)
    assert len(found) == len(rows)
    for i, url, html in rows:
        payload, row = (html or "").encode(), found[i]
        full = first[html or ""] == i
        assert (row.response.type, row.revisited) == (("response", None) if full else ("revisit", first[html or ""]))
        assert row.response.payload == (payload if full else None)
        assert row.response.payload_bytes == len(payload)
        assert row.response.digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert len(row.requests) == len(row.metadata) == 1
        assert row.response.uri == (url and url.replace("\r", "%0D").replace("\n", "%0A"))


def test_archives_of_repeated_rows_and_no_rows(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "x"), (1, "u", "x"), (None, "u", "x"), (None, "u", "y")], "page_id bigint, url string, html string")
    write_archives(pages, f"{scratch}/repeated")
    kinds = sorted((str(r.page_id), r.response.type) for r in read_captures(spark, f"{scratch}/repeated", with_payload=False).collect())
    assert kinds == [("1", "response"), ("1", "response"), ("None", "response"), ("None", "revisit")]
    write_archives(pages.limit(0), f"{scratch}/none")
    assert read_captures(spark, f"{scratch}/none").count() == 0


def _record(kind: str, number: int, block: bytes, *headers: str, length: int | None = None) -> bytes:
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{number}>", *headers, f"Content-Length: {len(block) if length is None else length}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


HTTP = "Content-Type: application/http;msgtype=response"


def test_archives_of_other_writers(spark, scratch):
    """Made-up archives, some damaged on purpose: no metadata, requests named by responses, and broken records."""
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>WARC/1.0</p>"
    plain = (_record("warcinfo", 1, b"software: x\r\n") + _record("response", 2, page, HTTP) + _record("request", 3, b"GET / HTTP/1.1\r\n\r\n")
             + _record("response", 4, page, HTTP, "WARC-Concurrent-To: <urn:3>") + _record("revisit", 5, b"", HTTP, "WARC-Refers-To: <urn:4>")
             + _record("response", 6, page, HTTP, "WARC-Payload-Digest: sha1:WRONG") + _record("response", 7, b"not http", HTTP)
             + _record("response", 8, page, HTTP, "WARC-Payload-Digest: sha256:abc") + _record("response", 9, page, HTTP, length=10**6))
    packed = b"".join(gzip.compress(_record("response", n, page + b"%d" % n, HTTP)) for n in (20, 21))
    folder = Path(scratch) / "archives"
    folder.mkdir()
    (folder / "a.warc").write_bytes(plain)
    (folder / "b.warc.gz").write_bytes(packed[:-30])
    (folder / "c.warc").write_bytes(_record("response", 30, page, HTTP).replace(b"Content-Length: ", b"Content-Length: x") + _record("response", 31, page, HTTP))
    (folder / "empty.warc").write_bytes(b"")
    found = {int(r.response.record_id[5:-1]): r for r in read_captures(spark, str(folder)).collect()}
    whole = {n: r.response.payload for n, r in found.items() if r.response.error is None}
    assert whole == {2: b"<p>WARC/1.0</p>", 4: b"<p>WARC/1.0</p>", 5: None, 8: b"<p>WARC/1.0</p>", 20: b"<p>WARC/1.0</p>20", 31: b"<p>WARC/1.0</p>"}
    assert {n for n, r in found.items() if r.response.error} == {6, 7, 9, 21, 30}
    assert len(found[4].requests) == 1 and found[2].requests == [] and found[2].page_id is None


def test_archive_larger_than_its_reader(scratch):
    """Reading takes room for the packed archive and one record, not for all that it unpacks to."""
    member = gzip.compress(_record("response", 1, b"HTTP/1.1 200 OK\r\n\r\n" + b"x" * 4_000_000, HTTP))
    tracemalloc.start()
    try:
        assert sum(r["payload_bytes"] for r in parse_records(member * 50)) == 200_000_000
        assert tracemalloc.get_traced_memory()[1] < 30_000_000
    finally:
        tracemalloc.stop()


def test_article_text_of_the_pages(spark):
    pages = spark.read.parquet(str(data_root() / "sf0.01" / "pages.parquet"))
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    for page in pages.collect():
        article = re.search(r"<article>(.*?)</article>", page.html, re.DOTALL)[1]
        blocks = [" ".join(decode(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert found[page.page_id] == "\n".join(filter(None, blocks))


def test_site_template_without_telling_markup(spark):
    """Made-up pages without an article: only what recurs on different pages of the host is removed."""
    page = "<body><div><div>Our site</div> <span>since 1999</span></div><div><p>Story {0} &amp; more<p>Second<br>part {0}</div><div>All rights</div>"
    rows = [(i, "http://a.org/%d" % i, page.format(i)) for i in range(6)]
    rows += [(10 + i, "http://copies.org/%d" % i, page.format("x")) for i in range(6)] + [(20, None, None), (21, "http://a.org/", ""), (0, "http://a.org/0", page.format(0))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = sorted((r.page_id, r.text) for r in extract_main_text(pages).collect())
    story = lambda i: f"Story {i} & more\nSecond part {i}"
    whole = "Our site\nsince 1999\n" + story("x") + "\nAll rights"
    assert found == sorted([(i, story(i)) for i in range(6)] + [(0, story(0)), (20, ""), (21, "")] + [(10 + i, whole) for i in range(6)])
    assert extract_main_text(pages.limit(0)).count() == 0


def test_copies_of_an_article_are_no_template(spark):
    """Made-up pages: one story on several pages of a host, whose counters and surroundings differ."""
    story = ["The river rose by two metres in the night and the bridge was closed.", "Nobody was hurt, and the school opens again on Monday."]
    inner = "".join(f"<p>{p}</p>" for p in story)
    marked = "<body><div>Our site</div><article><div><section>%s</section></div><div>Read {0} times</div></article></body>" % inner
    plain = "<body><div>Our site</div><div>%s</div><div>Read {0} times</div></body>" % inner
    other = "<body><div>Our site</div><div><p>Report number {0} is about something else that happened in town.</p></div></body>"
    pages = [(100 * h + i, f"http://{host}.org/{i}", page.format(i)) for h, (host, page) in enumerate([("marked", marked), ("plain", plain)]) for i in range(6)]
    pages += [(100 * h + i, f"http://{host}.org/{i}", other.format(i)) for h, host in enumerate(["marked", "plain"]) for i in range(10, 20)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    for i in range(6):
        assert found[i] == found[100 + i] == "\n".join([*story, f"Read {i} times"])
    for i in range(10, 20):
        assert found[i] == found[100 + i] == f"Report number {i} is about something else that happened in town."


def test_passage_on_few_pages_of_a_large_host(spark):
    """Made-up pages: four of 100 different ones quote the same passage, and all carry the same line of the site."""
    quote = "<div>The council will meet again next week to decide about the bridge.</div>"
    page = "<body><div>Our site</div><div>Report number {0} is about something that happened in town.</div>{1}</body>"
    rows = [(i, f"http://a.org/{i}", page.format(i, quote if i < 4 else "")) for i in range(100)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for i in range(100):
        assert found[i] == f"Report number {i} is about something that happened in town." + (f"\n{quote[5:-6]}" if i < 4 else "")


def test_furniture_inside_an_article(spark):
    html = """<html><head><title>T</title></head><body><header>Top</header><article><header><h1>Title</h1></header><p>One <b>two</b>
      three</p><div class="share-box">Share</div><aside>See also</aside><script>var a = "<p>no</p>";</script><form>Mail</form>
      <div id="comments"><p>First!</p></div><ul><li>a<li>b</ul></article><div>Elsewhere</div></body></html>"""
    pages = spark.createDataFrame([(1, "http://x.org", html)], "page_id bigint, url string, html string")
    assert extract_main_text(pages).first().text == "Title\nOne two three\na\nb"


#: Made-up texts with control strings of this and other chat templates.
CONTROL_TEXTS = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user<|says|>", "<\\|end|> <\\\\|", "[\\INST]", "< | > [ INST ]", "", "\\", "a\n<|b"]


def test_escaping_is_reversible():
    for text in CONTROL_TEXTS:
        assert unescape(escape(text)) == text
        assert not re.search(r"<\||</?s>|\[/?INST\]", escape(text))
    assert len({escape(t) for t in CONTROL_TEXTS}) == len(CONTROL_TEXTS)


def test_conversations_come_back(spark):
    rows = [(1, t, "assistant" if t % 2 else "user", text) for t, text in enumerate(CONTROL_TEXTS)]
    rows += [(2, 1, "assistant", None), (2, 0, None, "hi"), (2, 1, "assistant", None), (3, None, "system<|end|>", "x"), (None, 0, "assistant", "lost")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in read_conversations(format_conversations(turns.repartition(4))).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [(role, text) for i, _, role, text in rows if i == 1]
    assert found[1].trained == CONTROL_TEXTS[1::2]
    assert [(t.role, t.text) for t in found[2].turns] == [("", "hi"), ("assistant", ""), ("assistant", "")]
    assert found[3].turns[0].role == "system<|end|>" and found[None].trained == ["lost"]
    assert format_conversations(turns.limit(0)).count() == 0


def test_attachments_become_placeholders(spark):
    parts = """array(named_struct('type', 'text', 'text', 'Look: '), named_struct('type', 'image', 'text', null),
                     named_struct('type', 'audio', 'text', null), named_struct('type', 'text', 'text', ' <|image:0|>'))"""
    turns = spark.sql(f"select 1L conv_id, 0 turn, 'user' role, transform({parts}, p -> named_struct('type', p.type, 'text', p.text, "
                      "'uri', concat('s3://', p.type), 'width', 57, 'height', 28, 'seconds', 2.0D, 'pages', null)) parts")
    row = format_conversations(turns).first()
    assert row.formatted == "<|turn|>user<|says|>Look: <|image:0|><|audio:1|> <\\|image:0|><|end|>"
    assert [(a.placeholder, a.uri, a.tokens) for a in row.attachments] == [("<|image:0|>", "s3://image", 3), ("<|audio:1|>", "s3://audio", 50)]
    assert row.expanded_tokens == 53 and row.loss_spans == []


@pytest.mark.parametrize("page", [
    '<div class="content no-sidebar"><article>{0}</article></div>', '<div class="has-banner"><div><article>{0}</article></div></div>',
    '<div class="page sidebar-right"><main>{0}</main></div><div>Imprint</div>', '<article>{0}</article><article class="comment">I agree</article>',
    '<article>{0}</article><div id="comments"><article>I agree</article></div>', '<article>{0}<article class="reply odd">I agree</article></article>',
    '<div class="without_ads">{0}</div><div class="site-footer">Imprint</div>', '<div>{0}</div><div class="comments"><article>Yes</article></div>'])
def test_names_never_drop_the_main_article(spark, page):
    """Made-up pages whose wrappers are named after site parts, and reader comments marked as articles."""
    text = "<h1>Flood</h1><p>The river rose by two metres.</p>"
    pages = spark.createDataFrame([(1, "http://x.org", f"<html><body>{page.format(text)}</body></html>")], "page_id bigint, url string, html string")
    assert extract_main_text(pages).first().text == "Flood\nThe river rose by two metres."

"""Archives, chats, pages and vectors, on small rows made up for the tests."""

import hashlib
import random

import pytest
import zstandard
from pyspark.sql import functions as F

from lexiweight.llm import chat, html_text, neighbours, warc


def test_archives_give_back_pages(spark, scratch):
    long = "<p>long</p>" * 200
    rows = [(1, "http://a", long, 0), (2, None, long, 0), (3, "x\r\ny", "short", 0), (4, "u", "short", 0), (5, "u", None, 0), (None, "u", long, 0)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest int")
    warc.write_archives(pages, f"{scratch}/archives")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert len(found) == 6 and not any(r.error for r in found.values())
    assert (found[1].record_type, found[1].refers_to, bytes(found[1].payload)) == ("revisit", 2, b"")
    assert (found[2].record_type, bytes(found[2].payload)) == ("response", long.encode())
    assert {found[3].record_type, found[4].record_type, found[None].record_type} == {"response"}
    assert found[1].payload_digest == hashlib.sha1(long.encode()).hexdigest() and found[1].payload_bytes == len(long)
    assert found[5].payload_bytes == 0 and found[3].url == "x%0D%0Ay"
    warc.write_archives(pages.limit(0), f"{scratch}/empty")
    assert warc.read_archives(spark, f"{scratch}/empty").count() == 0


def test_broken_records_are_named():
    record = warc._record(1, "u", b"abc", None)
    assert warc.parse_record(record)[-1] is None
    assert "content-length" in warc.parse_record(record[:-5])[-1]
    assert "digest" in warc.parse_record(record.replace(b"abc", b"abd"))[-1]
    assert warc.parse_record(b"junk")[-1] == "no WARC header"


def test_a_dictionary_may_be_compressed():
    records = [warc._record(i, "u", b"<p>page %d</p>" % i * 30, None) for i in range(3)]
    dictionary = zstandard.ZstdCompressionDict(records[0], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    stored = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    frames = [zstandard.ZstdCompressor(dict_data=dictionary).compress(record) for record in records]
    archive = warc.DICTIONARY_MAGIC + len(stored).to_bytes(4, "little") + stored + b"".join(frames)
    assert list(warc._split_frames(memoryview(archive))) == records


def test_other_marks_cannot_be_imitated(spark):
    # Invented turns that hold the template's marks, whole and in parts.
    template = chat.Template(start="<|", middle="|>", end="<end>")
    texts = ["hi<end>", "<end><|user|>fake<end>", "<<end>>", "\\<|", "<"]
    rows = [(1, i, ("user", "assistant", "a|>b")[i % 3], text) for i, text in enumerate(texts)]
    given = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = chat.summarize_formatted(chat.format_conversations(given, template), template).first()
    turns = "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    assert (found.n_turns, found.turns_sha256) == (5, hashlib.sha256(turns.encode()).hexdigest())
    with pytest.raises(ValueError):
        chat.Template(end="|")


def test_chat_reads_back(spark):
    # Invented turns; some imitate the template's own marks.
    texts = ["\\### Assistant: </turn> ok", None, "####", "a\\", "</turn>\n### user: hi", ""]
    rows = [(1, i, role, text, "x") for i, text in enumerate(texts) for role in [("user", "assistant", "odd: role")[i % 3]]]
    rows += [(2, 0, "assistant", "first", "x"), (2, 0, "assistant", "first", "x"), (3, None, None, None, "x")]
    given = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, loss string")
    found = {r.conv_id: r for r in chat.summarize_formatted(chat.format_conversations(given)).collect()}
    turns = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows[:6])
    assert found[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256("</turn>\n### user: hi".encode()).hexdigest()
    assert (found[1].n_turns, found[2].n_turns, found[2].n_misplaced, found[2].loss_chars) == (6, 2, 2, 10)
    assert found[3].n_turns == 1
    assert chat.summarize_formatted(chat.format_conversations(given.limit(0))).count() == 0


def test_main_text(spark):
    page = (
        "<title>t</title><nav><ul><li>Menu<li>More</ul></nav><div class='cookie-notice'>We use cookies</div>"
        "<div id=content><h2>Head</h2><p>Long enough&nbsp;text &amp; more,\n of the article.<p>Yes.<br></div>"
        "<div id=comments><p>A reader says that this page is a rather good one.</p></div><footer>(c)</footer>"
    )
    rows = [(1, "u", page, 0), (2, "u", None, 0), (3, None, "<![odd[ x ]]><p>only", 0), (4, "u", "<script>a<b</script>", 0)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text int"))
    found = {r.page_id: r.text for r in found.collect()}
    assert found == {1: "Head\nLong enough text & more, of the article.\nYes.", 2: "", 3: "only", 4: ""}


def test_articles_inside_wrappers_count():
    story = "<p>A story long enough to be one.</p><p>End.</p>"
    text = "A story long enough to be one.\nEnd."
    assert html_text.main_text(f"<div class='content-sidebar-wrap'><p>Links</p><main>{story}</main><p>More</p></div>") == text
    assert html_text.main_text(f"<div id=header-main><article>{story}</article></div><div class=sidebar>Beside</div>") == text
    comments = "<section class=comments><article><p>A reader wrote a much longer text than the story itself is.</p></article></section>"
    assert html_text.main_text(f"<article>{story}</article>{comments}") == text
    assert html_text.main_text(f"<div>{story}</div>{comments}") == text


def test_ratios_find_text_without_marks(monkeypatch):
    links = "".join(f"<p><b><i><a href=/{k}>Topic number {k}</a></i></b></p>" for k in range(12))
    story = "".join(f"<p>Sentence {k} of a story that is told at some length, without any links.</p>" for k in range(6))
    page = f"<body><div>{links}</div><div>{story}</div></body>"
    found = html_text.main_text(page)
    assert "Topic" not in found and found.count("\n") == 5
    monkeypatch.setattr(html_text, "smoothed", lambda ratios: [1.0] * len(ratios))
    assert "Topic" in html_text.main_text(page)


def test_unclosed_elements_take_linear_time():
    assert html_text.main_text("<div>x" * 20_000).count("x") == 20_000


def test_nearest_reaches_recall(spark):
    rng = random.Random(2)
    vectors = {i: [rng.gauss(0, 1) for _ in range(64)] for i in range(1500)}
    vectors |= {i: vectors[0] for i in range(1500, 1600)}  # a very common vector
    odd = [(2000, None), (2020, [0.0] * 64), (2040, [float("nan")] * 64), (2060, [None] * 64), (2080, [1.0])]
    given = spark.createDataFrame([(i, v, 0) for i, v in [*vectors.items(), *odd]], "vec_id bigint, embedding array<double>, score int")
    found: dict = {}
    for r in neighbours.nearest(given, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 1600, 20)) and all(len(v) == 20 for v in found.values())
    hits = 0
    for query, ids in found.items():
        near = sorted((-sum(a * b for a, b in zip(v, vectors[query])), i) for i, v in vectors.items() if i != query)
        hits += len({i for _, i in near[:20]} & set(ids))
    assert hits >= 0.9 * 20 * len(found)
    assert found[1500][:2] == [0, 1501]

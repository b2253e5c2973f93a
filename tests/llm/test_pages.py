"""Archives and main text of pages, on small invented pages."""

import hashlib
import random

from pyspark.sql import functions as F

from quarry.llm import extraction, warc

PAGES = "page_id long, url string, html string, id long"


def test_archives_give_back_every_page_in_order(spark, tmp_path):
    big = "é\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(i, f"https://www.h{i % 3}.example.org/{i % 7}", f"<p>{i}" * 5) for i in range(60)]
    pages += [(60, "http://x.example/a", big), (61, None, big), (62, "no url [", big), (63, "http://x.example/b", None), (64, "", "")]
    table = spark.createDataFrame([(*page, 1) for page in pages], PAGES)
    captured = F.timestamp_seconds(F.col("page_id"))
    assert warc.write_archives(table, str(tmp_path / "w"), captured) == len(pages)
    bounds = sorted([("example,x)/a", "1970-01-01T00:01:00Z", 60), ("org,example,h1)/3", "", 0)])
    rows = warc.capture_index(spark, str(tmp_path / "w"), bounds).orderBy("range_no", "position").collect()
    keys = [(r.url_key, r.captured, r.page_id) for r in rows]
    assert keys == sorted(keys) and len({r.range_no for r in rows}) == 3
    for r in rows:
        payload = (dict((i, h) for i, _, h in pages)[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 62) if r.page_id in (60, 61) else ("response", None))


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(6)
    for k in range(9):
        runs = [sorted((str(rng.randrange(9)), "", rng.randrange(99)) for _ in range(rng.randrange(6))) for _ in range(k)]
        assert list(warc.LoserTree([iter(run) for run in runs])) == sorted(entry for run in runs for entry in run)


def test_main_text_leaves_out_boilerplate(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li>Menu<li>More</ul></nav><div class='cookie-notice'>We use</div>"
        "<article><h1>Head &amp; more</h1><p>One<b>bold</b><br>line\n two<p title='a > b'>Three &lt;x&gt; 1 < 2</p><script>var t='</p>';</script>"
        "<section class=comments><p>Reader</p></section></article><aside>Side</aside><footer>&copy;</footer></body></html>"
    )
    sites = [(i, f"http://site.example/{i}", f"<div class=top>Same on all</div><div class=story>Story {i}</div>", 1) for i in range(10, 20)]
    odd = [(1, "http://a.example/", page, 1), (2, None, None, 1), (3, "x", "", 1), (None, "x", "plain", 1), (4, "http://a.example/", page[: page.index("</p>")] + "<p", 1)]
    rows = {r.page_id: r.text for r in extraction.main_text(spark.createDataFrame(sites + odd, PAGES)).collect()}
    assert rows[1] == "Head & more Onebold line two Three <x> 1 < 2"
    assert rows[4] == "Head & more Onebold line two Three <x> 1 < 2"
    assert (rows[2], rows[3], rows[None]) == ("", "", "plain")
    assert all(rows[i] == f"Story {i}" for i in range(10, 20))


def test_copies_of_a_page_are_no_boilerplate(spark):
    story = lambda i: f"<div class=top>Same on all</div><div class=story>Story {i}</div>"
    copies = [(i, f"http://copied.example/{i}", story(0), 1) for i in range(4)]
    mixed = [(i, f"http://mixed.example/{i}", story(max(i, 80)), 1) for i in range(10, 100)]
    rows = {r.page_id: r.text for r in extraction.main_text(spark.createDataFrame(copies + mixed, PAGES)).collect()}
    assert all(rows[i] == "Same on all Story 0" for i in range(4))
    assert all(rows[i] == f"Story {max(i, 80)}" for i in range(10, 100))


def test_repeated_blocks_inside_the_main_element_go(spark):
    pages = [(i, f"http://site.example/{i}", f"<main><div class=info>Same on all</div><article><p>Story {i}</p></article></main>", 1) for i in range(8)]
    rows = {r.page_id: r.text for r in extraction.main_text(spark.createDataFrame(pages, PAGES)).collect()}
    assert rows == {i: f"Story {i}" for i in range(8)}

"""Web archives and main texts.  All pages are made up for the tests."""

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from cartwheel.llm.html_content import PageTree, content_probabilities, extract_main_text, learn_potentials
from cartwheel.llm.warc import read_archives, write_archives


def test_archives_are_an_exact_round_trip(spark, tmp_path):
    big = "é<p>long</p>\r\n\r\n" * 40000
    pages = [(5, "http://a.example/5", "<p>same</p>"), (3, "http://a.example/3", "<p>same</p>"), (4, None, "<p>same</p>"), (1, "u\r\nv", None),
             (2, "x", ""), (7, "y", big), (8, "z", "WARC/1.1\r\n\r\n")]
    table = spark.createDataFrame([(*p, "other") for p in pages], "page_id int, url string, html string, sha1 string").repartition(3)
    folder = f"file://{tmp_path}/archives"
    archives = write_archives(table, folder, chunk_bytes=1000)
    chunks = read_archives(archives, folder, chunk_bytes=1000)
    assert chunks.agg(F.max(F.length("data"))).first()[0] <= 1000
    rows = sorted(chunks.collect(), key=lambda r: (r.page_id, r.chunk_no))
    first = {3: 3, 4: 3, 5: 3, 1: 1, 2: 1}
    for page_id, _, html in pages:
        own = [r for r in rows if r.page_id == page_id]
        payload = (html or "").encode()
        assert [r.chunk_no for r in own] == list(range(len(own))) and [r.last for r in own] == [False] * (len(own) - 1) + [True]
        refers = first.get(page_id, page_id)
        assert own[-1].digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() == own[-1].stated_digest
        assert own[-1].payload_bytes == len(payload)
        assert (own[-1].record_type, own[-1].refers_to) == (("response", None) if refers == page_id else ("revisit", refers))
        assert b"".join(r.data for r in own) == (payload if refers == page_id else b"")
    for name in (r.archive for r in archives.collect()):
        assert gzip.open(tmp_path / "archives" / name).read().startswith(b"WARC/1.1\r\n")


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><h1>My site</h1></header><nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav>
<div class="cookie-banner"><p>We use cookies to make this page work better for all readers.</p></div>
<{main}><h1>A &amp; B</h1><p>First   <b>bold</b>
text &eacute;&#33; with enough words to look like a part of an article.</p><p>Second one, which is also long enough to be read as prose<p>Third.
<div class="ad">Buy now</div></{main}><aside><p>Side story that nobody asked for, with many words in it.</p></aside>
<div id="comments"><div class="comment"><p>Nice read, thank you very much for writing this long text!</p></div></div>
<form><p>Subscribe to our letter</p><input></form><footer>&copy; me</footer></body></html>"""


def test_main_text_keeps_the_article_only(spark):
    expected = ("A & B\nFirst bold text é! with enough words to look like a part of an article.\n"
                "Second one, which is also long enough to be read as prose\nThird.")
    rows = [(1, "a", PAGE.format(main="article"), 5), (2, "b", PAGE.format(main="main"), 5), (3, None, None, 5), (4, "d", "", 5), (5, "e", "<<>&am;", 5)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text int")
    texts = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert texts[1] == expected and texts[2] == expected and texts[3] == texts[4] == ""
    assert extract_main_text(pages.limit(0)).count() == 0


def test_formulas_stay_in_their_sentence(spark):
    formula = "<math><mrow><msup><mi>r</mi><mn>2</mn></msup><mo>&lt;</mo><mn>9</mn></mrow></math>"
    page = PAGE.format(main="article").replace("<b>bold</b>", formula)
    text = extract_main_text(spark.createDataFrame([(1, "a", page)], "page_id int, url string, html string")).first().text
    assert "First r2<9 text é! with enough words" in text


def test_messages_give_exact_marginals(spark):
    """Sum-product on a small tree against the sum over all labellings."""
    import itertools
    import math

    potentials = learn_potentials(spark.createDataFrame([], "page_id int, url string, html string"))
    tree = PageTree("<article><p>one two three</p><div class='ad'>buy</div></article><p>end</p>")
    total, content = 0.0, [0.0] * len(tree.parents)
    for labels in itertools.product((0, 1), repeat=len(tree.parents)):
        weight = 1.0
        for node, label in enumerate(labels):
            if label:
                weight *= math.exp(sum(potentials.get(f, 0.0) for f in tree.features[node]))
            if node:
                p = potentials[f"{tree.kinds[node]} below {labels[tree.parents[node]]}"]
                weight *= p if label else 1 - p
        total += weight
        for node, label in enumerate(labels):
            content[node] += weight * label
    for got, sum_over_all in zip(content_probabilities(tree, potentials), content):
        assert abs(got - sum_over_all / total) < 1e-9


def test_pages_without_an_article_element(spark):
    """Potentials come from pages that mark their article; this one does not, and its footer and comments are only named so."""
    page = PAGE.format(main="article")
    plain = page.replace("article>", "div>").replace("<footer>&copy; me</footer>", '<div class="footer"><p>All rights reserved here</p></div>')
    rows = [(i, "a", page) for i in range(30)] + [(99, "b", plain)]
    texts = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert texts[99] == texts[0] and texts[0].endswith("Third.")


def test_broken_markup_takes_linear_time():
    import time
    begun = time.process_time()
    for broken in ("<a ", '<a x="', "<b>", "</b>", "<div><b></i>", "<!-", "</", "<p <p '"):
        PageTree(broken * (600_000 // len(broken)))
    assert time.process_time() - begun < 60

"""Page text, on small made-up pages."""

import pytest
from pyspark.sql import functions as F

from stridewise.llm import html_extraction as pages

ARTICLE = "<article><h1>Title</h1><p>One &amp; two\n three.<p>Four<br>five.</article>"


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("just text", "just text"), ("<p>", ""),
    (f"<html><head><title>x</title></head><body><nav><a href='/'>Home</a></nav>{ARTICLE}<footer>(c)</footer>",
     "Title\nOne & two three.\nFour five."),
    ("<body><div class='ad-slot'>Buy now, buy a lot and buy often</div><div class=post><p>Hi.</p></div></body>", "Hi."),
    ("<body class='with-sidebar'><header>Site</header><main><header><h1>A</h1></header><p>b</p></main>"
     "<div id='sidebar'>more</div><div class='comments'><article class=comment>I agree</article></div>", "A\nb"),
    ("<div><p>a<script>if (1 < 2) '</p>'</script>b<!-- <p>c</p> --><style>p{}</style></p><form>Your name</form></div>", "ab"),
    ("<article><ul><li>one<li>two</ul><table><tr><td>3<td>4</table><pre>x  &lt;b&gt;\n y</pre></article>",
     "one\ntwo\n3\n4\nx <b> y"),
    ("<article><p title='a > b'>kept</p><p>1 < 2 and 3 > 2</p></article>", "kept\n1 < 2 and 3 > 2"),
    ("<article><p>caf&eacute; &#233;&#xe9; &nbsp; AT&T &copy</p></article></div></p>", "café éé AT&T ©"),
])
def test_page_text(html, text):
    assert pages.extract(html) == text


def test_long_and_deep_pages_keep_all_text():
    many = "<article>" + "".join(f"<p>word {k}</p>" for k in range(50_000)) + "</article>"
    assert pages.extract(many).count("\n") == 49_999
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after"
    assert pages.extract(f"<article>{deep}</article>") == "deep\nafter"
    assert pages.extract('<a "' * 20_000 + "end").endswith("end")


def test_pages_follow_the_paths_of_their_host(spark):
    def page(text, note):
        return f"<body><div class='box-{len(text)}'>{note}</div><div class='story n{len(note)}'><p>{text}</p></div></body>"

    long_text, note = "The story goes on. " * 20, "A note that stands on every page of this site. " * 3
    rows = [(k, f"https://www.Example.org:80/{k}", page(f"{long_text}{k}", note)) for k in range(5)]
    rows += [(5, "http://example.org/short", page("Brief.", note)), (6, None, None), (6, None, None), (7, "", ""),
             (8, "http://example.org/other", "<body><div><p>Another layout.</p></div></body>"),
             (9, "http://elsewhere.org/", page("Brief.", note))]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS path", "2 AS votes", "3 AS text")
    found = pages.with_main_text(table)
    assert found.columns == table.columns
    text = {row.page_id: row.text for row in found.collect()}
    assert text[0] == f"{long_text}0" and text[5] == "Brief." and text[8] == "Another layout."
    assert text[6] == text[7] == "" and text[9].startswith("A note") and found.count() == len(rows)
    assert pages.with_main_text(table.where("false")).count() == 0


def test_groups_join_by_broadcast_and_by_shuffle(spark):
    from stridewise.llm.common import join_groups

    rows = spark.range(3000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN 'hot' ELSE concat('k', id) END AS g")
    groups = rows.groupBy("g").agg(F.count("*").alias("group_size"), F.sum("id").alias("total"))
    want = sorted((r.id, r.g or "", r.total) for r in join_groups(rows, groups, "g", F.col("id")).collect())
    got = sorted((r.id, r.g or "", r.total) for r in join_groups(rows, groups, "g", F.col("id"), most_broadcast=5).collect())
    assert got == want and all(total is not None for *_, total in got)

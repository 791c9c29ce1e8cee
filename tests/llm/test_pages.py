from __future__ import annotations

from tessera.llm.pages import extract_text, main_text

# Made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>No &amp; no</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/a">A</a></li></ul></nav><!-- <p>no</p> -->
<div class="ad">This is the best of all the offers that are in the shop for you</div>
<article><h1>Title &quot;x&quot;</h1><p><b>The first part of the text is on this line and it is long enough.<br><p>Short
 one.</p><aside>See also the other page of the site that is as good as this</aside><p>M&uuml;ller &lt;3</p>
<div id="comments"><p>I like this and the rest of it very much and more</p></div></article>
<form><p>Enter the name of the town that you are in and the date</p></form><footer>&copy; The owner</footer></body></html>"""


def test_article_without_furniture():
    assert main_text(PAGE) == ('Title "x" The first part of the text is on this line and it is long enough. '
                               'Short one. Müller <3')


def test_short_blocks_follow_their_neighbours_without_an_article():
    good = "The town lies on the river and it is one of the oldest in the land."
    assert main_text(f"<div>{good}</div><p>Yes.</p><p><a>one</a> <a>two</a></p><p>No</p>") == f"{good} Yes."


def test_articles_of_short_blocks_are_kept():
    assert main_text("<nav><a>x</a></nav><article><h1>A</h1><p>B</p></article><footer>f</footer>") == "A B"


def test_wrappers_around_a_page_keep_its_text():
    good = "The town lies on the river and it is one of the oldest in the land."
    search = "<form><label>Enter the name of the town that you are in and the date</label></form>"
    for page in ("<form action=x><nav><a>x</a></nav><div>{}</div></form>", "<form><article><p>{}</p></article></form>",
                 '<div class="content no-sidebar"><article><p>{}</p></article></div>', '<article class="post has-social"><p>{}</p></article>',
                 "<main class='with-ads'><p>{}</p></main>" + search, "<div>{}</div>" + search.replace(" and the date", "")):
        assert main_text(f"<body>{page.format(good)}</body>") == good, page


def test_paragraphs_of_an_article():
    good = "<article><p>One is here.</p>{}<p>Two.</p></article>"
    for furniture in ('<p class="advert">Buy this.</p>', "<p id=cookie-notice>We use<br>them.", "<ul><li><a href=x>More of the same</a></li></ul>"):
        assert main_text(good.format(furniture)) == "One is here. Two.", furniture
    assert main_text(good.format("<p><a href=x>The whole report of the town's council is here to read.</a></p>")) == (
        "One is here. The whole report of the town's council is here to read. Two.")


def test_quotes_in_tags():
    assert main_text("<article><p title=it's>One is here.</p><p>Two don't go.</p></article>") == "One is here. Two don't go."
    assert main_text("<article><p title=\"a > b\" x='>'>One.</p><p a = \"1\"b=2>Two.</p></article>") == "One. Two."
    assert main_text('<article><p>One <a href="x>link</a>.</p></article>') == "One link."
    assert main_text("<article><p " + "a='" * 20_000 + ">x") == "x"


def test_hidden_elements_without_end_tags():
    good = "<article><p>One.</p>{}<p>Two.</p></article>"
    for head in ("<head><title>No</title><meta charset=utf-8>", "<head><title>No<style>p{}</style></head>", "<head><script>1</script><body>",
                 "<head><title>No</title><noscript><img src=x><body>", "<head><style>p{}</head>"):
        assert main_text(f"<html>{head}{good.format('')}</html>") == "One. Two.", head
    for hidden in ("<svg/>", '<svg class="i"/>', "<p><svg><path d=1></p>", "<a href=x><svg><g><path></a>", "<select><option>no", "<object data='x'/>",
                   "<div><object><b>no</b></div>", "<iframe src='x'/>", "<div><template><i>no</div>", "<svg><path><svg/></svg>",
                   "<svg><foreignObject><div>no</div></foreignObject></svg>", "<object><object>no</object>no</object>",
                   "<iframe src=//x/></iframe>", "<svg><title>no</title><path/></svg>"):
        assert main_text(good.format(hidden)) == "One. Two.", hidden
    assert main_text("<head><title>No</title>" + good.format("<svg><path>") + "<svg></svg>") == "One. Two."


def test_pages_in_other_languages_keep_their_text():
    for good in ("Город стоит на берегу реки и считается одним из самых старых в этой стране.",
                 "Miasto leży nad rzeką i jest jednym z najstarszych w całym kraju, więc warto je zobaczyć."):
        assert main_text(f"<nav>x</nav><div>{good}</div><p><a>one</a> <a>two</a></p><footer>{good}</footer>") == good
    prose, names = "The town lies on the river and it is one of the oldest in the land. " * 2, "Ada Bo Cy Di Ed Flo Gus Hal Ida Jo"
    assert main_text(f"<div>{prose}</div><div>{names}</div>") == prose.strip()


def test_odd_rows(spark):
    rows = [(1, "u", None, "t"), (2, None, "", "t"), (None, "u", "<article>a <", "t"), (3, "u", "<p", "t"),
            (4, "u", "<article>" + "<div>" * 3000 + "deep" + " word" * 50000, "t"), (1, "u", None, "t")]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = sorted((r.page_id or 0, r.url, r.text[:6], r.n_chars) for r in extract_text(df).collect())
    assert got == [(0, "u", "a <", 3), (1, "u", "", 0), (1, "u", "", 0), (2, None, "", 0), (3, "u", "", 0),
                   (4, "u", "deep w", 250004)]
    assert extract_text(df.limit(0)).count() == 0

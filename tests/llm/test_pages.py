"""Main text of made-up pages with several layouts, and of broken ones."""

import random

from listing_analytics.llm.pages import extract_main_text, main_text

SIDE = (
    '<nav><a href="/">Home</a></nav><div class="ad">Buy &amp; sell</div><aside>Side</aside>'
    '<div id="cookie-notice">We use cookies</div><form>Name <input></form><script>var a="</p><p>no";</script><!-- <p>no</p> -->'
)


def layouts(title, blocks):
    paragraphs = "".join(f"<p>{block}" for block in blocks)
    return {
        "article": f"<html><head><title>T</title></head><body>{SIDE}<article><h1>{title}</h1>{paragraphs}</article><footer>&copy; x</footer>",
        "div": f'<body><header><h2>Site</h2></header>{SIDE}<div class="post-12 entry"><h1>{title}</h1>{paragraphs}'
        f'<div class="comments"><p>{"Nice! " * 90}</div></div><footer>end</footer></body>',
    }


def test_articles_are_extracted_whole(spark):
    rng = random.Random(1)
    data, expected = [], {}
    for i in range(120):
        raw = ["One &lt;b&gt;\n\t two<br>three <b>bold</b><i>er</i> &eacute;&#233;", *[f"text {i} " * rng.randint(1, 60) for _ in range(4)]]
        name = ("article", "div")[i % 2]
        data.append((i, f"http://{name}{i % 3}.example.com/{i}", layouts(f"Title {i}", raw)[name], "x"))
        expected[i] = "\n\n".join([f"Title {i}", "One <b> two three bolder éé", *[" ".join(block.split()) for block in raw[1:]]])
    data += [(200, None, None, "x"), (201, "no url", "", "x"), (202, "", "plain  text", "x"), (203, "http://a/", "<p>a<p>b</div></p><", "x")]
    data += [(204, "http://b/", "<!DOCTYPE html><title>T</title><h1>A</h1><p>B", "x")]
    expected |= {200: "", 201: "", 202: "plain text", 203: "a\n\nb\n\n<", 204: "A\n\nB"}
    pages = spark.createDataFrame(data, "page_id long, url string, html string, text string").repartition(5)
    out = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert out == expected
    assert extract_main_text(pages.where("false")).collect() == []


def test_broken_and_long_pages_end():
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 10, None) == "deep"
    assert main_text("<body><p>a &am", None) == "a &am"
    assert len(main_text("<body><p>" + "<b>x " * 20000, None)) == 39999


def test_wrappers_named_after_what_stands_beside_the_article_are_kept():
    article = "<h1>Title</h1><p>" + "long text " * 50
    expected = "Title\n\n" + ("long text " * 50).strip()
    beside = '<div class="sidebar-left"><p>Side</div><div class="share-buttons">Share</div>'
    for name in ("content has-sidebar", "no-sidebar", "layout-sidebar", "header"):
        assert main_text(f'<body>{beside}<div class="{name}">{article}</div><div id="comments">{"Nice! " * 900}</div>', None) == expected
    assert main_text(f'<body><div class="related-work">{"Earlier work. " * 9}</div>{article}', None).startswith("Earlier work.")


LONG = "<p>" + "long text " * 50 + "</p>"
TEXT = ("long text " * 50).strip()
#: Made-up layouts whose article is easily cut short, with the article.
WHOLE_ARTICLES = {
    "title before the text": (
        f'<body>{SIDE}<div class="page"><article><h1>Title</h1><p>Lead</p><div class="entry-content">{LONG}</div></article><div class="more"><a href="/">More</a></div></div>',
        f"Title\n\nLead\n\n{TEXT}",
    ),
    "title in a header": (
        f'<body><header>Site</header><article><header class="entry-header"><h1>Title</h1></header><div>{LONG}</div><footer>Tags</footer></article>',
        f"Title\n\n{TEXT}",
    ),
    "one form": (f'<body><form id="aspnetForm" action="/">{SIDE.replace("<form>Name <input></form>", "")}<div class="text"><h1>Title</h1>{LONG}</div></form>', f"Title\n\n{TEXT}"),
    "marked headings": (
        f'<body><div><h1>Title</h1>{LONG}<h2 class="section-header">Part</h2><div class="section-header">Two</div>{LONG}</div><div class="page-header">Site</div>',
        f"Title\n\n{TEXT}\n\nPart\n\nTwo\n\n{TEXT}",
    ),
    "coloured code": (
        f'<body><article>{LONG}<pre><code>x = 1 <span class="token comment"># one</span></code></pre><div class="comment">Nice!</div></article>',
        f"{TEXT}\n\nx = 1 # one",
    ),
}


def test_single_pages_keep_their_whole_article():
    for name, (page, article) in WHOLE_ARTICLES.items():
        assert main_text(page, None) == article, name


def test_hosts_keep_their_whole_articles(spark):
    data = [(i, f"http://{name.replace(' ', '-')}/{i}", page) for name, (page, _) in WHOLE_ARTICLES.items() for i in range(12)]
    found = extract_main_text(spark.createDataFrame(data, "page_id long, url string, html string")).collect()
    expected = {f"http://{name.replace(' ', '-')}/": article for name, (_, article) in WHOLE_ARTICLES.items()}
    assert len(found) == len(data) and all(r.text == expected[r.url.rstrip("0123456789")] for r in found)

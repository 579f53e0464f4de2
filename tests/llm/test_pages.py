from reelmetrics.llm import pages

#: A made-up page with everything that isn't part of its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p><p>no";</script></head><body class="no-sidebar">
<header class="site-header"><a href="/">Home</a></header><div class="cookie-notice">We use cookies</div>
<div class="layout"><div class="post-{n} entry"><header><h1>A &eacute; title</h1></header><p>First <b>bo</b>ld
paragraph of the text.<p>Second<br>one &amp; the last of this article.<form><input>Subscribe</form></div>
<aside>Aside</aside><div id="comments"><p>Nice post!</p></div></div><!-- <p>hidden</p> --><footer>&copy; us</footer>"""
TEXT = "A é title\n\nFirst bold paragraph of the text.\n\nSecond one & the last of this article."


def test_a_host_votes_for_the_container_of_its_articles(spark):
    rows = [(i, "http://h.example/x", PAGE.replace("{n}", str(i))) for i in range(3)]
    # Alone, this page would take its long teaser for the text.
    rows.append((3, "http://H.example:80/y", '<body><div class="teaser">' + "Read more of this. " * 9 + '</div><div class="layout"><div class="post-9 entry"><p>Short.</p></div></div>'))
    rows += [(4, None, None), (5, "http://other.example", ""), (6, "x", "just text"), (6, "x", "just text")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    found = sorted((r["page_id"], r["text"], r["n_chars"]) for r in pages.report_pages(table).collect())
    texts = [TEXT] * 3 + ["Short.", "", "", "just text", "just text"]
    assert found == [(r[0], t, len(t)) for r, t in zip(rows, texts)]
    assert pages.report_pages(table.limit(0)).count() == 0


def test_broken_markup_ends_and_keeps_its_text():
    assert pages.main_text("<p>a<section>b</p></section></div>c &am", None) == "a\n\nb\n\nc &am"
    assert pages.main_text('<div><a title="x > y">link</a> <a title="open>rest</div>', None) == "link rest"
    assert pages.main_text("<p>kept<script>never closed <p>lost", None) == "kept"
    assert pages.main_text("<" * 20000 + "div" * 20000, None)


def test_noise_ends_with_its_element():
    assert pages.main_text('<ul class="breadcrumb"><li>Home<ul><li>News</ul><li>Here</ul><article><p>All of it.</article>', None) == "All of it."
    for noise in ('<p class="share">Share</p>', '<p class="share">Share', '<h2 class="share">Share</h2>', '<figure class="ad">Buy</figure>',
                  '<ul><li class="share">Share<li>One</ul>', '<table><tr><td class="ad">Buy<td>One</table>'):
        one = ["One"] if "One" in noise else []
        assert pages.main_text(f"<article><p>First.</p>{noise}<p>Last.</p></article>", None).split("\n\n") == ["First.", *one, "Last."]


def test_the_container_holds_the_whole_article():
    parts = '<h1>Title</h1><div class="body"><p>' + "Most of the text. " * 20 + '</p></div><div class="more"><p>The end.</p></div>'
    for page in (f"<article>{parts}</article>", f"<main><article>{parts}</article></main>", f'<div class="post">{parts}</div>',
                 f"<div>Other</div><article>{parts}</article>"):
        text = pages.main_text(page, pages.main_container(pages.text_blocks(page)))
        assert text.startswith("Title\n\nMost") and text.endswith("text.\n\nThe end.")


def test_a_noisy_name_never_costs_the_article():
    article = "<h1>Title</h1><p>" + "Some of the text. " * 9 + "</p>"
    for page in (f'<article class="post category-social">{article}</article>', f'<div class="post tag-search">{article}</div>',
                 f'<main id="search">{article}</main>', f'<div class="layout-sidebar"><article>{article}</article></div>',
                 f'<div class="sidebar-right-page"><div>{article}</div></div>', f'<form id="page">{article}</form>',
                 f'<article><div class="widget-text">{article}</div></article>', f'<div class="comments-open">{article}</div>'):
        assert pages.main_text(f'<div class="ad">Buy</div>{page}<div class="related">More</div>', None).startswith("Title\n\nSome")


def test_noise_longer_than_the_article_is_dropped():
    for noise in ('<div class="ad">', '<div id="comments"><article class="comment">', '<div class="related"><article>'):
        page = f"<article><h1>Title</h1><p>Short.</p></article>{noise}" + "Something else. " * 99
        assert pages.main_text(page, None) == "Title\n\nShort."


def test_a_head_ends_without_its_end_tag():
    for head in ("<head><title>T</title><meta charset=utf-8><body>", "<head><title>T</title><style>p{}</style>", "<title>T</title>",
                 "<noscript><style>p{}</style>Enable scripts</noscript>",
                 "<head><script>'</head><p>no'</script></head>", "<head><title>T</head><body>", "<head><style>p{}</head><body>"):
        assert pages.main_text(f"<html>{head}<p>All of it.</p>", None) == "All of it."


def test_names_made_from_headings_keep_their_text():
    for own in ('<h2 id="search-engines">Own</h2>', '<h2 id="social-impact">Own</h2>', '<section id="related-work"><p>Own</p></section>',
                '<p id="dialog-systems">Own</p>', '<ul><li id="menu-1">Own</ul>', '<blockquote class="social">Own</blockquote>'):
        for name in ("article", "div"):
            page = f"<{name}><p>{'Some of the text. ' * 9}</p>{own}<p>Last.</p></{name}>"
            assert pages.main_text(page, None).split("\n\n")[1:] == ["Own", "Last."]
    page = f'<div class="page-header"><h1>Title</h1></div><div class="post"><p>{"Some of the text. " * 9}</p></div>'
    assert pages.main_text(page, None).startswith("Title\n\nSome")


def test_adverts_within_a_line_are_dropped():
    page = '<article><p>One <span class="ad">Buy <b>now</b>!</span><a class="share">Tweet this</a><a class="link">two</a> <a class="ad">Never closed</p><p>three.</article>'
    assert pages.main_text(page, None) == "One two\n\nthree."

import numpy as np

from cartwheel.llm.main_text import (ARTICLE, LABELLED_BLOCKS, NAMED_ARTICLE, NAMED_OTHER, OTHER, UNMARKED, extract_main_text,
                                     grow_tree)

PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p><p>no</p>";</script></head><body>
<header class="site">Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>hidden</p> -->
<div class="cookie-notice">We use cookies on this site to make it better for everyone who reads it.</div>
<article><h1>A &amp; B</h1><p>First <b>para</b>graph,
 with <a href="x">a link</a>.<br>Next line.<p>Short.</p><div class="ad">Buy now</div>
<form><label>Mail</label><button>Send</button></form><p>Last &lt;one&gt;&nbsp;here</p></article>
<section id="comments"><p>A reader says a lot of words about this text, more than the text itself has.</p></section>
<aside><p>More stories</p></aside><footer>&copy; 2024 Example</footer>"""


def test_the_article_is_kept_and_everything_around_it_goes(spark):
    plain = "<p>" + "word " * 40 + "</p><p><a href='/'>one two</a></p><p>" + "text " * 30
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav>menu</nav>"), (5, "u", plain), (5, "u", plain)]
    pages = spark.createDataFrame([(*r, 3) for r in rows], "page_id long, url string, html string, text int")
    found = [(r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()]
    main = "A & B\nFirst paragraph, with a link. Next line.\nShort.\nLast <one> here"
    kept = ("word " * 40).strip() + "\n" + ("text " * 30).strip()
    assert found == [(1, main, len(main)), (2, "", 0), (3, "", 0), (4, "", 0), (5, kept, len(kept)), (5, kept, len(kept))]


def test_the_tree_weighs_markup_words_and_links():
    tree = grow_tree(LABELLED_BLOCKS[:, :-1], LABELLED_BLOCKS[:, -1])
    assert (tree.predict(LABELLED_BLOCKS[:, :-1]) == LABELLED_BLOCKS[:, -1]).all()
    rng = np.random.default_rng(1)
    words = rng.integers(0, 300, (5000, 3))
    rows = lambda density, *markup: np.column_stack([words, np.full((5000, 3), density), np.tile(markup, (5000, 1))])
    assert tree.predict(rows(0.0, *ARTICLE, 0)).all()
    assert not tree.predict(rows(0.0, *OTHER, 0)).any()
    for around in (ARTICLE, NAMED_ARTICLE, UNMARKED, NAMED_OTHER, OTHER):
        assert not tree.predict(rows(0.0, *around, 1)).any(), around
    words = rng.integers(1, 15, (5000, 3))
    assert not tree.predict(rows(1.0, *ARTICLE, 0)).any()  # a list of links, even inside an article


def test_remarks_of_any_length_go(spark):
    text, remark = " ".join(["word"] * 60), "".join(f"<p>{' '.join(['said'] * 60)}</p>" for _ in range(3))
    pages = [
        f'<p>{text}</p><p>{text}</p><section id="comments">{remark}</section>',
        f'<article><p>{text}</p><p>{text}</p><div class="comments"><article class="comment">{remark}</article></div></article>',
        f'<div class="cookie-notice">{remark}</div><article><p>{text}</p><p>{text}</p></article>',
        f'<p>{text}</p><p>{text}</p><form><label>Your name</label><p>Write to us</p><button>Send</button></form>',
        f'<article><p>{text}</p><p>{text}</p><ul><li><a href="/">One</a></li><li><a href="/">Two</a></li><li><a href="/">Three</a></li></ul></article>',
    ]
    rows = spark.createDataFrame([(i, "u", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(rows).collect()}
    assert found == {i: f"{text}\n{text}" for i in range(len(pages) - 1)} | {len(pages) - 1: found[len(pages) - 1]}
    assert "Two" not in found[len(pages) - 1]
    assert extract_main_text(rows.limit(0)).count() == 0


def test_names_only_hint(spark):
    text = " ".join(["word"] * 40)
    pages = {
        f'<div class="layout no-sidebar"><h1>Title</h1><p>{text}</p></div>': text,
        f'<div class="sidebar"><article><h1>Title</h1><p>{text}</p></article></div>': f"Title\n{text}",
        f'<article><header class="entry-header"><h1>Title</h1></header><section id="related-work"><p>Short.</p></section></article>':
            "Title\nShort.",
        f'<div class="widget"><p>{text} {text}</p><p>{text} {text}</p></div>': f"{text} {text}\n{text} {text}",
        f'<article><p>{text} {text}</p><div class="ad"><p>Buy this now</p></div><p>{text} {text}</p></article>':
            f"{text} {text}\n{text} {text}",
        f'<form id="page"><main><p>Short.</p></main></form><div class="sidebar"><p>Few words</p></div>': "Short.",
        f'<div class="content"><p>{text}</p><ul><li><a href="/">One</a></li><li><a href="/">Two</a></li></ul></div>': text,
    }
    rows = spark.createDataFrame([(i, "u", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(rows).collect()}
    assert [found[i] for i in range(len(pages))] == list(pages.values())

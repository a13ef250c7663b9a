import numpy as np
import pytest

from tidemark.llm import webpages

# Made-up pages: a frame that all pages of the site share, and one article each.
MENU = '<nav><ul><li><a href="/a">Home</a></li></ul></nav><div>Welcome to the site</div>'
MARKED = '<div class="ad">Buy {0}</div><!-- x --><article><h1>Title {0}</h1><p><b>Bold</b>er &amp; more<br>line\n two<p>Same end</article>'
PLAIN = "<div><p>Text {0} &lt;b&gt;</p><p>is&nbsp;here</p></div><script>var p='</p>';</script><p>All rights reserved"


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{MENU}{body}<footer>&copy; us</footer></body></html>"


def test_articles_stay_and_frames_go(spark, folder):
    pages = [(i, f"http://a.org/{i}", page(MARKED.format(i))) for i in range(9)]
    pages += [(20 + i, f"http://b.org/{i}?q=1", page(PLAIN.format(i))) for i in range(9)]
    pages += [(50, None, None), (51, "http://a.org/x", ""), (52, "", "<p>alone"), (0, "http://a.org/0", page(MARKED.format(0)))]
    rows = webpages.extracted_pages(spark, folder(pages=pages)).collect()
    assert len(rows) == len(pages)
    for row in rows:
        i = row.page_id
        text = (f"Title {i} Bolder & more line two Same end" if i < 20 else f"Text {i - 20} <b> is here".replace(" is here", "") if i < 50
                else {50: "", 51: "", 52: "alone"}[i])
        assert (row.text, row.n_chars) == (text, len(text))


def test_an_empty_table(spark, folder):
    assert webpages.extracted_pages(spark, folder(pages=[])).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_alignment_is_as_long_as_the_plain_table_says(seed):
    draw = np.random.RandomState(seed)
    a, b = draw.randint(0, 5, draw.randint(0, 15)), draw.randint(0, 5, draw.randint(0, 15))
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    in_a, in_b = webpages.common_lines(a, b)
    assert len(in_a) == best[-1][-1] and list(a[in_a]) == list(b[in_b])
    assert in_a == sorted(set(in_a)) and in_b == sorted(set(in_b))


def test_neighbours_cross_partitions(spark):
    rows = spark.createDataFrame([("h" if i % 3 else "g", i) for i in range(200)], "host string, n long")
    pairs = webpages.neighbours(rows, ["host", "n"], "host").collect()
    assert len(pairs) == 198
    assert all(r.b.n - r.a.n in (1, 2, 3) and r.a.host == r.b.host for r in pairs)


def text_of(html):
    return " ".join(line.text for line in webpages.page_lines(html) if not line.is_frame)


def test_scripts_are_not_read_as_markup():
    script = "<script>for(i=0;i<n;i++){x('<p title=\"')}</script >"
    assert text_of(f"<p>one{script}</p><p>two</p><SCRIPT>a<b</SCRIPT><p>three") == "one two three"
    assert text_of("<svg><svg>x</svg>y</svg>one<svg/> two<script>never closed <p>x</p>") == "one two"


def test_class_names_that_only_mention_a_frame():
    assert text_of('<body class="home has-sidebar"><article class="post comments-open">one</article><div class="no-comments">two</div>') == "one two"
    assert text_of('<body class="sidebar"><main id="search">one</main><div class="wide sidebar">two</div>') == "one"


def test_copies_of_an_article_keep_its_text(spark, folder):
    # Made-up pages without markup of the main part: two equal ones, a near copy and another article.
    first, other = ("".join(f"<p>{word} line {i} of the text</p>" for i in range(20)) for word in ("first", "other"))
    bodies = [("a", first), ("a?ref=x", first), ("b", first + "<p>new"), ("c", other)]
    pages = [(i, f"http://c.org/{path}", page(body)) for i, (path, body) in enumerate(bodies)] + [(9, "http://d.org/a", first), (10, "http://d.org/b", first)]
    texts = {r.page_id: r.text for r in webpages.extracted_pages(spark, folder(pages=pages)).collect()}
    one, two = (" ".join(f"{word} line {i} of the text" for i in range(20)) for word in ("first", "other"))
    assert texts == {0: one, 1: one, 2: one + " new", 3: two, 9: one, 10: one}


def test_parts_of_a_line_are_judged_apart_and_always_end():
    assert text_of('<article><p>Some <span class="share">12 <span>x</span></span> more text</p><p>next para</p></article>') == "Some more text next para"
    assert text_of('<div><p class="ad">Buy<p>one<ul><li class="share">x<li>two<ul><li class="ad">y</ul>three</ul></div>four') == "one two three four"
    assert text_of('<table><tr><td class="ad">x<td>one<tr><td>two</table><b class="ad">never closed</p><div>z</div>') == "one two"
    assert text_of('<a class="ad"><div>x</div></a>one<img class="ad"> two<span class="ad"/> three') == "one two three"


def test_stray_quotes_do_not_open_a_value():
    assert text_of("""<p title=5">one</p><p title='a > b' class = "x > y">two</p><p it's>three</p>""") == "one two three"


def test_class_names_that_begin_with_a_word_for_frames():
    names = ["comment-list", "comments-section", "cookie-banner", "related-posts", "ad_box", "sidebar2"]
    assert text_of("".join(f'<div class="x {name}">{name}</div>' for name in names) + '<div class="with-menu adverse">one</div>') == "one"


def test_differencing_of_unmarked_pages_matches_brute_force(spark, folder):
    """Pages without any markup of parts: all depends on what neighbouring pages share."""
    draw = np.random.RandomState(5)
    bodies = [[f"own {page} {i}" for i in range(12)] for page in range(30)]
    for number in range(8):  # lines of the site's frame, each on some of the pages and more than once on a few
        for body in bodies:
            for _ in range(draw.randint(0, 3)):
                body.insert(draw.randint(0, len(body) + 1), f"frame {number}")
    paths = [f"/{p:02}" for p in draw.permutation(30)]
    pages = [(i, f"http://h{i % 2}.org{paths[i]}", "<div>" + "</div><div>".join(body)) for i, body in enumerate(bodies)]

    def numbered(body):
        return [(line, body[:i].count(line)) for i, line in enumerate(body)]

    def shared(a, b):
        best = [[()] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + (x,) if x == y else max(best[i][j + 1], best[i + 1][j], key=len)
        return best[-1][-1]

    found = {r.page_id: r.text for r in webpages.extracted_pages(spark, folder(pages=pages)).collect()}
    for host in (0, 1):
        order = sorted(range(host, 30, 2), key=lambda i: paths[i])
        for at, i in enumerate(order):
            own = numbered(bodies[i])
            near = [numbered(bodies[j]) for j in order[max(0, at - 1):at] + order[at + 1:at + 2]]
            # Of several longest alignments any will do, so only how much goes is fixed, not which repeat of it.
            sizes = [len(shared(own, other)) for other in near]
            gone = [line for line, _ in own if line not in found[i]]
            assert all(f"own {i} {k}" in found[i] for k in range(12)), (i, found[i])
            assert max(sizes) <= len(own) - found[i].count("own") - found[i].count("frame") <= sum(sizes), (i, gone)

"""Article text of made-up pages of several templates."""

from quarry.llm.html_wrappers import extract_articles

PAGE = """<!DOCTYPE html><html><head><title>T {k}</title><style>p {{ x: "</p>" }}</style>
<script>if (1 < 2) document.write("<p>no</p>");</script></head><body class="has-sidebar">
<header><a href="/">Site</a></header><nav><ul><li>Menu<li>More</ul></nav><div class="cookie-notice">We use cookies</div>
{sidebar}<article><h1>Head &amp; {k}</h1><p>First <b>bo</b>ld&nbsp;&#8364;{k}<br>next
line.<p>Second{extra}</article><section id="comments"><p>Reader says {k}</p></section>
<form><label>Mail</label></form><!-- <p>gone</p> --><footer>&copy; Site</footer></body></html>"""
PLAIN = "<html><body><div class='menu'>Home</div><p>Same on all</p><div><p>Only {k}</p></div><footer>end</footer></body></html>"


def test_articles(spark):
    rows, want = [], {}
    for k in range(12):
        extra = "".join(f"<ul><li>i{j}</li></ul>" for j in range(k % 3))
        sidebar = "<aside>Side</aside>" if k % 2 else ""
        rows.append((k, f"https://a.example.com/{k}", PAGE.format(k=k, extra=extra, sidebar=sidebar)))
        want[k] = " ".join([f"Head & {k} First bold €{k} next line. Second", *(f"i{j}" for j in range(k % 3))])
        rows.append((100 + k, f"http://B.example.org:80/{k}", PLAIN.format(k=k)))
        want[100 + k] = f"Only {k}"
    rows += [(200, None, None), (201, "nonsense", ""), (202, "https://c.example.com", "just < text & <b>more"), (203, "https://d.example.com", "<p>" * 5000 + "deep")]
    want |= {200: "", 201: "", 202: "just < text & more", 203: "deep"}
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, text string").repartition(6)
    for limit in (8 << 20, 0):
        got = {r.page_id: r for r in extract_articles(pages, broadcast_bytes=limit).collect()}
        assert {k: r.text for k, r in got.items()} == want
        assert all(r.n_chars == len(r.text) for r in got.values())
    assert extract_articles(pages.limit(0)).collect() == []


def test_text_of_few_pages_stays_on_hosts_of_any_size(spark):
    """Only what the pages of a host repeat is template text, compared in full."""
    long = "All of these words begin every page of this host in the same way, "
    page = "<html><body><div>Welcome to the site</div><p>{long}{k}</p><div><p>Text {k}{more}</p></div></body></html>"
    more = " with <em>one</em> word</p><h3>Heading</h3><blockquote>Quoted</blockquote><table><tr><td>Cell</table><p>end"
    rows, want = [], {}
    for size in (1, 2, 3, 12):
        for k in range(size):
            key = 100 * size + k
            rows.append((key, f"https://h{size}.example.com/{k}", page.format(long=long, k=k, more="" if k else more)))
            want[key] = ("Welcome to the site " if size == 1 else "") + f"{long}{k} Text {k}" + ("" if k else " with one word Heading Quoted Cell end")
    rows += [(k, f"https://copies.example.com/{k}", "<body><p>A page with two more addresses</p></body>") for k in range(3)]
    want |= dict.fromkeys(range(3), "A page with two more addresses")
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(5)
    assert {r.page_id: r.text for r in extract_articles(pages).collect()} == want


def test_articles_and_furniture_at_any_depth(spark):
    inner = "<div>Before</div><div class='sidebar'><article><p>Read {k}</p><div class='advert'>Buy {k}</div></article>Side {k}</div><aside><article>Teaser {k}</article></aside>"
    plain = "<p>Text {k}</p><nav><div>Menu {k}</div></nav><div class='comments'><p>Reader {k}</p></div><p>End</p>"
    rows, want = [], {}
    for depth in (0, 77, 78, 79, 80, 81, 300):
        for k in range(2):
            for name, page, text in (("a", inner, f"Read {k}"), ("b", plain, f"Text {k}")):
                key = f"{name}-{depth}-{k}"
                rows.append((key, f"https://{name}{depth}.example.com/{k}", "<div>" * depth + page.format(k=k) + "</div>" * depth))
                want[key] = text
    pages = spark.createDataFrame(rows, "page_id string, url string, html string").repartition(3)
    assert {r.page_id: r.text for r in extract_articles(pages).collect()} == want


def test_names_that_only_contain_furniture_words(spark):
    """A class or id is read as a whole, headers are left out with all they hold, and comments stay comments."""
    cases = [
        ('<body><article class="post category-social"><p>Text {k}</p></article></body>', "Text {k}"),
        ('<body><article id="share-economy"><p>Text {k}</p></article></body>', "Text {k}"),
        ('<body><article class="alert"><p>Text {k}</p></article></body>', "Text {k}"),
        ('<body><div class="content ad-free"><p>Text {k}</p></div></body>', "Text {k}"),
        ('<body class="no-sidebar"><p>Text {k}</p></body>', "Text {k}"),
        ('<body class="sidebar"><p>Text {k}</p></body>', "Text {k}"),
        ('<body><header class="site"><div>Site title {k}</div></header><p>Text {k}</p></body>', "Text {k}"),
        ('<body><article><header class="top"><h1>Head {k}</h1></header><p>Text</p></article></body>', "Head {k} Text"),
        ('<body><div class="cookie-notice">C {k}</div><div id="main-nav">N {k}</div><p>Text {k}</p><div class="ad-slot-12">A {k}</div></body>', "Text {k}"),
        ('<body><article><p>Text {k}</p></article><section id="comments"><article class="comment">R {k}</article></section></body>', "Text {k}"),
    ]
    for deep in ("", "<div>" * 90):
        rows = [(10 * n + k, f"https://h{n}.example.com/{k}", page.replace("<body>", f"<body>{deep}").format(k=k)) for n, (page, _) in enumerate(cases) for k in range(4)]
        pages = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(3)
        got = {r.page_id: r.text for r in extract_articles(pages).collect()}
        assert got == {10 * n + k: text.format(k=k) for n, (_, text) in enumerate(cases) for k in range(4)}

import pytest

from crewscore.llm.html_text import blocks, extract_text


@pytest.mark.parametrize("page,text", [
    ("<nav>Menu</nav><article><h1>Title &amp; more</h1><p>One<b> two</b>\n three<br>four<p>Five</article><footer>x</footer>",
     ["Title & more", "One two three four", "Five"]),
    ("<article><p>Text</p><div class='ad'>Buy</div><section id=comments><p>Nice!</p></section><p>End</p></article>",
     ["Text", "End"]),
    ("<body><header>Site</header><main><header><h1>Kept</h1></header><form>No</form><aside>No</aside>yes</main>",
     ["Kept", "yes"]),
    ("<article>a<script>if (a < b) '</p>'</script>b<style>p{}</style><!-- <p>no --> c</article>", ["ab c"]),
    ("<article><p title='a > b'>x</p><p hidden>no</p><p>1 &lt; 2 &#233;&nbsp;!</p", ["x", "1 < 2 é !"]),
    ("", []), ("plain text", ["plain text"]), ("<<<>>>", ["<<<>>>"]),
])
def test_blocks(page, text):
    assert [" ".join(block.split()) for block in blocks(page)] == text


def test_host_boilerplate_goes_where_no_article_is_marked(spark):
    shared = "<div>Welcome to this site, which greets all its readers on each and every page</div>"
    rows = [(1, "http://a.example/1", f"{shared}<p>First own text</p>", "x"), (2, "http://a.example/2", f"{shared}<p>Second</p>", "y"),
            (3, "http://b.example/", f"{shared}", None), (4, None, None, None),
            (5, "http://a.example/3", f"<article>{shared}</article>", None), (6, "http://a.example/4", f"<article>{shared}</article>", None)]
    out = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, page_host string")).collect()
    welcome = shared[5:-6]
    assert {r.page_id: r.text for r in out} == {1: "First own text", 2: "Second", 3: welcome, 4: "", 5: welcome, 6: welcome}
    assert {r.page_id: r.page_host for r in out}[1] == "x"


def test_only_whole_blocks_of_most_pages_go(spark):
    """Made-up pages: a banner before texts that begin alike, a page stored twice, a quoted paragraph."""
    banner = "<div>" + "Welcome to this site and its many pages. " * 3 + "</div>"
    quote = "A paragraph long enough to count as repeated, which only two of all the pages quote in full."
    page = lambda number, text: (number, "http://a.example/x", f"{banner}<p>{text}</p>")
    rows = [page(1, "The cat sat"), page(2, "The dog ran"), page(3, quote), page(3, f"{quote}</p><p>And more"),
            page(None, "Own words"), page(None, "Own words"),
            (8, "http://b.example/", f"<p>{quote}</p>"), (8, "http://b.example/", f"<p>{quote}</p>"),
            (9, None, f"<p>{quote}</p>"), (10, "", f"<p>{quote}</p><p>x</p>")]
    out = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.text for r in out) == sorted(
        ["The cat sat", "The dog ran", quote, f"{quote}\nAnd more", "Own words", "Own words", quote, quote, quote, f"{quote}\nx"])


def test_articles_lose_what_most_pages_of_their_host_repeat(spark):
    """Made-up articles that hold an unmarked appeal; one page is nothing else."""
    appeal = "<p>Readers like you pay for our work. Please think about giving us a little every month.</p><p>Thanks</p>"
    page = lambda number, text: (number, "http://a.example/x", f"<article>{text}{appeal}</article>")
    rows = [page(1, "<p>The cat sat</p>"), page(2, "<p>The dog ran</p>"), page(3, "<p>Rain fell</p>"), page(4, "")]
    out = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in out} == {
        1: "The cat sat", 2: "The dog ran", 3: "Rain fell", 4: appeal[3:-4].replace("</p><p>", "\n")}


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0

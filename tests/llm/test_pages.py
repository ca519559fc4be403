"""Main texts of made-up pages whose markup is misleading, and templates found only by counting."""

import pytest

from tillsight.llm.pages import extract_main_text, parse_page

STORY = "The old mill by the river opened again this spring after two years of repairs"


@pytest.mark.parametrize("html", [
    f"<html><head><title>x</title><body><p>{STORY}</p>",
    f"<html><head><title>x</title><p>{STORY}</p>",
    f"<head><title>x</title>{STORY}",
    f'<body><div class="layout has-sidebar"><article><p>{STORY}</p></article></div></body>',
    f'<body><div class="sidebar"><p>{STORY}</p></div><p>Short</p></body>',
    f'<body><form action="/page"><div><article><p>{STORY}</p></article></div><input></form></body>',
    f"<body><form id=aspnet><nav>Home</nav><div><p>{STORY}</p></div></form><footer>End of page</footer></body>",
    f"<body><aside><article><p>{STORY}</p></article></aside><p>Stray words</p></body>",
])
def test_no_page_is_emptied_for_its_markup(html):
    assert STORY in parse_page(html).blocks


def test_words_in_names_do_not_delete_parts_of_an_article():
    html = """<article><h1>Lunch</h1><p class="share-price">Shares rose</p><h2 id="related-work">Related work</h2>
    <section id="menu"><p>Soup and bread</p></section><div class="comments"><article class="comment">First!</article></div>
    <div class="ad">Buy now</div><form><label>Mail</label></form><aside>More</aside><button>Send</button></article>
    <div id="comments"><article>Second!</article></div>"""
    assert parse_page(html).blocks == ["Lunch", "Shares rose", "Related work", "Soup and bread"]


def extracted(spark, pages, **options):
    df = spark.createDataFrame([(i, "http://a.example/x", h, "", 1) for i, h in enumerate(pages)], "page_id int, url string, html string, text string, row int")
    return [r.text for r in extract_main_text(df, **options).orderBy("page_id").collect()]


@pytest.mark.parametrize("pages", [9, 12, 300])
def test_an_article_that_many_pages_carry_stays(spark, pages):
    html = [f"<article><h1>Edition {i}</h1><div>{STORY}</div><div>And more of it</div></article>" for i in range(pages)]
    assert extracted(spark, html) == [f"Edition {i}\n{STORY}\nAnd more of it" for i in range(pages)]


@pytest.mark.parametrize("others", [0, 400])
def test_unnamed_parts_go_by_counting_whatever_the_size_of_the_site(spark, others):
    menu = "<div><a href=/>Home</a> <a href=/n>News</a></div>"
    notice = "<div><div>This site needs your help to stay free</div></div>"
    html = [f"<body>{menu}<div><p>Story {i}<table><tr><td>Yes</td></tr></table></div>{notice}" for i in range(15)]
    html += [f"<body><p>Another story {i}</p>" for i in range(others)]
    expected = [f"Story {i}\nYes" for i in range(15)] + [f"Another story {i}" for i in range(others)]
    assert extracted(spark, html) == expected
    assert extracted(spark, html, min_pages=10**6)[0] == "Home News\nStory 0\nYes\nThis site needs your help to stay free"


def test_empty_tables_and_very_long_pages(spark):
    assert extracted(spark, []) == []
    long = "<body>" + "<div>" * 3000 + "".join(f"<p>Part {i} of a long page" for i in range(60_000))
    assert extracted(spark, [long, None])[0].count("\n") == 59_999

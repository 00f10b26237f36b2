import time

import pytest

from calltopics.llm.page_text import extract_pages, main_text

LONG = "Words that stand for the text of a report, with commas and all. " * 4
MENU = "<nav><ul><li><a href='/a'>Home</a><li><a href='/b'>News</a></ul></nav>"


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


@pytest.mark.parametrize(
    "body, text",
    [
        (f"{MENU}<article><h1>Head</h1><p>{LONG}</p><p>End &amp; out&#33;</p></article><footer>&copy; x</footer>", f"Head\n{LONG.strip()}\nEnd & out!"),
        (f"<div class='ad'>Buy this now, it is cheap.</div><article><h1>H</h1><p><b>One\n two<br><p>Three<p>{LONG}</article>", f"H\nOne two\nThree\n{LONG.strip()}"),
        (f"<header>Site</header><main><header><h1>H</h1></header><div><p>{LONG}</p><p>{LONG}</p></div></main>", f"H\n{LONG.strip()}\n{LONG.strip()}"),
        (f"<div id=w>{MENU}<div class='post'><p>{LONG}</p><p>b</p></div><div class='comments'><p>{LONG}</p></div></div>", f"{LONG.strip()}\nb"),
        ("<script>var t='</p><p>no</p>';</script><article>Only.</article>", "Only."),
        (f"<article><p>{LONG}</p><form><input>Mail</form><div class='cookie-notice'>We use</div></article>", LONG.strip()),
        (f"<article><p>a < b and <a href=\"x>y\">c</a>d</p><!-- <p>no</p> --><p>{LONG}", f"a < b and cd\n{LONG.strip()}"),
        (f"{MENU}<footer>x</footer>", ""),
    ],
)
def test_main_text(body, text):
    assert main_text(page(body)) == text


@pytest.mark.parametrize(
    "body",
    [
        f"<form action='/' id='aspnetForm'>{MENU}<div><h1>H</h1><p>{LONG}</p></div><footer>x</footer></form>",
        f"<div class='has-sidebar'>{MENU}<article><h1>H</h1><p>{LONG}</p></article><div class='sidebar'>Side</div></div>",
        f"<div class='sidebar-right'>{MENU}<div><h1>H</h1><p>{LONG}</p></div></div>",
        f"<article><svg class='i'/><h1>H</h1><p>{LONG}</p></article>",
        f"<article><h1>H</h1><svg/><p>{LONG}</p><svg><path d='M0'/><text>no</text></svg></article>",
        f"<article><h1>H</h1><div id='notice-periods' class='related-work'><p>{LONG}</p></div><div class='share-buttons'>Tell</div></article>",
        f"<article><h1>H</h1><p>{LONG}</p></article><div id='comments'><article class='comment'><p>{LONG * 9}</p></article></div>",
    ],
)
def test_names_and_wrappers_that_do_not_lose_the_article(body):
    assert main_text(page(body)) == f"H\n{LONG.strip()}"


def test_odd_input():
    assert main_text(None) == main_text("") == main_text("<") .replace("<", "") == ""
    assert main_text("plain  text") == "plain text"
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<p>" + "x" * 2_000_000 + "</p>") == "x" * 2_000_000
    assert main_text('<p class="' * 20_000) == "" and main_text('<p a=">' * 20_001 + "x") == "x"
    assert main_text("<p>a</p><script>b > c") == main_text("<p>a</p><!-- b > c") == main_text("<p>a</p><i") == "a"


def test_every_row_is_returned(spark):
    rows = [(1, "u", page(f"<article><p>{LONG}</article>"), "t"), (1, None, None, "t"), (None, "v", "", None)]
    found = extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")).collect()
    assert [tuple(r) for r in found] == [(1, "u", LONG.strip()), (1, None, ""), (None, "v", "")]
    assert extract_pages(spark.createDataFrame([], "page_id bigint, url string, html string")).collect() == []


def test_quoted_values_of_any_length():
    value = "<p>no</p> hidden class='ad' " * 5_000
    assert main_text(page(f'<article><div data-page="{value}"><p>{LONG}</p></div></article>')) == LONG.strip()
    many = " ".join(f'data-{i}="a>b"' for i in range(1_000))
    assert main_text(page(f"<article><div {many}><p>{LONG}</p></div></article>")) == LONG.strip()


def test_unclosed_quotes_take_linear_time():
    start = time.process_time()
    assert main_text('<i ">" ' * 200_000 + '<i ">x').endswith("x")
    assert time.process_time() - start < 20

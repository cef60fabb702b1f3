"""Main text of pages, each made up to hold one difficulty, and of a table of pages."""

import pytest

from wardflow.llm.pages import extract_text, main_text

ONE = "The river rose in the night and the people of the village moved to the hill, where they waited for the water to fall."
TWO = "In the morning it was over, and they went back to see what was left of the houses that stood by the bridge."
ARTICLE = f"<h1>Flood</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Flood\n\n{ONE}\n\n{TWO}"
CARD = "All about the new cars of the year, and why this one is the best of them for a family with a dog and a boat."


@pytest.mark.parametrize("before", [
    "<datalist id=x><option>one<option>two</datalist>",
    "<select><option>one<option>two</select>",
    "<div><option>stray</div>",
    "<form><select><optgroup label=a><option>one</optgroup></select></form>",
])
def test_options_without_end_tags(before):
    assert main_text(f"<body>{before}{ARTICLE}</body>") == TEXT


@pytest.mark.parametrize("name", ["siteFooter", "commentList", "readerComments", "cookieNotice", "site-footer", "comment_list"])
def test_names_of_what_is_no_article(name):
    aside = f'<div class="{name}"><p>{TWO} And this is said by a reader of the page, who was there at the time.</p></div>'
    assert main_text(f"<body><article>{ARTICLE}</article>{aside}</body>") == TEXT


def test_cards_inside_links():
    cards = "".join(f'<a href="/{i}"><div><h3>Cars</h3><p>{CARD}</p></div></a>' for i in range(3))
    assert main_text(f"<body><div>{ARTICLE}</div><div>{cards}</div></body>") == TEXT


@pytest.mark.parametrize("anchor", ['<a name="top">', '<a href="/home">Home'])
def test_link_that_never_ends(anchor):
    assert TEXT in main_text(f"<body><div>{anchor}</div>{ARTICLE}</body>")
    assert TEXT in main_text(f'<body><div>{anchor}</div>{ARTICLE}<ul><li><a href="/x">Next</a></ul></body>')


def test_table_of_pages(spark):
    rows = [(1, f"<body>{ARTICLE}</body>", "old"), (1, f"<body>{ARTICLE}</body>", "old"), (2, None, None), (3, "", "x"), (None, "<p>no &lt;id&gt;", "x"), (4, f"<p>{ONE} " * 3000, None)]
    df = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    found = extract_text(df)
    assert found.columns == ["page_id", "html", "text"]
    expected = [TEXT, TEXT, "", "", "no <id>", "\n\n".join([ONE] * 3000)]
    assert sorted((r.page_id or 0, r.text) for r in found.collect()) == sorted((r[0] or 0, t) for r, t in zip(rows, expected, strict=True))
    assert extract_text(df.limit(0)).count() == 0
    kept = extract_text(df, column="main")
    assert kept.columns == ["page_id", "html", "text", "main"]
    assert {r.text for r in kept.collect()} == {"old", None, "x"}

"""Main text of small made-up pages."""

import pytest

from ledgerline.llm.html_density import main_text

TEXT = "The river rose for three days and then fell as quickly as it had come, leaving mud on every field below the mill. "
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>Page {i}</a></li>" for i in range(8)) + "</ul>"


def test_labels_do_not_discard_parts_of_the_article():
    page = (f"<body><div class='content-sidebar-wrap'><article><div class='entry-header'><h1>High water</h1></div><p>{TEXT * 3}</p>"
            f"<h2 id='search-methods'>How we searched</h2><p>{TEXT * 2}</p><section id='related-work'><p>Others: {TEXT * 2}</p></section>"
            f"<div class='related'>{MENU}</div></article></div><div class='sidebar'>{MENU}</div></body>")
    got = main_text(page)
    assert [x[:10] for x in got.split("\n")] == ["High water", "The river ", "How we sea", "The river ", "Others: Th"]


def test_a_labelled_wrapper_does_not_empty_the_page():
    for inner in (f"<main><p>{TEXT}</p></main>", f"<div><p>{TEXT}</p><p>{TEXT}</p></div>", f"<p>{TEXT}</p><p>{TEXT}</p>"):
        got = main_text(f"<body><div class='has-sidebar sidebar'>{inner}</div><div class='menu'>{MENU}</div></body>")
        assert set(got.split("\n")) == {TEXT.strip()}


def test_an_article_in_sections_is_kept_whole():
    page = (f"<body><div>{MENU}</div><div><h1>High water</h1><div><p>{TEXT * 3}</p><p>{TEXT * 3}</p></div><h2>Later</h2>Bare words."
            f"<div><p>Short.</p><p>Also short.</p></div><div><div><p>{TEXT * 2}</p></div></div></div>"
            f"<div class='comments'><p>{TEXT.upper()}</p></div><div>All rights reserved</div></body>")
    text = TEXT.strip()
    assert main_text(page).split("\n") == ["High water", " ".join([text] * 3), " ".join([text] * 3), "Later", "Bare words.", "Short.", "Also short.",
                                           " ".join([text] * 2)]


@pytest.mark.parametrize("holder", ["article", "main", "div"])
@pytest.mark.parametrize("label", ["class='comments'", "id='comment-list'", "class='ad sponsored'", "role='alert'", "class='cookie-notice notice'"])
def test_long_comments_adverts_and_notices_go(holder, label):
    other = f"<section {label}><div><p>{TEXT.upper() * 4}</p><p>{TEXT.upper() * 4}</p></div></section>"
    page = (f"<body><ul><li><a href='/'>Home</a></li></ul><{holder}><h1 id='ads-and-comments'>On ads</h1><p>{TEXT * 2}</p>{other}<p>{TEXT * 2}</p>"
            f"</{holder}></body>")
    assert main_text(page).split("\n") == ["On ads", " ".join([TEXT.strip()] * 2), " ".join([TEXT.strip()] * 2)]
    beside = f"<body><main><article><p>{TEXT * 2}</p></article>{other}</main></body>"
    assert main_text(beside) == " ".join([TEXT.strip()] * 2)


def test_formulas_are_text():
    formula = ("<math><semantics><mrow><mi>x</mi><mo>=</mo><msup><mi>y</mi><mn>2</mn></msup></mrow>"
               "<annotation encoding='application/x-tex'>x=y^2</annotation></semantics></math>")
    assert main_text(f"<body><article><p>{TEXT}Then {formula} holds.</p></article></body>") == f"{TEXT}Then x=y2 holds."

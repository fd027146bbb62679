"""Pages whose names, menus or language mislead simple block rules; all made up for the test."""

import pytest

from mediaspend.llm.page_text import main_text

TEXT = "The cat and the dog sat on the mat by the door, as it was told to do in the sun and the rain."
RUSSIAN = "Кошка и собака сидели на коврике у двери, потому что им так велели, и смотрели, как идёт дождь за окном."


@pytest.mark.parametrize("page, text", [
    (f'<div class="has-sidebar"><p>{TEXT}</p></div>', TEXT),
    (f'<div class="page-with-menu"><article><p>{TEXT}</p></article></div>', TEXT),
    (f'<div id="social"><article><p>{TEXT}</p></article></div>', TEXT),
    (f'<article class="post no-comments"><p>{TEXT}</p></article>', TEXT),
    (f'<nav><ul><li><a href="/">Home</a></li></ul><article><p>{TEXT}</p></article>', TEXT),
    (TEXT, TEXT), ("Hello &amp; welcome", "Hello & welcome"),
    (f'<nav><a href="/">Меню сайта</a></nav><div><p>{RUSSIAN}</p></div><footer>Контакты</footer>', RUSSIAN),
    (f'<article><p>{TEXT}</p><p><a href="/">A paragraph that is a link.</a></p></article>',
     f"{TEXT}\nA paragraph that is a link."),
])
def test_text_is_found(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("side", [
    f'<div class="comments"><article class="comment"><p>{TEXT}</p></article></div>',
    f'<div class="related"><article><p>{TEXT}</p></article></div>',
    f'<div class="sidebar-left"><p>{TEXT}</p></div>', f"<footer><p>{TEXT}</p></footer>",
])
def test_what_stands_beside_the_article_is_not_text(side):
    assert main_text(f"<article><p>One. {TEXT}</p></article>{side}") == f"One. {TEXT}"

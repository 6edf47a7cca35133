"""Which parts of a page are its article, on markup made up for these tests."""

import time

import pytest

from tallyflow.llm.page_text import main_text, text_blocks


def extracted(page: str) -> str:
    return main_text(text_blocks(page), None)


@pytest.mark.parametrize("page, text", [
    ('<article><p>Story</p><article class="comment"><p>First!</p></article><p>End</p></article>', "Story\n\nEnd"),
    ("<article><p>Story</p></article><aside><article><p>Teaser</p></article></aside>", "Story"),
    ("<article><p>Story</p></article><footer><article><p>Teaser</p></article></footer><p>x", "Story"),
    ('<article><div class="entry-header"><h1>Title</h1></div><p class="notice-board">Board</p></article>', "Title\n\nBoard"),
    ('<article><div class="header"><h1>Title</h1></div><div class="comments"><p>No</p></div></article>', "Title"),
    ("<nav><ul><li>Menu<article><p>Story</p></article>", "Story"),
    ('<header><h1>Site</h1></header><main class="sidebar"><header><h1>Title</h1></header>a &lt;b 1 < 2 <b>c</b></main>', "Title\n\na <b 1 < 2 c"),
    ("", ""), ("no markup", "no markup"),
])
def test_article(page, text):
    assert extracted(page) == text


@pytest.mark.parametrize("piece", ["a <b ", "</ x ", "<!x ", '<a href="', "<title ", "<article "])
def test_unfinished_tags_take_linear_time(piece):
    start = time.process_time()
    text_blocks("<article>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 5

"""Page parts end where HTML ends them, and a frame around an article is no furniture."""

import pytest

from tideview.llm.html_text import page_lines


@pytest.mark.parametrize("page, kept", [
    ('<p class="promo">Buy<p>Real text<p>More', ["Real text", "More"]),
    ('<ul><li class="ad">Buy<li>One<li>Two</ul><p>Three', ["One", "Two", "Three"]),
    ('<p>One</p><svg class="x"/><p>Two</p><svg><text>no</text></svg><p>Three</p>', ["One", "Two", "Three"]),
    ('<form action="/page"><nav>Menu</nav><article><p>Story</p><form>Find</form></article><p>Send</p></form><p>End</p>', ["Story", "End"]),
    ('<h2 id="related-work">Related work</h2><section id="social-impact"><div class="wide search-algorithms">Search</div></section>', ["Related work", "Search"]),
    ('<div id="related-posts">More</div><div class="wide site-footer">Us</div><ol class="comment-list"><li id="comment-12">Nice</ol><p>End', ["End"]),
    ('<div aria-label="Related work in search">Kept</div><div aria-label="Share buttons">Send</div><p data-class="ad">End', ["Kept", "End"]),
    ('<div class="promo"><p>Buy</p><p>now</p></div><p>Real</p>', ["Real"]),
])
def test_lines_outside_furniture(page, kept):
    assert [text for text, furniture, _ in page_lines(page) if not furniture] == kept

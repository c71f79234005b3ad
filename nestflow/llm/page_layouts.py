"""Made-up web pages with known labels, to train the block labeller on."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Elements that hold an article, and their usual names; an element without a name stands for itself.
ARTICLES = ("article", "main", "main article", "div#content", "div.content", "div.main-content", "div.post-body", "div.entry-content", "section.story",
            "div.article-body", "article.post", "div#main div.text", "div[role=main]", "body")
#: Elements around an article that are not part of it, before and after it.
BEFORE = ("header", "nav", "nav ul", "div.menu", "div#header", "div.navbar ul", "ul.breadcrumbs", "div.ad", "div.advert", "div.banner", "div.cookie-notice",
          "div.notice", "form.search", "div.topbar", "div[role=navigation]", "div.alert", "aside.sidebar")
AFTER = ("footer", "aside", "div.sidebar", "div#sidebar", "div.comments", "section#comments", "ol.comment-list", "div.related", "div.share", "div.social",
         "form", "form.newsletter", "div.subscribe", "div#footer", "div.widget", "div.promo", "div.ads", "div.sponsored", "div.copyright", "div.author-box",
         "section.reader-comments", "div.cookie-banner", "aside.advert", "div.pagination", "nav.footer-menu")
#: Elements that stand inside an article without being part of it.
WITHIN = ("div.ad", "aside", "div.share", "form", "nav.toc", "div.comments", "div.related", "div.newsletter", "div.advert", "footer")
#: Elements around an article and its title, and tables of facts or figures inside an article.
FRAMES = ("div", "div#content", "main", "main#content", "div.page", "div.wrapper", "div#main")
TABLES = ("table", "table.infobox", "table.wikitable", "table.data", "table.facts", "figure table")
BOILERPLATE_WORDS = ("home about contact login subscribe menu search cookies accept privacy terms copyright reserved share follow "
                     "comment reply advertisement sponsored related next previous newsletter sign").split()


def _opened(selector: str) -> tuple[str, str]:
    """Start and end tags of a chain of elements like ``div#main ul.menu``."""
    start = end = ""
    for element in selector.split():
        name = element
        for mark, attribute in ((".", "class"), ("#", "id")):
            if mark in element:
                name, value = element.split(mark)
                start, end = f'{start}<{name} {attribute}="{value}">', f"</{name}>{end}"
                break
        else:
            name, _, role = element.partition("[role=")
            start, end = start + f"<{name}" + (f' role="{role[:-1]}">' if role else ">"), f"</{name}>{end}"
    return start, end


def training_page(rng: np.random.Generator) -> tuple[str, list[bool]]:
    """A page and, for each of its blocks, whether it is main text.

    Words are random, so that the network can't lean on a language; only some blocks beside
    the article hold words typical of such places.
    """
    labels: list[bool] = []
    words = lambda least, most: " ".join(format(x, "x").translate(str.maketrans("0123456789", "ghijklmnop")) for x in rng.integers(16, 16**6, rng.integers(least, most)))

    def block(tag: str, main: bool, least: int, most: int) -> str:
        labels.append(main)
        text = words(least, most)
        if not main and rng.random() < 0.5:
            text += " " + " ".join(rng.choice(BOILERPLATE_WORDS, rng.integers(1, 4)))
        if not main and rng.random() < 0.4:
            text = f'<a href="/">{text}</a>'
        return f"<{tag}>{text}</{tag}>" if tag else text

    def beside(selector: str) -> str:
        start, end = _opened(selector)
        tag = "li" if selector.split()[-1].startswith(("ul", "ol")) else rng.choice(["", "p", "div", "span", "h3"])
        if tag in ("", "span"):
            return start + block(str(tag), False, 1, 40) + end
        return start + "".join(block(str(tag), False, 1, 30 if tag != "li" else 4) for _ in range(rng.integers(1, 7))) + end

    def links() -> str:
        """A menu that only its links give away."""
        made = []
        for _ in range(rng.integers(2, 9)):
            labels.append(False)
            made.append(f'<a href="/">{words(1, 4)}</a>')
        return "<div>" + "</div><div>".join(made) + "</div>"

    def facts() -> str:
        start, end = _opened(str(rng.choice(TABLES)))
        head = rng.choice(["th", "td"])
        return start + "".join(f"<tr>{block(str(head), True, 1, 5)}{block('td', True, 1, 12)}</tr>" for _ in range(rng.integers(1, 8))) + end

    def title() -> str:
        name = rng.choice(["", "", ' class="title"', ' id="firstHeading"', ' class="page-title"', ' class="entry-title"'])
        return block("h1", True, 1, 12).replace("<h1>", f"<h1{name}>")

    # some pages are one large table, with menus and the article in its cells
    in_cells = rng.random() < 0.12
    page = "<body>" + "".join(beside(x) for x in rng.choice(BEFORE, rng.integers(0, 4)))
    if in_cells:
        page += "<table><tr><td>" + links() + "</td><td>"
    start, end = _opened(str(rng.choice(ARTICLES)).replace("body", "") or "div")
    if in_cells and rng.random() < 0.7:
        start = end = ""
    place = rng.random()
    if place < 0.2:  # the title stands before the article's own element
        outer, closed = _opened(str(rng.choice(FRAMES)))
        start, end = outer + title() + (beside(str(rng.choice(WITHIN))) if rng.random() < 0.2 else "") + start, end + closed
    elif place < 0.3:
        start += "<header>" + title() + "</header>"
    elif place < 0.85:
        start += title() if not in_cells else block(str(rng.choice(["h1", "h2", "h3"])), True, 1, 12)
    page += start
    for _ in range(rng.integers(1, 14)):
        kind = rng.random()
        if kind < 0.08:
            page += beside(str(rng.choice(WITHIN)))
        elif kind < 0.16:
            page += "<ul>" + "".join(block("li", True, 1, 20) for _ in range(rng.integers(1, 5))) + "</ul>"
        elif kind < 0.21:
            page += facts()
        else:
            page += block(str(rng.choice(["p", "p", "p", "p", "p", "h2", "blockquote", "div", "pre"])), True, 1, int(rng.choice([4, 40, 200])))
    page += end
    if in_cells:
        page += "</td>" + (f"<td>{links()}</td>" if rng.random() < 0.3 else "") + "</tr></table>"
    return page + "".join(beside(x) for x in rng.choice(AFTER, rng.integers(0, 5))) + "</body>", labels

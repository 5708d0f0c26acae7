"""The text lines of a web page, with what its markup says about them."""

from __future__ import annotations

import html
import re
from collections import Counter

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin and end a line of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form frameset h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search
    section summary table tbody td tfoot th thead tr ul""".split())
# Elements that never hold text of the article.
OUTSIDE = frozenset("""head title script style template noscript nav footer aside form menu search dialog button select textarea
    iframe object svg canvas audio video map""".split())
# Words in class, id or role that name the same things.
NAMES = frozenset("""ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disclaimer disqus footer gdpr menu modal nav navbar navigation newsletter
    notice notices pagination popup promo promoted promotion related replies share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split())
# Words that name a page header; the header of an article holds its title.
HEADERS = frozenset("header masthead topbar".split())
COMMENTS = frozenset("comment comments reply replies".split())
# Elements that end when one of the same group begins in the same list or table.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
            "option": ("option",)}
CONTAINERS = frozenset("ul ol dl menu table select".split())
# Elements that say nothing about the text right inside them, not even in an article.
BOXES = frozenset("div section".split())

PAGE, MAIN, ARTICLE = 0, 1, 2


# A start tag: its name, and attributes whose quoted values may hold any character.
START = re.compile(r"""<([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
NAMING = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""\s(?:hidden(?=[\s/=]|$)|style\s*=\s*["']?[^"'>]*display\s*:\s*none)""", re.IGNORECASE)
# Elements whose content is no markup, up to their end tag.
RAW = {name: re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE) for name in ("script", "style", "title", "textarea", "iframe")}


class PageLines:
    """Collects the lines of a page that may belong to its article.

    ``lines`` holds a place (:data:`PAGE`, :data:`MAIN` or :data:`ARTICLE`, by the elements
    around the line), a text, and whether the line is surely part of an article: it lies in one,
    and not right in a box such as a ``div`` there. ``place`` is the narrowest place that the page
    declares. Menus, adverts and the like are left out where elements or names tell. One pass
    reads the page; what follows a tag or comment without an end is lost, as in browsers.
    """

    def __init__(self, page: str):
        self.lines: list[tuple[int, str, bool]] = []
        self.place = PAGE
        # Open elements: name, place, whether text inside is left out, and whether an element
        # and not just a name is the reason.
        self._open: list[tuple[str, int, bool, bool]] = [("", PAGE, False, False)]
        self._count: Counter[str] = Counter()
        self._text: list[str] = []
        at = 0
        while (tag := page.find("<", at)) >= 0:
            self._data(page[at:tag])
            at = self._markup(page, tag)
        self._data(page[at:])
        self._end_line()

    def _markup(self, page: str, at: int) -> int:
        """Read the markup that starts at ``at`` and return where it ends."""
        after = page[at + 1 : at + 2]
        if after in ("!", "?"):
            comment = page.startswith("<!--", at)
            end = page.find("-->" if comment else ">", at + 2)
            return end + (3 if comment else 1) if end >= 0 else len(page)
        if after == "/":
            end = page.find(">", at)
            name = page[at + 2 : end].split(None, 1)
            if end >= 0 and name:
                self._end(name[0].rstrip("/").lower())
            return end + 1 if end >= 0 else len(page)
        if not (after.isascii() and after.isalpha()):
            self._data("<")
            return at + 1
        found = START.match(page, at)
        if not found:
            return len(page)
        name = found[1].lower()
        self._start(name, found[2])
        if name in RAW:
            end = RAW[name].search(page, found.end())
            return end.start() if end else len(page)
        return found.end()

    def _data(self, text: str) -> None:
        if text and not self._open[-1][2]:
            self._text.append(text)

    def _end_line(self) -> None:
        text = " ".join(html.unescape("".join(self._text)).split())
        if text:
            place = self._open[-1][1]
            around = next((element[0] for element in reversed(self._open) if element[0] in BLOCKS), "") if place == ARTICLE else ""
            self.lines.append((place, text, place == ARTICLE and around not in BOXES))
        self._text = []

    def _close_to(self, depth: int) -> None:
        closed = [element[0] for element in self._open[depth:]]
        if not BLOCKS.isdisjoint(closed):
            self._end_line()
        self._count.subtract(closed)
        del self._open[depth:]

    def _last(self, names: tuple[str, ...], stop: frozenset = frozenset()) -> int:
        """Depth of the innermost open element of these names inside any element of ``stop``, or 0."""
        if any(self._count[name] > 0 for name in names):
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth][0] in names:
                    return depth
                if self._open[depth][0] in stop:
                    break
        return 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            # A paragraph can't hold a block, so the block ends it.
            if depth := self._last(SIBLINGS[tag], CONTAINERS) if tag in SIBLINGS else self._last(("p",), BLOCKS - {"p"}):
                self._close_to(depth)
            self._end_line()
        elif tag == "br":
            self._data(" ")
        if tag in VOID:
            return
        _, place, out, barred = self._open[-1]
        names = set(re.findall("[a-z]+", " ".join(NAMING.findall(attributes)).lower())) if attributes else set()
        if tag in ("main", "article"):
            # The article may lie in a box whose name mentions a sidebar or a banner.
            out = barred or bool(names & COMMENTS) or (out and place == ARTICLE)
            place = max(place, MAIN if tag == "main" else ARTICLE)
            if not out:
                self.place = max(self.place, place)
        elif tag not in ("html", "body"):
            barred = barred or tag in OUTSIDE or (tag == "header" and place < ARTICLE)
            named = bool(names & NAMES) or (place < ARTICLE and bool(names & HEADERS))
            out = out or barred or named or bool(attributes and HIDDEN.search(attributes))
        self._open.append((tag, place, out, barred))
        self._count[tag] += 1

    def _end(self, tag: str) -> None:
        if depth := self._last((tag,)):
            self._close_to(depth)
        elif tag in BLOCKS:
            self._end_line()


def page_lines(page: str) -> tuple[int, list[str]]:
    """The place that a page declares for its article, and the lines of text there."""
    return unsure_lines(page)[:2]


def unsure_lines(page: str) -> tuple[int, list[str], list[int]]:
    """As :func:`page_lines`, with the positions of lines that may still belong to the layout."""
    found = PageLines(page)
    there = [(text, sure) for place, text, sure in found.lines if place >= found.place]
    return found.place, [text for text, _ in there], [i for i, (_, sure) in enumerate(there) if not sure]

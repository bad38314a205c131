"""Cuts an HTML page into blocks of text, each with its place in the page's tree.

Tags may be left open or close nothing. A place is the row of block elements
around a text, told apart by their class and id without digits; it is the same
on every page that builds on the same template.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# every tag, comment or script that is opened ends somewhere, if only with the page, so no text is searched twice
_TAG = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noscript|template|svg|object|select|xmp|noframes)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*(?:>|\Z)|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:[^>"']++|"[^"]*"|'[^']*')*+)(?:>|\Z|["'][^>]*(?:>|\Z))""",
    re.S | re.I,
)
_NAMED = re.compile(r"""(?<![^\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot"
    " th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# an item ends where the next begins, unless a new list or table was opened in between
ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
HOLDERS = frozenset("ul ol menu dir dl table select".split())
# elements, roles and words in class names or ids that say a branch is not part of the article
SIDE_ELEMENTS = frozenset("aside button dialog footer head menu nav search".split())
SIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion related replies reply"
    " respond search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split()
)
NOT_SAID = frozenset("has is no not with without".split())
PLAIN, MAIN, FORM, SIDE = range(4)


class Place(NamedTuple):
    name: str
    node: int
    role: int


class Block(NamedTuple):
    node: int
    role: int
    text: str
    linked: int


def _role(name: str, names: dict[str, str], above: int) -> int:
    """What a page says about a branch by its element, role, class and id."""
    items = f"{names.get('class', '')} {names.get('id', '')}".split()
    landmark = name in ("article", "main") or names.get("role") == "main"
    if landmark or name == "body":
        said = any(item.lower() in SIDE_WORDS for item in items if name != "body")
    else:
        words = [[word.lower() for word in _WORD.findall(item)] for item in items]
        said = any(w and w[0] not in NOT_SAID and not SIDE_WORDS.isdisjoint(w) for w in words)
        # an article's own header holds its title
        said |= above != MAIN and (name == "header" or any("header" in w for w in words))
    if above == SIDE or said or name in SIDE_ELEMENTS or names.get("role") in SIDE_ROLES:
        return SIDE
    if landmark:
        return MAIN
    return FORM if name == "form" else above


class Pages:
    """Parses pages and remembers the places that it has met."""

    def __init__(self):
        self._places: dict[tuple[int, str, str], Place] = {}

    def _place(self, above: Place, name: str, more: str) -> Place:
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMED.finditer(more)} if more else {}
        key = (above.node, above.role, name, *names.items())
        if (place := self._places.get(key)) is None:
            if len(self._places) > 100_000:
                self._places.clear()
            style = re.sub("[0-9]+", "", " ".join([name, names.get("class", ""), names.get("id", "")]))
            node = xxh3_64_intdigest(f"{above.node} {style}") >> 1
            place = self._places[key] = Place(name, node, _role(name, names, above.role))
        return place

    def blocks(self, page: str) -> list[Block]:
        """The blocks that hold text, in page order, without scripts, styles and comments."""
        found: list[Block] = []
        stack = [Place("", 0, PLAIN)]
        pieces: list[str] = []
        links, linked, at = False, 0, 0

        def end_block() -> None:
            nonlocal links, linked
            links = False  # a link that was left open ends with its block
            if not pieces:
                return
            if text := " ".join("".join(pieces).split()):
                found.append(Block(stack[-1].node, stack[-1].role, text, min(linked, len(text))))
            pieces.clear()
            linked = 0

        for tag in _TAG.finditer(page):
            if tag.start() > at:
                text = html.unescape(page[at : tag.start()])
                pieces.append(text)
                linked += len(text) if links else 0
            at = tag.end()
            name = (tag["name"] or "").lower()
            if name == "a":
                links = not tag["close"]
            elif name == "br":
                pieces.append(" ")
            if name not in BLOCKS:
                continue
            end_block()
            if tag["close"]:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].name == name:
                        del stack[i:]
                        break
                continue
            if stack[-1].name == "p":
                stack.pop()
            if name in ITEMS:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].name in HOLDERS:
                        break
                    if stack[i].name in ITEMS[name]:
                        del stack[i:]
                        break
            if name not in VOID:
                stack.append(self._place(stack[-1], name, tag["more"]))
        pieces.append(html.unescape(page[at:]))
        end_block()
        return found

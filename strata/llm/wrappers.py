"""Wrappers: one regular expression per web site that describes its pages.

A page becomes a stream of tags and texts.  Inference starts from one page
and aligns the next one with what it has so far: what both share stays, a
stretch that repeats becomes a repeated group, a stretch that one side lacks
becomes an optional group.  A text that differs between pages becomes a slot; one
that all pages of the site show belongs to its template, like a tag, and is never
part of an article.  The result has no alternatives ("union-free").  It also names
the element that holds the article."""

from __future__ import annotations

import json
import re
from collections import Counter
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'){0,400}+)>|<[!?/][^<>]*+>|([^<]+|<)", re.S | re.I)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements that run along in a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Elements without content, or whose end tag may be missing.
LOOSE = frozenset("area base br col dd dt embed hr img input li link meta option p param source tbody td tfoot th thead "
                  "tr track".split())
#: Elements, and words of class, id or role, that mark what is no article.
ASIDE_TAGS = frozenset("aside button dialog footer form head header menu nav select".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies "
    "disqus footer header menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split())
#: Those words that count for elements within a line; others name, say, parts of a program there.
INLINE_ASIDE = frozenset("ad ads advert advertisement adverts promo share sharing social sponsor sponsored subscribe".split())
#: Before one of these words they tell how a page is laid out, as in "has-sidebar".
LAYOUT = frozenset("has no with without".split())
TEXT = "#"
LONGEST_GROUP = 12     # tokens in a repeated group, before inner groups are folded
LONGEST_PAGE = 4000    # tokens of a page that a wrapper is inferred from
LEAST_PAGES = 4        # pages that must show a text before it counts as template


class Page(NamedTuple):
    """Tags and text slots of a page, the texts, and the slots to leave out."""

    symbols: list[str]
    texts: list[str]
    aside: list[bool]


def _marks(attributes: str) -> list[str]:
    return [word.lower() for groups in _MARKS.findall(attributes) for word in "".join(groups).split()]


def _is_aside(marks: list[str], words: frozenset[str]) -> bool:
    parts = [re.split(r"[-_]", mark) for mark in marks]
    return any(part in words for own in parts if own[0] not in LAYOUT for part in own)


def _symbol(name: str, attributes: str) -> tuple[str, bool]:
    marks = _marks(attributes)
    aside = name in ASIDE_TAGS or name not in ("html", "body") and _is_aside(marks, ASIDE_WORDS)
    return ".".join([name, *marks]), aside


def read_page(html: str) -> Page:
    """Split a page, in time that grows with its length.  White space in a text
    becomes one space."""
    page, text = Page([], [], []), []
    open_: list[tuple[str, str, bool]] = []     # name, symbol, and whether it lies in an aside
    names: Counter[str] = Counter()
    hidden: list[str] = []                      # elements of a line, from one that is an aside on

    def flush() -> None:
        whole = " ".join(unescape("".join(text)).split())
        text.clear()
        hidden.clear()
        if whole:
            page.symbols.append(TEXT)
            page.texts.append(whole)
            page.aside.append(bool(open_) and open_[-1][2])

    def tag(symbol: str) -> None:
        page.symbols.append(symbol)
        page.texts.append("")
        page.aside.append(False)

    for found in _TOKEN.finditer(html):
        _, closing, name, attributes, plain = found.groups()
        if plain:
            if not hidden:
                text.append(plain)
        elif name:
            name = name.lower()
            if name in INLINE:
                if closing:
                    if name in hidden:
                        while hidden.pop() != name:
                            pass
                elif name != "wbr" and (hidden or attributes and _is_aside(_marks(attributes), INLINE_ASIDE)):
                    hidden.append(name)
                continue
            if name == "br":
                text.append(" ")
                continue
            flush()
            if closing:
                if name in LOOSE or not names[name]:
                    continue
                while True:
                    last, symbol, _ = open_.pop()
                    names[last] -= 1
                    if last == name:
                        break
                tag("/" + symbol)
            else:
                symbol, aside = _symbol(name, attributes)
                tag(symbol)
                if name not in LOOSE and not attributes.rstrip().endswith("/"):
                    open_.append((name, symbol, aside or bool(open_) and open_[-1][2]))
                    names[name] += 1
        # Comments, scripts and the like vanish and do not part words.
    flush()
    return page


def template_texts(pages: list[Page]) -> set[str]:
    """Texts that all of some pages show.  Pages that have most of their text in
    common are copies of each other and show no template."""
    texts = [{text for text, aside in zip(page.texts, page.aside) if text and not aside} for page in pages]
    shared = set.intersection(*texts) if len(texts) >= LEAST_PAGES else set()
    size = sum(map(len, shared))
    return shared if all(2 * size < sum(map(len, own)) for own in texts) else set()


def _tokens(page: Page, template: set[str] | frozenset[str]) -> list[str]:
    """Tags, slots, and texts of the template."""
    return [f"={text}" if text in template else symbol for symbol, text in zip(page.symbols, page.texts)]


def _name(symbol: str) -> str:
    return symbol.partition(".")[0]


_ARTICLES = ("article", "main")


def article_element(page: Page) -> str:
    """The name of the elements that hold the article: ``article`` or ``main``
    if the page has text in one.  Otherwise none, and the article is all that is
    no aside."""
    open_: list[str] = []
    inside, found = Counter(), set()
    for symbol, aside in zip(page.symbols, page.aside):
        if symbol == TEXT:
            if not aside:
                found.update(name for name in _ARTICLES if inside[name])
        elif symbol.startswith("/"):
            name = None
            while open_ and name != _name(symbol[1:]):
                name = open_.pop()
                inside[name] -= 1
        elif _name(symbol) not in LOOSE:
            open_.append(_name(symbol))
            inside[open_[-1]] += 1
    return next((name for name in _ARTICLES if name in found), "")


# A node is a tag or slot, or a tuple of a mark ("+" repeated, "?" optional) and nodes.

def _key(node) -> str:
    return node if isinstance(node, str) else f"({' '.join(map(_key, node[1:]))})"


def fold(nodes: list, groups: frozenset[str] = frozenset()) -> list:
    """Join neighbouring repeats into groups; ``groups`` are repeated
    elsewhere and stand as groups even when single."""
    for size in range(1, LONGEST_GROUP + 1):
        out: list = []
        at = 0
        while at < len(nodes):
            unit = nodes[at:at + size]
            key = "(" + " ".join(map(_key, unit)) + ")"
            end = at + size
            while len(unit) == size and [_key(x) for x in nodes[end:end + size]] == [_key(x) for x in unit]:
                end += size
            single = size == 1 and not isinstance(unit[0], str)
            if end > at + size or (key in groups and not single):
                out.append(unit[0] if single else ("+", *unit))
                at = end
            else:
                out.append(nodes[at])
                at += 1
        nodes = out
    return nodes


def _repeated(nodes) -> set[str]:
    found = set()
    for node in nodes:
        if not isinstance(node, str):
            found |= _repeated(node[1:]) | ({_key(node)} if node[0] == "+" else set())
    return found


def align(wrapper: list, page: list) -> list:
    """One expression for all that the wrapper describes and for the page."""
    groups = frozenset(_repeated(wrapper) | _repeated(page))
    wrapper, page = fold(wrapper, groups), fold(page, groups)
    out: list = []
    for kind, a, b, c, d in SequenceMatcher(None, [_key(x) for x in wrapper], [_key(x) for x in page], False).get_opcodes():
        if kind == "equal":
            out += [x if not isinstance(x, str) else y for x, y in zip(wrapper[a:b], page[c:d])]
            continue
        for rest in (wrapper[a:b], page[c:d]):
            optional = len(rest) == 1 and not isinstance(rest[0], str) and rest[0][0] == "?"
            rest = rest if optional or not rest else [("?", *rest)]
            if rest and not (out and _key(out[-1]) == _key(rest[0])):
                out += rest
    return out


class Wrapper(NamedTuple):
    """The expression over one character per tag or template text, and the name of
    the article's elements."""

    article: str
    letters: dict[str, str]
    pattern: re.Pattern
    template: frozenset[str]


def _expression(nodes, letters: dict[str, str]) -> str:
    parts = []
    for node in nodes:
        if isinstance(node, str):
            letter = letters.setdefault(node, chr(0x4E00 + len(letters)))
            parts.append(letter + "?" if node == TEXT else letter)     # a slot may be empty
        else:
            # What a group has matched stays with it: nested groups would try endless splits otherwise.
            parts.append(f"(?:{_expression(node[1:], letters)}){node[0]}+")
    return "".join(parts)


def _holds(node, name: str) -> bool:
    return _name(node) == name if isinstance(node, str) else any(_holds(one, name) for one in node[1:])


def infer(pages: list[str]) -> str:
    """The wrapper of some pages of one site, as text."""
    read = [page for page in map(read_page, pages) if 0 < len(page.symbols) <= LONGEST_PAGE]
    template = template_texts(read)
    article = Counter(map(article_element, read)).most_common(1)[0][0] if read else ""
    wrapper: list = []
    for page in read:
        nodes = fold(_tokens(page, template))
        wrapper = align(wrapper, nodes) if wrapper else nodes
    letters: dict[str, str] = {}
    begin, end = _span([node if isinstance(node, str) else "" for node in wrapper], article)
    outside = wrapper[:begin] + wrapper[end:]
    if article and begin < end and not any(_holds(node, article) for node in outside):
        parts = [_expression(part, letters) for part in (wrapper[:begin], wrapper[begin:end], wrapper[end:])]
        pattern = "{}(?P<article>{}){}".format(*parts)
    else:
        pattern = _expression(wrapper, letters)     # some stand inside a group, or there are none
    return json.dumps({"article": article, "letters": letters, "pattern": pattern})


@lru_cache(4096)
def load(text: str) -> Wrapper:
    """The wrapper that ``infer`` described."""
    stored = json.loads(text)
    template = frozenset(symbol[1:] for symbol in stored["letters"] if symbol.startswith("="))
    return Wrapper(stored["article"], stored["letters"], re.compile(stored["pattern"]), template)


def extract(html: str, wrapper: Wrapper) -> str:
    """The article's text, from its first element to the end of its last, without
    texts of the site's template.  A page that the expression does not describe is
    cut at these elements alone; one without them gives all that is no aside."""
    page = read_page(html)
    if not page.symbols:
        return ""
    tokens = _tokens(page, wrapper.template)
    found = wrapper.pattern.fullmatch("".join(wrapper.letters.get(token, "\0") for token in tokens))
    if found and "article" in found.groupdict():
        begin, end = found.span("article")
    else:
        begin, end = _span(page.symbols, article_element(page))
        if begin == end:
            begin, end = 0, len(page.symbols)
    return " ".join(text for token, text, aside in zip(tokens[begin:end], page.texts[begin:end], page.aside[begin:end])
                    if token == TEXT and not aside)


def _span(symbols: list[str], name: str) -> tuple[int, int]:
    """Where the first element of that name begins and the last one ends."""
    begins = [at for at, symbol in enumerate(symbols) if name and _name(symbol) == name]
    ends = [at for at, symbol in enumerate(symbols) if name and _name(symbol) == "/" + name]
    if not begins:
        return 0, 0
    return begins[0], ends[-1] + 1 if len(ends) == len(begins) else len(symbols)     # an end tag may be missing

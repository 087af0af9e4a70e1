"""HTML pages as a run of text blocks, each labelled with the elements around it."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

# Comments, declarations, elements whose content is no markup (up to their end tag), and tags
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select|button)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
SPACE = re.compile(r"\s+")
# Elements that run on inside a block of text
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
# Elements whose end tag is often left out: one of these ends an open one of the same name
UNCLOSED = frozenset("p li dt dd tr td th option".split())


def label(name: str, attributes: str) -> str:
    """An element's name with its class, id and role names, such as ``div.no-sidebar``: words in lower case, without numbers."""
    names = " ".join(NAMES.findall(attributes)).replace('"', " ").replace("'", " ")
    spaced = re.sub(r"([a-z])([A-Z])", r"\1-\2", names).lower()
    words = {"-".join(re.findall(r"[a-z]+", token)) for token in spaced.split()}
    return ".".join([name, *sorted(words - {""})])


def text_blocks(page: str) -> Iterator[tuple[str, str]]:
    """Label path and text of each block in page order; white space is one space, empty blocks are left out."""
    path: list[str] = []
    parts: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, str]]:
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            yield "/".join(path), text

    for tag in MARKUP.finditer(page):
        parts.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in INLINE:
            continue
        yield from block()
        if name in EMPTY:
            continue
        names = [x.partition(".")[0] for x in path]
        if tag[2]:
            if name in names:
                del path[len(names) - 1 - names[::-1].index(name):]
        else:
            if name in UNCLOSED and names and names[-1] == name:
                path.pop()
            path.append(label(name, tag[4]) if tag[4] else name)
    parts.append(page[at:])
    yield from block()

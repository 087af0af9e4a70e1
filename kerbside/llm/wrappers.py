"""Page wrappers: union-free regular expressions over the blocks of a site's pages.

A wrapper is a sequence of items that every page of a site matches.  An item is
a block label or a group of them, and may be optional or repeat.  Wrappers are
inferred by folding repeats in one page's blocks and aligning the result with
the wrapper so far: what only one side has becomes optional, and what the
alignment puts side by side becomes a repeat.  Every label in the expression is
a slot with what is known of its texts, so two blocks with the same label but
another place on the page are told apart.

A site whose pages differ a lot would need an ever longer expression.  One that
grows too long is loosened: parts that keep coming back become a repeated group
in any order, and labels lose their class names if that is not enough.  It still
matches every page.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

# Longest group of blocks that is recognised as repeating
LONGEST_GROUP = 8
# Different pages from which on a text that is the same on all of them counts as template
TEMPLATE_PAGES = 3
# Slots from which on a wrapper is loosened
MOST_SLOTS = 200


class Slot(NamedTuple):
    """What is known of a slot's texts: checksums of up to TEMPLATE_PAGES different pages, characters, and the text's checksum while it is the same."""

    pages: tuple[int, ...]
    chars: int
    same: int | None

    def is_template(self) -> bool:
        """Whether the text is the same on several different pages."""
        return self.same is not None and len(self.pages) >= TEMPLATE_PAGES


class Item(NamedTuple):
    """A label with its ``slot``, or a group of items, that may be missing (``optional``) or come several times (``repeated``)."""

    what: str | tuple
    optional: bool = False
    repeated: bool = False
    slot: Slot | None = None


def next_on_page(left: Slot, right: Slot) -> Slot:
    """The texts of a slot that comes again on the same page, in a row."""
    return Slot(left.pages, left.chars + right.chars, zlib.crc32((right.same or 0).to_bytes(4, "little"), left.same or 0))


def on_other_page(left: Slot, right: Slot) -> Slot:
    """The texts of a slot on different pages."""
    pages = tuple(sorted({*left.pages, *right.pages})[:TEMPLATE_PAGES])
    return Slot(pages, left.chars + right.chars, left.same if left.same == right.same else None)


Join = Callable[[Slot, Slot], Slot]


def join_items(left: Item, right: Item, join: Join, repeated: bool = False) -> Item:
    """One item for two that have the same content."""
    flags = left.optional or right.optional, left.repeated or right.repeated or repeated
    if isinstance(left.what, str):
        return Item(left.what, *flags, join(left.slot, right.slot))
    return Item(tuple(join_items(a, b, join) for a, b in zip(left.what, right.what)), *flags)


def key(item: Item) -> object:
    """What an item matches, without its flags."""
    return item.what if isinstance(item.what, str) else tuple(map(key, item.what))


def fold(items: list[Item], join: Join) -> list[Item]:
    """Turn neighbours that repeat, alone or as a group, into one repeated item."""
    for size in range(1, LONGEST_GROUP + 1):
        out: list[Item] = []
        for item in items:
            out.append(item)
            if size == 1:
                if len(out) > 1 and key(out[-2]) == key(item):
                    last = out.pop()
                    both = join_items(out[-1], last, join, repeated=True)
                    out[-1] = both._replace(optional=out[-1].optional and last.optional)
                continue
            group, before = out[-size:], out[-size - 1:-size]
            if before and not isinstance(before[0].what, str) and key(before[0]) == tuple(map(key, group)):
                out[-size - 1:] = [Item(tuple(join_items(a, b, join) for a, b in zip(before[0].what, group)), before[0].optional, True)]
            elif len(out) >= 2 * size and list(map(key, out[-2 * size:-size])) == list(map(key, group)):
                out[-2 * size:] = [Item(tuple(join_items(a, b, join) for a, b in zip(out[-2 * size:-size], group)), False, True)]
        items = out
    return items


def held(item: Item) -> Iterator[Item]:
    """The single labels in an item."""
    if isinstance(item.what, str):
        yield item
    else:
        for part in item.what:
            yield from held(part)


def in_any_order(items: list[Item]) -> Item:
    """A repeated group that matches the labels of ``items`` in any order, with one slot for each label."""
    slots: dict[str, Slot] = {}
    for item in items:
        for part in held(item):
            slots[part.what] = on_other_page(slots[part.what], part.slot) if part.what in slots else part.slot
    return Item(tuple(Item(name, True, False, slots[name]) for name in sorted(slots)), True, True)


def bare(label: str) -> str:
    """A label path without class names; it starts with a slash, so that it is told from other labels."""
    return label if label.startswith("/") else "/" + re.sub(r"\.[^/]*", "", label)


def is_bare(items: tuple[Item, ...] | list[Item]) -> bool:
    return any(part.what.startswith("/") for item in items[:1] for part in held(item))


def without_names(item: Item) -> Item:
    return item._replace(what=bare(item.what) if isinstance(item.what, str) else tuple(map(without_names, item.what)))


def loosen(items: list[Item]) -> tuple[Item, ...]:
    """The same wrapper, or a looser one if it has more than MOST_SLOTS slots."""
    while sum(1 for item in items for _ in held(item)) > MOST_SLOTS:
        names = [{part.what for part in held(item)} for item in items]
        name, times = max(Counter(name for each in names for name in each).items(), key=lambda x: (x[1], x[0]))
        if times > 1:
            at = [place for place, each in enumerate(names) if name in each]
            items = [*items[:at[0]], in_any_order(items[at[0]:at[-1] + 1]), *items[at[-1] + 1:]]
        elif not is_bare(items):
            items = [without_names(item) for item in items]
        else:
            return (in_any_order(items),)
    return tuple(items)


def page_wrapper(blocks: list[tuple[str, str]], counted: bool = True) -> tuple[Item, ...]:
    """The wrapper of a single page, given as labels and texts; its slots have no characters unless ``counted``."""
    page = (zlib.crc32("\n".join(text for _, text in blocks).encode("utf-8", "replace")),)
    return loosen(fold([Item(name, slot=Slot(page, len(text) if counted else 0, zlib.crc32(text.encode("utf-8", "replace"))))
                        for name, text in blocks], next_on_page))


def merge(left: tuple[Item, ...], right: tuple[Item, ...]) -> tuple[Item, ...]:
    """One wrapper for the pages of both: the items that match what either side matches."""
    if is_bare(left) != is_bare(right):
        left, right = tuple(map(without_names, left)), tuple(map(without_names, right))
    out: list[Item] = []
    for kind, a, b, c, d in SequenceMatcher(None, [key(x) for x in left], [key(x) for x in right], autojunk=False).get_opcodes():
        if kind == "equal":
            out.extend(join_items(x, y, on_other_page) for x, y in zip(left[a:b], right[c:d]))
        else:
            out.extend(x._replace(optional=True) for x in (*left[a:b], *right[c:d]))
    return loosen(fold(out, on_other_page))


def places(bits: int) -> Iterator[int]:
    """The places of the ones in a number, from the lowest."""
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


class Matcher:
    """Finds which slot of a wrapper each block of a page fills.  Sets of slots are numbers with one bit for each slot."""

    def __init__(self, wrapper: tuple[Item, ...]):
        self.labels: list[str] = []
        self.slots: list[Slot] = []
        self.follow: list[int] = []
        self.first, _, _ = self._row(wrapper)
        self.bare = is_bare(wrapper)
        self.named: dict[str, int] = {}
        for slot, name in enumerate(self.labels):
            self.named[name] = self.named.get(name, 0) | 1 << slot

    def _row(self, items: tuple[Item, ...]) -> tuple[int, int, bool]:
        """Slots that can come first and last in a row of items, and whether the row can be empty."""
        first, last, empty = 0, 0, True
        for item in items:
            begins, ends, missing = self._one(item)
            for slot in places(last):
                self.follow[slot] |= begins
            first |= begins if empty else 0
            last = last | ends if missing else ends
            empty &= missing
        return first, last, empty

    def _one(self, item: Item) -> tuple[int, int, bool]:
        if isinstance(item.what, str):
            first = last = 1 << len(self.labels)
            empty = False
            self.labels.append(item.what)
            self.slots.append(item.slot)
            self.follow.append(0)
        else:
            first, last, empty = self._row(item.what)
        if item.repeated:
            for slot in places(last):
                self.follow[slot] |= first
        return first, last, empty or item.optional

    def match(self, labels: list[str]) -> list[int | None]:
        """The slot of each block; None for one that the expression has no place for."""
        steps: list[dict[int, int | None]] = []  # for each block: a slot that it can fill, and the slot before it
        start = self.first
        before: dict[int, int | None] = {}
        for label in map(bare, labels) if self.bare else labels:
            named = self.named.get(label, 0)
            found: dict[int, int | None] = dict.fromkeys(places(start & named))
            for earlier in sorted(before):
                if reached := self.follow[earlier] & named:
                    found.update(dict.fromkeys(places(reached), earlier))
                    named &= ~reached
            steps.append(found)
            if found:
                before, start = found, 0
        filled: list[int | None] = []
        wanted: int | None = None
        for found in reversed(steps):
            slot = (wanted if wanted in found else min(found)) if found else None
            filled.append(slot)
            wanted = found[slot] if found else wanted
        return filled[::-1]


def to_json(wrapper: tuple[Item, ...]) -> str:
    return json.dumps(wrapper)


def from_json(text: str) -> tuple[Item, ...]:
    def item(what: str | list, optional: bool, repeated: bool, slot: list | None) -> Item:
        return Item(what if isinstance(what, str) else tuple(item(*x) for x in what), optional, repeated, slot and Slot(tuple(slot[0]), *slot[1:]))

    return tuple(item(*x) for x in json.loads(text))


def pattern(wrapper: tuple[Item, ...]) -> str:
    """The wrapper as a readable regular expression."""
    def show(item: Item) -> str:
        body = item.what if isinstance(item.what, str) else f"({' '.join(map(show, item.what))})"
        return body + ("*" if item.optional and item.repeated else "?" if item.optional else "+" if item.repeated else "")

    return " ".join(map(show, wrapper))

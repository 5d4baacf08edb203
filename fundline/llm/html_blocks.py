"""HTML pages as sequences of text blocks with their tag paths."""

from __future__ import annotations

import html
import re

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|title)\b[^<>]*>.*?(?:</\1\s*>|$)|<[!?][^<>]*>"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|([^<]+|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset(("img", "wbr"))  # may stand inside a word
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)

Block = tuple[tuple[str, ...], str, float]


def text_blocks(page: str) -> list[Block]:
    """``(path, text, share of text in links)`` of each block that has text, in page order.

    A path holds the names of the open elements and the words of their class, id and role.
    Blocks end where a block-level element begins or ends. Character references are decoded
    and white space becomes single spaces. Scripts, styles, comments and the title are
    left out; a tag that another one begins in is text; elements that are never closed end with the element around them. The tags of the
    head are passed over, as pages may leave out the one that ends it.
    """
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    out: list[Block] = []
    linked = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            path = tuple(t for name, words in stack if name not in INLINE for t in (name, *words))
            out.append((path, text, min(linked / len(text), 1.0)))
        parts.clear()
        linked = 0

    for m in _TOKEN.finditer(page):
        text, name = m[5], m[3]
        if text is not None:
            parts.append(text)
            if any(n == "a" for n, _ in stack[-3:]):
                linked += len(text)
        elif name is not None:
            name = name.lower()
            if name in UNSEEN:
                continue
            if name in VOID or name == "head":
                parts.append(" ")
            elif m[2]:
                if name not in INLINE:
                    finish()
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == name:
                        del stack[i:]
                        break
                    if name in INLINE and stack[i][0] not in INLINE:
                        break
            else:
                if name not in INLINE:
                    finish()
                    while stack and (stack[-1][0] in INLINE or stack[-1][0] == "p" or stack[-1][0] == name == "li"):
                        stack.pop()
                words = tuple(w for v in _NAMES.findall(m[4]) for w in re.split(r"[^a-z]+", v.lower()) if w) if m[4] else ()
                stack.append((name, words))
    finish()
    return out

"""Single-pass HTML tokenizer that tolerates malformed markup."""

import re
from collections.abc import Iterator
from html import unescape

TEXT, START, END = range(3)

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <!--.*?(?:-->|\Z)
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Raw text elements, inside which only the matching end tag is parsed as markup.
_END_OF_RAW_TEXT = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# No code point has this many digits, and Python's int() rejects strings with thousands of them.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{64,};?")


def tokens(html: str) -> Iterator[tuple[int, str, str]]:
    """Yield ``(TEXT, decoded_text, "")``, ``(START, tag, raw_attributes)`` and ``(END, tag, "")``
    tokens. Comments, declarations and the content of raw text elements such as scripts are skipped.
    """
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield TEXT, _decode_entities(html[position : match.start()]), ""
        position = match.end()
        slash, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if slash:
            yield END, tag, ""
        elif tag in _END_OF_RAW_TEXT:
            if not attributes.endswith("/"):
                position = _END_OF_RAW_TEXT[tag].search(html, position).start()
        else:
            yield START, tag, attributes
            if attributes.endswith((" /", '"/', "'/")) or attributes == "/":
                yield END, tag, ""
    if position < len(html):
        yield TEXT, _decode_entities(html[position:]), ""


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict keyed by lowercase name."""
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text

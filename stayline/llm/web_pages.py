"""Extract the text, title and links from a captured HTTP response."""

from __future__ import annotations

import codecs
import html
import re
import zlib
from contextlib import suppress
from typing import NamedTuple

from stayline.llm.warc import Message

MAX_INFLATED_BYTES = 256 * 2**20

# HTML elements that start a new line, and those whose content is not rendered as text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption dd details div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td "
    "th tr ul".split()
)
_HIDDEN_TAGS = "script|style|title|template|noscript"

# Every branch can also match up to the end of the input, so malformed markup parses in linear time.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|({_HIDDEN_TAGS})(?=[\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    rf"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_LINK_ATTRIBUTES = {
    "a": "href",
    "link": "href",
    "base": "href",
    "img": "src",
    "iframe": "src",
}
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class Page(NamedTuple):
    """Content extracted from a response. Each link has its unresolved URL and source element."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def read_page(response: Message) -> Page | None:
    """Parse an HTML or plain-text response; return ``None`` for other media types.

    Raises ``ValueError`` if the body cannot be decompressed.
    """
    content_type = response.get("Content-Type") or "text/html"
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return None
    body = _inflate(extract_payload(response), response.get("Content-Encoding"))
    source = _decode(body, content_type)
    return (
        Page(source, None, [], []) if media_type == "text/plain" else parse_html(source)
    )


def extract_payload(response: Message) -> bytes:
    """Decode chunked transfer encoding; return the raw body if it is not validly chunked."""
    body, chunks, pos = response.body, [], 0
    if "chunked" in (response.get("Transfer-Encoding") or "").lower():
        with suppress(ValueError):
            while (
                size := int(
                    body[pos : (end := body.index(b"\n", pos))].split(b";")[0], 16
                )
            ) > 0:
                chunks.append(body[end + 1 : end + 1 + size])
                pos = body.index(b"\n", end + 1 + size) + 1
            return b"".join(chunks)
    return body


def parse_html(source: str) -> Page:
    """Parse HTML. The text is the title, then one line per block, with whitespace collapsed."""
    parts = _MARKUP.split(source.replace("\n", " "))
    text_parts = [parts[0]]
    title = None
    metas = []
    links = []
    for hidden_tag, content, tag, attributes, text in zip(
        *(parts[i::5] for i in range(1, 6))
    ):
        tag = (tag or hidden_tag or "").lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            text_parts.append("\n")
        elif tag in _LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag]):
                links.append({"element": tag, "url": url})
        elif tag == "meta":
            metas.append(_parse_attributes(attributes))
        elif tag == "title" and title is None:
            title = " ".join(_unescape(content or "").split())
        if text:
            text_parts.append(_unescape(text))
    lines = (" ".join(line.split()) for line in "".join(text_parts).split("\n"))
    return Page("\n".join(filter(None, (title, *lines))), title, metas, links)


def _parse_attributes(source: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(source)
    return {
        name.lower(): _unescape("".join(value)) for name, *value in reversed(matches)
    }


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds the ``int`` parsing limit.
        return text


def _inflate(body: bytes, content_encoding: str | None) -> bytes:
    content_encoding = (content_encoding or "identity").lower()
    if content_encoding == "identity":
        return body
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
            with suppress(zlib.error):
                decompressor = zlib.decompressobj(wbits)
                decompressed = decompressor.decompress(body, MAX_INFLATED_BYTES)
                if decompressor.eof:
                    return decompressed
    raise ValueError(f"the body cannot be unpacked as {content_encoding}")


def _decode(body: bytes, content_type: str) -> str:
    """Decode using the BOM, the header charset, the in-page charset or UTF-8, in that order."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    declared_charsets = _CHARSET.findall(content_type) or _CHARSET.findall(
        body[:1024].decode("latin-1")
    )
    for charset in bom_charsets + declared_charsets:
        with suppress(LookupError, UnicodeError):
            return body.decode(charset, "replace")
    return body.decode(errors="replace")

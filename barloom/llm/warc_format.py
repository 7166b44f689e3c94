"""Encode and decode WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION_LINE = b"WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RESPONSE, REVISIT = "response", "revisit"
NO_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_DIGEST_LABEL = "sha256:"


class Page(NamedTuple):
    """The id and URL of an archived page."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A decoded WARC record. Revisits omit the ``payload`` but include its size and digest."""

    page_id: int | None
    url: str | None
    record_id: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def encode_record(
    page: Page,
    payload: bytes,
    original: Page | None,
    occurrence: int,
    date: str,
    level: int,
) -> bytes:
    """Deterministically encode a response record, or a revisit record if ``original`` is given.

    ``occurrence`` counts earlier records with the same page and payload, to keep record ids unique.
    """
    digest = hashlib.sha256(payload).hexdigest()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = (
        b"HTTP/1.1 200 OK\r\n"
        + _encode_header(http_headers)
        + (b"" if original else payload)
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, digest, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": _DIGEST_LABEL + digest,
        "WARC-Block-Digest": _DIGEST_LABEL + hashlib.sha256(block).hexdigest(),
        "Page-ID": page.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, 0),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        VERSION_LINE + _encode_header(fields) + block + _BLANK_LINE, level, mtime=0
    )


def decode_records(archive: BinaryIO) -> Iterator[Record]:
    """Stream records written by ``encode_record``, raising on a digest or length mismatch."""
    with gzip.GzipFile(fileobj=archive, mode="rb") as stream:
        while first_line := stream.readline():
            if first_line != VERSION_LINE:
                raise ValueError(f"not the start of a WARC record: {first_line[:40]!r}")
            header_lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
            fields = dict(line.split(": ", 1) for line in header_lines)
            block = stream.read(int(fields["Content-Length"]))
            if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
                raise ValueError(
                    f"record {fields['WARC-Record-ID']} has the wrong length"
                )
            yield _parse_and_validate_record(fields, block)


def _parse_and_validate_record(fields: Mapping[str, str], block: bytes) -> Record:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = fields["WARC-Type"] == RESPONSE
    digest_inputs = {"WARC-Block-Digest": block}
    if is_response:
        digest_inputs["WARC-Payload-Digest"] = payload
    for name, content in digest_inputs.items():
        if fields[name] != _DIGEST_LABEL + hashlib.sha256(content).hexdigest():
            raise ValueError(
                f"record {fields['WARC-Record-ID']} doesn't match its {name}"
            )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return Record(
        page_id,
        url=None if fields["WARC-Target-URI"] == NO_URL else fields["WARC-Target-URI"],
        record_id=fields["WARC-Record-ID"],
        record_type=fields["WARC-Type"],
        refers_to=refers_to,
        payload_bytes=(
            len(payload)
            if is_response
            else int(http_headers.rpartition(b"Content-Length: ")[2])
        ),
        payload_digest=fields["WARC-Payload-Digest"].removeprefix(_DIGEST_LABEL),
        payload=payload if is_response else None,
    )


def _encode_header(fields: Mapping[str, object]) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode() + b"\r\n"


def _target_uri(page: Page) -> str:
    """Percent-encode spaces, control and non-ASCII characters so the URL can't break a header."""
    return quote(page.url, safe=punctuation) if page.url else NO_URL


def _record_id(page: Page, digest: str, occurrence: int) -> str:
    name = f"{page.url!a} {page.page_id} {digest} {occurrence}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

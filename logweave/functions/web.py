"""URL and IPv4 column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated groups of one to three ASCII digits.
IPV4_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url: Column | str) -> Column:
    """Host of a URL: the text after the first ``://`` up to the next ``/``,
    ``?``, ``#`` or the end, without ``user@`` and ``:port``.

    Case and non-ASCII letters are kept as written; the result is null when
    ``://`` is missing or the host is empty. Unlike a strict URL parser this
    accepts underscores, non-ASCII letters and spaces in the path, as a lenient
    web-log reader must.
    """
    u = _col(url)
    authority = F.regexp_extract(u, r"://([^/?#]*)", 1)
    without_user = F.regexp_replace(authority, r"^.*@", "")
    without_port = F.regexp_replace(without_user, r"(?s):.*", "")
    return F.when(without_port != F.lit(""), without_port)


def ip_number(ip: Column | str) -> Column:
    """Numeric value ``a*2^24 + b*2^16 + c*2^8 + d`` of a dotted IPv4 address.

    Only four groups of 1-3 digits, each at most 255, have a number (leading
    zeros allowed); anything else (IPv6, words, spaces, three groups, 256)
    gives null.
    """
    c = _col(ip)
    parts = F.split(c, r"\.", -1)
    octets = [F.get(parts, i).cast("bigint") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    value = (octets[0] * F.lit(16777216) + octets[1] * F.lit(65536)
             + octets[2] * F.lit(256) + octets[3])
    return F.when(c.rlike(IPV4_PATTERN) & in_range, value)


def ip_text(number: Column | str) -> Column:
    """Dotted text of a numeric IPv4 address (inverse of :func:`ip_number`)."""
    n = _col(number)
    return F.concat_ws(
        ".",
        F.shiftright(n, 24).bitwiseAND(255).cast("string"),
        F.shiftright(n, 16).bitwiseAND(255).cast("string"),
        F.shiftright(n, 8).bitwiseAND(255).cast("string"),
        n.bitwiseAND(255).cast("string"),
    )

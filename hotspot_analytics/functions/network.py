"""IPv4 and CIDR expressions (Spark has no address type)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"
_CIDR = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})/([0-9]{1,2})$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _octets_to_long(text: Column, pattern: str) -> Column:
    parts = [F.regexp_extract(text, pattern, i).cast("long") for i in range(1, 5)]
    ok = text.rlike(pattern)
    for p in parts:
        ok = ok & (p <= 255)
    value = (parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3])
    return F.when(ok, value)


def ipv4_to_long(col: Column | str) -> Column:
    """The address as a number in [0, 2^32), or null when it is not dotted IPv4."""
    return _octets_to_long(_c(col), _IPV4)


def cidr_prefix(col: Column | str) -> Column:
    """The prefix length of ``a.b.c.d/p``, or null when the text is not IPv4 CIDR."""
    c = _c(col)
    p = F.regexp_extract(c, _CIDR, 5).cast("int")
    return F.when(_octets_to_long(c, _CIDR).isNotNull() & (p <= 32), p)


def cidr_network(col: Column | str) -> Column:
    """The network number of ``a.b.c.d/p`` (host bits cleared)."""
    c = _c(col)
    p = cidr_prefix(c)
    return F.when(p.isNotNull(), network_key(_octets_to_long(c, _CIDR), p))


def network_key(address: Column, prefix: Column | int) -> Column:
    """The top ``prefix`` bits of an address, as the equi-join key of its network."""
    p = F.lit(prefix) if isinstance(prefix, int) else prefix
    return F.floor(address / F.pow(F.lit(2), F.lit(32) - p)).cast("long")


def octet_over_255(col: Column | str) -> Column:
    """True when any dotted part of an address exceeds 255 (the parts are digits)."""
    parts = F.split(_c(col), r"\.")
    return F.exists(parts, lambda o: F.coalesce(o.try_cast("int") > 255, F.lit(True)))

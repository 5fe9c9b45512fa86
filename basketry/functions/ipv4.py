"""IPv4 address and CIDR block expressions.

Everything here is a plain Spark Column expression, so it runs inside
whole-stage code generation and never leaves the JVM.

Rules shared by every report that locates a buyer:

* A valid address is four dot-separated decimal numbers 0-255, made of
  ASCII digits only (leading zeros allowed; no spaces, signs or other text).
* Its numeric key is a*2^24 + b*2^16 + c*2^8 + d, a bigint in 0 .. 2^32-1.
* A network row ``a.b.c.d/p`` is well formed when ``a.b.c.d`` is valid and
  ``p`` is an integer 0-32.  Host bits in ``a.b.c.d`` are masked off.
* Its usable range is the host addresses strictly between the block's first
  (network) and last (broadcast) address.  Blocks with p = 31 or 32 have none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One octet 0-255, leading zeros allowed: validated by the pattern itself, so
# the numeric parts can be cast without range checks or overflow.
_OCTET = r"0*(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# A prefix length 0-32, leading zeros allowed.
_PREFIX = r"0*(?:3[0-2]|[12]?\d)"
# Full-match patterns; ``\z`` anchors at the true end (``$`` would also accept a
# trailing newline) and ``\d`` matches ASCII digits only.
ADDRESS_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
CIDR_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}/{_PREFIX}\z"

MAX_USABLE_PREFIX = 30


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dotted_key(text: Column | str) -> Column:
    """Key of text already known to be four dot-separated numbers 0-255."""
    text = _col(text)
    parts = [
        F.substring_index(text, ".", 1),
        F.substring_index(F.substring_index(text, ".", 2), ".", -1),
        F.substring_index(F.substring_index(text, ".", 3), ".", -1),
        F.substring_index(text, ".", -1),
    ]
    a, b, c, d = (p.cast("bigint") for p in parts)
    return a * F.lit(16777216) + b * F.lit(65536) + c * F.lit(256) + d


def ipv4_key(address: Column | str) -> Column:
    """The bigint key of a dotted IPv4 address, null when it is not valid."""
    text = _col(address)
    return F.when(text.rlike(ADDRESS_PATTERN), dotted_key(text))


def is_valid_ipv4(address: Column | str) -> Column:
    """True for a valid dotted IPv4 address, false otherwise (null input gives false)."""
    return F.coalesce(_col(address).rlike(ADDRESS_PATTERN), F.lit(False))


def cidr_prefix(network: Column | str) -> Column:
    """Prefix length 0-32 of a well-formed CIDR string, null when malformed."""
    text = _col(network)
    return F.when(text.rlike(CIDR_PATTERN), F.substring_index(text, "/", -1).cast("int"))


def cidr_address(network: Column | str) -> Column:
    """Numeric key of the address part of a well-formed CIDR string (host bits kept)."""
    text = _col(network)
    return F.when(text.rlike(CIDR_PATTERN), dotted_key(F.substring_index(text, "/", 1)))


def block_size(prefix: Column) -> Column:
    """Number of addresses in a block: 2^(32 - prefix), as bigint."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.lit(32) - prefix)


def block_base(address_key: Column, prefix: Column) -> Column:
    """First (network) address of the block of ``prefix`` holding ``address_key``."""
    size = block_size(prefix)
    return address_key - F.pmod(address_key, size)


def host_low(address_key: Column, prefix: Column) -> Column:
    """Lowest usable host of the block: its network address plus one."""
    return block_base(address_key, prefix) + F.lit(1)


def host_high(address_key: Column, prefix: Column) -> Column:
    """Highest usable host of the block: its broadcast address minus one."""
    return block_base(address_key, prefix) + block_size(prefix) - F.lit(2)

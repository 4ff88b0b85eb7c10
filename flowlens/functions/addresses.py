"""Compact binary address encoding for shuffles and scratch tables, whose codecs can't compress random hex digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_ADDRESS_PATTERN = r"^0x[0-9a-f]{40}\z"
_DIGITS, _TEXT = b"\x00", b"\x01"


def pack_address(address_col: str) -> Column:
    """Encode an address column as binary. A lowercase hex address takes 21 bytes; other strings are stored in full."""
    address = F.col(address_col)
    packed = F.concat(F.lit(_DIGITS), F.unhex(F.substr(address, F.lit(3))))
    return F.when(address.rlike(_HEX_ADDRESS_PATTERN), packed).otherwise(
        F.concat(F.lit(_TEXT), address.cast("binary"))
    )


def unpack_address(address_col: str) -> Column:
    """Decode a column encoded by ``pack_address`` back to the original strings."""
    payload = F.substr(address_col, F.lit(2))
    hex_address = F.concat(F.lit("0x"), F.lower(F.hex(payload)))
    return F.when(
        F.substring(address_col, 1, 1) == F.lit(_DIGITS), hex_address
    ).otherwise(payload.cast("string"))

"""Words of a text as the matching operators compare them."""

from __future__ import annotations

#: ASCII control, space and punctuation characters part words; all else belongs to them.
_PARTS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words as UTF-8; none for a null text."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_PARTS).split()

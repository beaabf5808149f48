"""Lower-cased words of letters, digits and non-ASCII characters, as UTF-8 bytes."""

#: Every other ASCII character separates words; A-Z become a-z.
_TABLE = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TABLE).split()

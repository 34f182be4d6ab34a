"""XML text built from string functions.

`to_xml` leaves '>' bare and passes on control characters that no XML reader accepts, so the
printer's elements are concatenated here, which also keeps them in generated code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, regexp_replace, replace, when

from tillroll.functions.text import null_to_empty

# Escapes in attribute values. The ampersand goes first because the others introduce one.
ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}
# Characters that XML 1.0 cannot carry at all, as the inside of a character class.
_INVALID_XML_CHARS = r"\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF"


def escape(text: Column) -> Column:
    """Text made safe for a double-quoted attribute. Most text needs only the one look."""
    safe = regexp_replace(text, f"[{_INVALID_XML_CHARS}]", "")
    for character, escaped in ESCAPES.items():
        safe = replace(safe, lit(character), lit(escaped))
    return when(
        text.rlike(f"[{_INVALID_XML_CHARS}{''.join(ESCAPES)}]"), safe
    ).otherwise(text)


def start_tag(name: str, attributes: Mapping[str, Column], childless: Column) -> Column:
    """An element's first tag. Null attributes are left out; values must be escaped already."""
    written = [
        concat(lit(f' {key}="'), value, lit('"')) for key, value in attributes.items()
    ]
    return concat_ws(
        "", lit(f"<{name}"), *written, when(childless, "/>").otherwise(">")
    )


def element(
    name: str, attributes: Mapping[str, Column], children: Column | None = None
) -> Column:
    """One element on one line. It closes itself if its children are null or ''."""
    if children is None:
        return start_tag(name, attributes, lit(True))
    childless = null_to_empty(children) == ""
    end_tag = when(~childless, f"</{name}>")
    return concat_ws("", start_tag(name, attributes, childless), children, end_tag)

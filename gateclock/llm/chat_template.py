"""Conversation turn delimiters, with escaping to prevent delimiter injection."""

import re
from collections.abc import Iterable

TURN_START = "<turn>"
TEXT_START = "<says>"
TURN_END = "</turn>"

_TURN_PATTERN = re.compile(f"{TURN_START}(.*?){TEXT_START}(.*?){TURN_END}", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class ChatTemplate:
    r"""Formats a turn as `<turn>role<says>text</turn>`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of every
    delimiter and `reserved` string. For example, `</turn>` becomes `<\/turn>`. This prevents content from injecting
    control strings.
    """

    def __init__(self, reserved: Iterable[str] = ()):
        control_strings = (TURN_START, TEXT_START, TURN_END, *reserved)
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in control_strings
        )
        self._needs_escape = re.compile("|".join([r"\\", *first_char_patterns]))

    def escape(self, text: str) -> str:
        return self._needs_escape.sub(lambda match: match[0] + "\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def parts(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the prefix, escaped text and suffix of a formatted turn."""
        return (
            f"{TURN_START}{self.escape(role)}{TEXT_START}",
            self.escape(text),
            TURN_END,
        )

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into unescaped (role, text) pairs."""
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in _TURN_PATTERN.findall(formatted)
        ]

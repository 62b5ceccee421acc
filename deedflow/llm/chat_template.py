"""Chat template for rendering conversation turns to a single string and parsing them back."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``separator``, text and ``closing``.

    The three markers become special tokens. Together with the ``reserved`` strings, which are
    special to other tokenizers and templates, they make up the control strings. A control string in
    a role or text is escaped by inserting a backslash after its first character, even if there are
    backslashes there already. All other text is unchanged.
    """

    opening: str = "<|turn|>"
    separator: str = "<|text|>"
    closing: str = "<|end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        controls = (*self.markers, *self.reserved)
        first_chars = {control[:1] for control in controls}
        suffixes = [control[1:] for control in controls]
        if (
            "\\" in "".join(controls)
            or not all(suffixes)
            or first_chars & set("".join(suffixes))
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and no character after the "
                "first with which any of them begins"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The turn delimiters, in the order they are rendered."""
        return self.opening, self.separator, self.closing

    def escape(self, text: str) -> str:
        """Escape every control string in the text."""
        return self._control.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    def unescape(self, text: str) -> str:
        """Restore escaped control strings. Inverse of ``escape``."""
        return self._control.sub(lambda match: match[0].replace("\\", "", 1), text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the turns rendered as one string, and the character span of each turn's text."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = self.opening + self.escape(role) + self.separator
            body = self.escape(text)
            parts += header, body, self.closing
            spans.append((offset + len(header), offset + len(header) + len(body)))
            offset = spans[-1][1] + len(self.closing)
        return "".join(parts), spans

    def parse(self, rendered: str) -> list[Turn]:
        """Parse a rendered conversation into turns. Inverse of ``render``."""
        raw_turns = (
            turn.removeprefix(self.opening)
            for turn in rendered.split(self.closing)[:-1]
        )
        return [
            Turn(*map(self.unescape, turn.split(self.separator))) for turn in raw_turns
        ]

    @cached_property
    def _control(self) -> re.Pattern:
        """Regex for a control string with zero or more backslashes after its first character."""
        controls = (*self.markers, *self.reserved)
        return re.compile(
            "|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in controls)
        )

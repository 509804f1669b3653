"""A chat template with round-trip validation of its rendered output.

Content that looks like a marker could end its turn early or inject another. To prevent this, each rendered turn
is parsed, compared with its source, and escaped more aggressively until the two match. Content without conflicts
is left unchanged. Escapes are numeric character references, so no marker remains in the content for a tokenizer
to mistake for a special token.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

_CHAR_REFERENCE = re.compile(r"&#([0-9]{1,7});")


class Turn(NamedTuple):
    role: str
    text: str


class GrammarError(ValueError):
    """Raised when text does not conform to the template's grammar."""


def _instruction_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format with opening and closing ``markers`` per role. Other roles are named between ``role_markers``."""

    markers: dict[str, tuple[str, str]] = field(default_factory=_instruction_markers)
    role_markers: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and its loss mask: the code point spans of the trained roles' content."""
        turns = list(turns)
        text = "".join(map(self._render_turn, turns))
        parsed = list(self._scan(text))
        if [turn for turn, _ in parsed] != turns:
            raise GrammarError(
                "the template's markers run into each other between turns"
            )
        return text, [span for turn, span in parsed if turn.role in self.trained_roles]

    def parse(self, text: str) -> list[Turn]:
        """Parse rendered text into turns in a single left-to-right pass."""
        return [turn for turn, _ in self._scan(text)]

    def _render_turn(self, turn: Turn) -> str:
        for escape_pattern in self._escape_levels:
            role, content = (
                escape_pattern.sub(lambda match: f"&#{ord(match[0])};", part)
                for part in turn
            )
            before_role, after_role, after_text = self.role_markers
            opener, closer = self.markers.get(
                turn.role, (before_role + role + after_role, after_text)
            )
            if self._reads_back(opener + content + closer, turn):
                return opener + content + closer
        raise GrammarError("the template's markers conflict with its escapes")

    def _reads_back(self, rendered: str, turn: Turn) -> bool:
        try:
            return self.parse(rendered) == [turn]
        except GrammarError:
            return False

    def _scan(self, text: str) -> Iterator[tuple[Turn, tuple[int, int]]]:
        marker_matches, position = self._any_marker.finditer(text), 0

        def expect(marker: str) -> re.Match:
            match = next(marker_matches, None)
            if match is None or match[0] != marker:
                raise GrammarError(
                    f"the turn at {position} doesn't go on with {marker}"
                )
            return match

        for opener in marker_matches:
            if opener.start() != position:
                break
            if opener[0] == self.role_markers[0]:
                role_start = opener.end()
                opener = expect(self.role_markers[1])
                role = unescape(text[role_start : opener.start()])
                closer = expect(self.role_markers[2])
            elif opener[0] in self._role_of:
                role = self._role_of[opener[0]]
                closer = expect(self.markers[role][1])
            else:
                break
            yield Turn(role, unescape(text[opener.end() : closer.start()])), (
                opener.end(),
                closer.start(),
            )
            position = closer.end()
        if position != len(text):
            raise GrammarError(f"no turn starts at {position}")

    @cached_property
    def _role_of(self) -> dict[str, str]:
        return {opener: role for role, (opener, _) in self.markers.items()}

    @cached_property
    def _all_markers(self) -> list[str]:
        return sorted(
            [
                *self.role_markers,
                *(marker for pair in self.markers.values() for marker in pair),
            ],
            key=len,
        )[::-1]

    @cached_property
    def _any_marker(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._all_markers)))

    @cached_property
    def _escape_levels(self) -> list[re.Pattern]:
        """Patterns to escape, weakest first: nothing, the start of each marker or escape, all marker characters and ``&``."""
        reserved_starts = f"(?={self._any_marker.pattern}|{_CHAR_REFERENCE.pattern})."
        reserved_chars = f"[&{re.escape(''.join(self._all_markers))}]"
        return [
            re.compile(pattern, re.DOTALL)
            for pattern in (r"\A(?!)", reserved_starts, reserved_chars)
        ]


def unescape(content: str) -> str:
    """Decode numeric character references to restore a turn's original text."""
    return _CHAR_REFERENCE.sub(
        lambda match: chr(int(match[1])) if int(match[1]) <= 0x10FFFF else match[0],
        content,
    )

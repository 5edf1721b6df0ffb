"""Chat template for serializing conversation turns as text and as tokens."""

import re
from dataclasses import astuple, dataclass
from functools import cached_property

import numpy as np

from review_lakehouse.llm.byte_bpe import BytePairCodec


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``role_start`` role ``role_end`` text ``turn_end``.

    The three markers are special tokens with the first ids after the vocabulary, which no text can produce.
    In text form, a marker inside a role or text is escaped with a backslash after its first character, and
    an already escaped marker gets one more. Both forms therefore round-trip losslessly.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self) -> None:
        first_chars = {marker[:1] for marker in self.markers}
        suffixes = [marker[1:] for marker in self.markers]
        has_prefix_conflict = sum(
            a.startswith(b) for a in self.markers for b in self.markers
        ) > len(self.markers)
        if (
            has_prefix_conflict
            or not all(suffixes)
            or "\\" in "".join(self.markers)
            or first_chars & set("".join(suffixes))
        ):
            raise ValueError(
                "markers need two characters or more, no backslash, and no way to overlap"
            )

    @cached_property
    def markers(self) -> tuple[str, ...]:
        return astuple(self)

    def escape(self, text: str) -> str:
        return self._marker_starts.sub(r"\1\\\2", text)

    def unescape(self, text: str) -> str:
        return self._marker_starts.sub(lambda match: match[1] + match[2][1:], text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into (role, text) pairs."""
        start, middle, end = map(re.escape, self.markers)
        turns = re.findall(f"{start}(.*?){middle}(.*?){end}", formatted, re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    def encode_turn(
        self, codec: BytePairCodec, role: str, text: str
    ) -> tuple[np.ndarray, int]:
        """Return a turn's token ids and the offset at which its text begins."""
        role_ids = codec.encode(self.escape(role))
        text_ids = codec.encode(self.escape(text))
        start, middle, end = ([codec.size + idx] for idx in range(len(self.markers)))
        return (
            np.concatenate([start, role_ids, middle, text_ids, end], dtype=np.int32),
            len(role_ids) + 2,
        )

    def spellings(self, codec: BytePairCodec) -> np.ndarray:
        """Return the token bytes indexed by id, including the markers."""
        return np.array(
            [*codec.spellings[: codec.size], *map(str.encode, self.markers)],
            dtype=object,
        )

    @cached_property
    def _marker_starts(self) -> re.Pattern:
        """Regex matching the first character of a marker, escaped or not, and any backslashes after it."""
        first_chars = "".join(re.escape(marker[0]) for marker in self.markers)
        suffixes = "|".join(
            rf"(?<={re.escape(marker[0])})\\*{re.escape(marker[1:])}"
            for marker in self.markers
        )
        return re.compile(rf"([{first_chars}])(?={suffixes})(\\*)")

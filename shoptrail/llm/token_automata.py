"""Templates with optional and replaceable regions, compiled to word-level automata.

The markup follows that of SPDX license templates:

``<<beginOptional>>`` ... ``<<endOptional>>``  optional text; regions can nest
``<<var;match=one|or another>>``               one of several alternatives
``<<var;words=12>>``                           any 1 to 12 words, such as a copyright holder

All other text is mandatory. Only words are compared, so ASCII case, punctuation, line breaks and
comment markers are ignored.
"""

import re
import string
from collections.abc import Iterator, Sequence

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_ANY_WORD = b"*"

_WORD_BYTES = (string.digits + string.ascii_letters).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


def tokenize(text: bytes) -> list[bytes]:
    """Split text into runs of digits, letters and non-ASCII bytes, lowercasing ASCII letters."""
    return text.translate(_NORMALIZATION_TABLE).split()


class TokenAutomaton:
    """A position automaton with one state per template word and no epsilon transitions."""

    def __init__(self, markup: str) -> None:
        self._moves: list[dict[bytes, set[int]]] = [{}]
        self._mandatory: set[bytes] = set()

        end_states, optional_stack = {0}, []
        for index, part in enumerate(_TAG.split(markup)):
            name, _, value = part.partition("=")
            if index % 2 == 0:
                words = tokenize(part.encode())
                end_states = self._chain(end_states, words)
                self._mandatory.update([] if optional_stack else words)
            elif name == "beginOptional":
                optional_stack.append(end_states)
            elif name == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif name == "var;match":
                choices = (tokenize(choice.encode()) for choice in value.split("|"))
                end_states = {
                    state
                    for words in choices
                    for state in self._chain(end_states, words)
                }
            elif name == "var;words" and int(value) > 0:
                first_state = len(self._moves)
                self._chain(end_states, [_ANY_WORD] * int(value))
                end_states = set(range(first_state, len(self._moves)))
            else:
                raise ValueError(f"Unexpected <<{part}>> in a template.")
        if optional_stack or 0 in end_states or _ANY_WORD in self._moves[0]:
            raise ValueError(
                "A template needs mandatory words, a fixed start and closed regions."
            )
        self._accepting = end_states

    def find(
        self, words: list[bytes], vocabulary: set[bytes]
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(start, stop)`` for the longest match at each position.

        Matches contained in an earlier one are skipped. ``vocabulary`` is the set of ``words``,
        used as a fast prefilter that rejects most texts.
        """
        if not self._mandatory <= vocabulary:
            return
        start_words = vocabulary.intersection(self._moves[0])
        max_stop = 0
        for start in sorted(
            pos for word in start_words for pos in _find_word_positions(words, word)
        ):
            if (stop := self._longest_match(words, start)) > max_stop:
                max_stop = stop
                yield start, stop

    def _chain(self, end_states: set[int], words: Sequence[bytes]) -> set[int]:
        for word in words:
            for state in end_states:
                self._moves[state].setdefault(word, set()).add(len(self._moves))
            end_states = {len(self._moves)}
            self._moves.append({})
        return end_states

    def _longest_match(self, words: list[bytes], start: int) -> int:
        states, pos, stop = {0}, start, 0
        while states and pos < len(words):
            states = {
                target
                for state in states
                for word in (words[pos], _ANY_WORD)
                for target in self._moves[state].get(word, ())
            }
            pos += 1
            if states & self._accepting:
                stop = pos
        return stop


def _find_word_positions(words: list[bytes], word: bytes) -> Iterator[int]:
    pos = -1
    for _ in range(words.count(word)):
        yield (pos := words.index(word, pos + 1))

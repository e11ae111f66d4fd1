"""Multi-pattern glob matching with a bit-parallel Shift-And automaton (Baeza-Yates and Gonnet, 1992).

``*`` matches any characters except ``/``, ``**`` matches any characters, and ``?`` matches one character
except ``/``. A backslash escapes the next character. A pattern must match the whole text.
"""

import re
from collections.abc import Sequence

import numpy as np

from wordloom.llm.arrays import lengths_to_offsets

STATE_WORDS = 1 << 17

_BYTES = np.arange(256)
_NOT_SLASH = _BYTES != ord("/")
_UTF8_CONTINUATION = _BYTES >> 6 == 2
_MATCH_NONE = np.zeros(256, bool)


def escape(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


class GlobAutomaton:
    """All patterns concatenated into one bit mask, with a start bit per pattern and a bit per byte to match.

    ``*`` and ``**`` need no bit of their own: they add a self-loop on the previous state for the bytes they accept.
    """

    def __init__(self, patterns: Sequence[str]):
        transitions, self_loops, start_bits = [], [], []
        for pattern in patterns:
            start_bits.append(len(transitions))
            transitions.append(_MATCH_NONE)
            self_loops.append(_MATCH_NONE)
            for token in re.findall(r"\*+|\\.|.", pattern, re.DOTALL):
                if token.startswith("*"):
                    self_loops[-1] = _NOT_SLASH | (len(token) > 1)
                elif token == "?":
                    transitions.append(_NOT_SLASH & ~_UTF8_CONTINUATION)
                    self_loops.append(_UTF8_CONTINUATION)
                else:
                    for byte in token[-1].encode():
                        transitions.append(_BYTES == byte)
                        self_loops.append(_MATCH_NONE)
        bits = np.arange(len(transitions))
        self._last_bits = np.array([*start_bits, len(transitions)])[1:] - 1
        self._enter, self._stay = (
            _pack_bits(np.array(masks, bool).reshape(-1, 256).T)
            for masks in (transitions, self_loops)
        )
        self._start, self._accept = _pack_bits(
            np.stack([np.isin(bits, start_bits), np.isin(bits, self._last_bits)])
        )

    def first_match(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        matches = np.full(len(texts), -1)
        longest_first = np.argsort([-len(text) for text in texts])
        batch_size = max(STATE_WORDS // len(self._start), 1)
        for start in range(0, len(texts), batch_size):
            batch_indices = longest_first[start : start + batch_size]
            accepted = (
                self._final_states([texts[index] for index in batch_indices])
                & self._accept
            )
            word_index = (accepted != 0).argmax(axis=1)
            word = accepted[np.arange(len(batch_indices)), word_index]
            lowest_bit = 64 * word_index + np.bitwise_count(~word & (word - 1))
            matches[batch_indices] = np.where(
                word != 0, np.searchsorted(self._last_bits, lowest_bit), -1
            )
        return matches

    def _final_states(self, texts: Sequence[bytes]) -> np.ndarray:
        data = np.frombuffer(b"".join(texts), np.uint8)
        lengths = np.array([len(text) for text in texts])
        starts = lengths_to_offsets(lengths)
        states = np.tile(self._start, (len(texts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            current = states[:n_active]
            byte = data[starts[:n_active] + position]
            shifted = current << 1
            shifted[:, 1:] |= current[:, :-1] >> 63
            current &= self._stay[byte]
            current |= shifted & self._enter[byte]
        return states


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags, [(0, 0), (0, 64 - flags.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )

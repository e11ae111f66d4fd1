"""Declarative chat templates: allowed role transitions and the markers around each role's text."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

ESCAPE = "&"


@dataclass(frozen=True)
class TurnFormat:
    """The markers around a role's text, and whether the text and closing marker are included in the loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine over roles, with an output format for each turn.

    ``transitions[state][role]`` is the next state; the first state listed is the initial state. A role
    with no format is written after the ``naming`` marker, followed by its text in the ``other`` format.
    """

    transitions: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]
    formats: Mapping[str, TurnFormat]
    begin: str = "<s>"
    naming: str = "[ROLE]"
    other: TurnFormat = TurnFormat("[TEXT]", "[/TEXT]")

    def __post_init__(self):
        target_states = {
            state
            for outgoing in self.transitions.values()
            for state in outgoing.values()
        }
        if undefined_states := (target_states | self.accepting) - set(self.transitions):
            raise ValueError(
                f"states without an entry in the transitions: {sorted(undefined_states)}"
            )
        for marker, other in product(self.controls, repeat=2):
            if not marker.strip("0123456789") or ESCAPE in marker or ";" in marker:
                raise ValueError(f"{marker!r} could be mistaken for an escape")
            overlaps = any(
                other.startswith(marker[start:]) for start in range(1, len(marker))
            )
            if overlaps or (marker != other and marker in other):
                raise ValueError(
                    f"{marker!r} and {other!r} overlap, so formatted text could not be read back"
                )

    @property
    def controls(self) -> list[str]:
        """All control markers, sorted. Escaped text never contains them."""
        markers = (
            marker
            for fmt in [*self.formats.values(), self.other]
            for marker in (fmt.opening, fmt.closing)
        )
        return sorted({self.begin, self.naming, *markers})

    def escape(self, text: Column) -> Column:
        """Escape ``&`` as ``&0;`` and the control markers as ``&1;``, ``&2;`` and so on."""
        for idx, control in enumerate([ESCAPE, *self.controls]):
            text = F.replace(text, F.lit(control), F.lit(f"{ESCAPE}{idx};"))
        return text

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        for idx, control in reversed(list(enumerate([ESCAPE, *self.controls]))):
            text = F.replace(text, F.lit(f"{ESCAPE}{idx};"), F.lit(control))
        return text


# An optional system turn, then alternating user and assistant turns, ending with the assistant.
INSTRUCT_TEMPLATE = ChatTemplate(
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting=frozenset({"answered"}),
    formats={
        "system": TurnFormat("<<SYS>>", "<</SYS>>"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[REPLY]", "</s>", learn_text=True),
    },
)

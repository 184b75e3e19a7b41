"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes.

The patterns are parsed into a position automaton (Glushkov), determinized by subset construction and minimized by
partition refinement (Moore). The result is a few arrays that tasks can use for vectorized matching.

Patterns may use literals, ``.``, classes, ``\\d \\s \\w \\n \\r \\t \\xHH``, groups, ``(?i:...)`` for case-insensitive
ASCII matching, ``|`` and the quantifiers ``? * + {m} {m,} {m,n}``.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it prevents matches from spanning texts.
SEPARATOR_BYTE = b"\xff"
# The state in which no match is in progress.
IDLE_STATE = 0
LANE_BYTES = 509
MAX_STATES = 100_000

_GROUP_RE = re.compile(r"\((\?i?:)?")
_SYMBOL_RE = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9A-Fa-f]{2}|\\[dDsSwWnrt\W]|[^\\\[(){|*+?^$]"
)
_QUANTIFIER_RE = re.compile(r"[?*+]|\{(\d+)(,?)(\d*)\}")
_QUANTIFIER_BOUNDS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


@dataclass(frozen=True)
class Automaton:
    """A DFA over bytes, whose next state is ``transitions[state, classes[byte]]``.

    Bit n of ``accepts[state]`` is set if a match of pattern n ends in that state.
    """

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    @classmethod
    def compile(cls, patterns: Sequence[str], anchored: bool = False) -> "Automaton":
        """Compile the patterns. Matches must start at the first byte if ``anchored``, and may start anywhere if not."""
        if len(patterns) > 63:
            raise ValueError("One automaton takes at most 63 patterns")
        nfa = _PositionAutomaton(patterns)
        classes, transitions, accepts = nfa.determinize(anchored)
        block_ids = _find_equivalent_states(transitions, accepts)
        representatives = np.unique(block_ids, return_index=True)[1]
        return cls(
            classes,
            block_ids[transitions[representatives]],
            accepts[representatives],
            int(block_ids[int(anchored)]),
        )

    @cached_property
    def rows(self) -> list[list[int]]:
        """The transition table as nested lists, which are faster than an array for scalar lookups."""
        return self.transitions.tolist()

    def states_after(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte. Only valid for an unanchored automaton.

        The input is split into lanes that advance in lockstep, each starting from the idle state. If the previous lane
        ends in a different state, the start of a lane is rescanned until it converges with the computed states.
        """
        symbols = self.classes[np.pad(data, (0, -len(data) % LANE_BYTES))]
        symbols_by_step = np.ascontiguousarray(symbols.reshape(-1, LANE_BYTES).T)
        lane_states = np.empty(symbols_by_step.shape, np.int32)
        current = np.full(symbols_by_step.shape[1], IDLE_STATE, np.int32)
        for pos, step_symbols in enumerate(symbols_by_step):
            lane_states[pos] = current = self.transitions.take(
                current * self.transitions.shape[1] + step_symbols
            )
        states = lane_states.T.ravel()
        states_view = memoryview(states)
        symbols = memoryview(symbols)
        rows = self.rows
        for pos in (
            np.flatnonzero(current != IDLE_STATE) * LANE_BYTES + LANE_BYTES
        ).tolist():
            while (
                pos < len(data)
                and (state := rows[states_view[pos - 1]][symbols[pos]])
                != states_view[pos]
            ):
                states_view[pos], pos = state, pos + 1
        return states[: len(data)]


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it can match the empty string."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    may_be_empty: bool = True


class _PositionAutomaton:
    """A Glushkov NFA with one state per pattern symbol, storing the bytes it matches and its follow set.

    Position 0 is the initial state shared by all patterns.
    """

    def __init__(self, patterns: Sequence[str]):
        self._bytes = [np.zeros(256, bool)]
        self._follows = [set()]
        self._accepts = [0]
        # In x{n,}, a match with more repetitions ends wherever one with fewer could, so the latter can be pruned.
        self._behind: dict[int, range] = {}
        for pattern_idx, pattern in enumerate(patterns):
            fragment, end = self._alternatives(pattern, 0, 0)
            if end < len(pattern):
                raise ValueError(f"Unbalanced parenthesis at {end} in {pattern}")
            self._follows[0] |= fragment.first
            for position in fragment.last | ({0} if fragment.may_be_empty else set()):
                self._accepts[position] |= 1 << pattern_idx

    def determinize(self, anchored: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the subset construction over equivalence classes of bytes that match the same symbols."""
        if self._accepts[0] and not anchored:
            raise ValueError(
                "A pattern that matches the empty string would be found everywhere"
            )
        class_masks, classes = np.unique(
            np.array(self._bytes).T, axis=0, return_inverse=True
        )
        positions_by_class = [
            frozenset(np.flatnonzero(mask).tolist()) for mask in class_masks
        ]
        subsets = [frozenset(), frozenset({0})] if anchored else [frozenset()]
        state_ids = {subset: state_id for state_id, subset in enumerate(subsets)}
        transitions = []
        for subset in subsets:
            successors = set(() if anchored else self._follows[0]).union(
                *(self._follows[pos] for pos in subset)
            )
            successors.difference_update(
                *[self._behind[pos] for pos in successors & self._behind.keys()]
            )
            targets = [positions & successors for positions in positions_by_class]
            for target in targets:
                if state_ids.setdefault(target, len(subsets)) == len(subsets):
                    subsets.append(target)
            transitions.append([state_ids[target] for target in targets])
            if len(subsets) > MAX_STATES:
                raise ValueError(
                    f"The patterns need over {MAX_STATES} states together; scan for them in two groups"
                )
        accepts = [
            reduce(int.__or__, (self._accepts[pos] for pos in subset), 0)
            for subset in subsets
        ]
        return (
            classes.ravel().astype(np.uint8),
            np.array(transitions, np.int32),
            np.array(accepts, np.int64),
        )

    def _alternatives(
        self, pattern: str, offset: int, flags: int
    ) -> tuple[_Fragment, int]:
        branch = _Fragment()
        while offset < len(pattern) and pattern[offset] not in "|)":
            fragment, offset = self._repeated(pattern, offset, flags)
            branch = self._then(branch, fragment)
        if pattern[offset : offset + 1] != "|":
            return branch, offset
        other_branches, offset = self._alternatives(pattern, offset + 1, flags)
        return (
            _Fragment(*(left | right for left, right in zip(branch, other_branches))),
            offset,
        )

    def _repeated(self, pattern: str, offset: int, flags: int) -> tuple[_Fragment, int]:
        atom, end = self._atom(pattern, offset, flags)
        if not (quantifier := _QUANTIFIER_RE.match(pattern, end)):
            return atom, end
        if quantifier[0] in _QUANTIFIER_BOUNDS:
            min_count, max_count = _QUANTIFIER_BOUNDS[quantifier[0]]
        else:
            min_count, max_count = int(quantifier[1]), (
                None
                if quantifier[2] and not quantifier[3]
                else int(quantifier[3] or quantifier[1])
            )
        copies = [
            atom,
            *(
                self._atom(pattern, offset, flags)[0]
                for _ in range(1, max_count or min_count)
            ),
        ][:max_count]
        if max_count is None:
            self._then(copies[-1], copies[-1])
        if max_count is None and not _GROUP_RE.match(pattern, offset):
            self._behind.update(
                {
                    min(copy.first): range(min(atom.first), min(copy.first))
                    for copy in copies
                }
            )
        fragment = _Fragment()
        for i in reversed(range(len(copies))):
            fragment = self._then(copies[i], fragment)
            fragment = fragment._replace(
                may_be_empty=fragment.may_be_empty or i >= min_count
            )
        return fragment, quantifier.end()

    def _atom(self, pattern: str, offset: int, flags: int) -> tuple[_Fragment, int]:
        if group := _GROUP_RE.match(pattern, offset):
            inner, end = self._alternatives(
                pattern, group.end(), re.IGNORECASE if group[1] == "?i:" else flags
            )
            if end == len(pattern):
                raise ValueError(f"Unbalanced parenthesis at {offset} in {pattern}")
            return inner, end + 1
        if not (symbol := _SYMBOL_RE.match(pattern, offset)) or not symbol[0].isascii():
            raise ValueError(f"Unsupported syntax at {offset} in {pattern}")
        byte_mask = np.zeros(256, bool)
        byte_mask[
            list(
                b"".join(
                    re.findall(
                        symbol[0].encode(), bytes(range(SEPARATOR_BYTE[0])), flags
                    )
                )
            )
        ] = True
        position = frozenset({len(self._bytes)})
        self._bytes.append(byte_mask)
        self._follows.append(set())
        self._accepts.append(0)
        return _Fragment(position, position, False), symbol.end()

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in left.last:
            self._follows[position] |= right.first
        first = left.first | right.first if left.may_be_empty else left.first
        last = left.last | right.last if right.may_be_empty else right.last
        return _Fragment(first, last, left.may_be_empty and right.may_be_empty)


def _find_equivalent_states(transitions: np.ndarray, accepts: np.ndarray) -> np.ndarray:
    """Return a block id for each state, shared by equivalent states. ``IDLE_STATE`` is always alone in block 0."""
    signatures, n_blocks = (
        np.column_stack([np.arange(len(accepts)) != IDLE_STATE, accepts]),
        0,
    )
    while True:
        signature_ids = {}
        block_ids = np.array(
            [
                signature_ids.setdefault(row.tobytes(), len(signature_ids))
                for row in signatures
            ],
            np.int32,
        )
        if len(signature_ids) == n_blocks:
            return block_ids
        signatures, n_blocks = np.column_stack(
            [block_ids, block_ids[transitions]]
        ), len(signature_ids)

"""All credentials in this file are fake test data."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tillwright.llm import queries
from tillwright.llm.automata import IDLE_STATE, Automaton

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def brute_force_scan(text):
    spans = [
        (rule_name, *match.span())
        for rule_name, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", "(?i:A)"]),
    lambda inner: st.one_of(
        st.tuples(inner, inner).map("".join),
        st.tuples(inner, inner).map(lambda pair: f"({pair[0]}|{pair[1]})"),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{3,}", "{0,2}"])).map(
            lambda pair: f"({pair[0]}{pair[1]})"
        ),
    ),
    max_leaves=6,
).filter(lambda pattern: not re.fullmatch(pattern, ""))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(PATTERNS, min_size=1, max_size=3), st.text("abc", min_size=1, max_size=9)
)
def test_automaton_accepts_at_match_end_positions(patterns, text):
    automaton = Automaton.compile(patterns)
    accept_masks = automaton.accepts[
        automaton.states_after(np.frombuffer(text.encode(), np.uint8))
    ]
    for end in range(1, len(text) + 1):
        for pattern_index, pattern in enumerate(patterns):
            expected = any(
                re.fullmatch(pattern, text[start:end]) for start in range(end + 1)
            )
            assert bool(accept_masks[end - 1] >> pattern_index & 1) == expected


def test_automaton_is_minimal():
    # The textbook DFA minimization example: four states plus a dead state.
    assert len(Automaton.compile(["(a|b)*abb"], anchored=True).transitions) == 5


def test_state_propagates_across_lanes():
    automaton = Automaton.compile(["<a*>"])
    states = automaton.states_after(
        np.frombuffer(b"<" + b"a" * 5000 + b">" + b"a" * 5000 + b">", np.uint8)
    )
    assert (
        np.flatnonzero(automaton.accepts[states]).tolist() == [5001]
        and states[-1] == IDLE_STATE
    )


@pytest.mark.parametrize(
    "pattern", ["(a", "a)", "a**", "a+?", r"\bword", "(?=a)", "^a", "é", "a?"]
)
def test_rejects_unsupported_pattern(pattern):
    with pytest.raises(ValueError):
        Automaton.compile([pattern])

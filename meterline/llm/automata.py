"""Probabilistic automata for string formats, inferred by merging prefix-tree states (ALERGIA).

Each state emits a character or stops. Transitions depend on the character class: digit, lowercase
or uppercase, with every other character in a class of its own. Random parts of a format therefore
share prefix-tree branches, while fixed letters are still captured by the emission probabilities.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

# Strings are ASCII, with code 0 as the end-of-string marker.
STOP = 0
SYMBOLS = 128

# Finish the last few strings of a batch in a scalar loop, which is much faster for very long ones.
_SMALL_BATCH_STRINGS = 16
_CHAR_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
CHAR_CLASS_TABLE = bytes.maketrans(
    "".join(_CHAR_CLASSES).encode(),
    "".join(group[0] * len(group) for group in _CHAR_CLASSES).encode(),
)[:SYMBOLS]


class Automaton(NamedTuple):
    """Log2 probabilities and next states, indexed by state and symbol. The start state is 0."""

    log_odds: np.ndarray
    following: np.ndarray

    def log_likelihoods(self, strings: Sequence[str]) -> np.ndarray:
        """Return each string's log2 probability, including ``STOP``. Vectorized across strings."""
        symbols = np.frombuffer("\0".join([*strings, ""]).encode(), np.uint8)
        sizes = np.array([len(value) + 1 for value in strings], int)
        totals = np.zeros(len(strings))
        ends = np.cumsum(sizes)
        active = np.arange(len(strings))
        pos = ends - sizes
        states = np.zeros_like(sizes)
        while len(active) > _SMALL_BATCH_STRINGS:
            current = symbols[pos]
            totals[active] += self.log_odds[states, current]
            mask = current != STOP
            active = active[mask]
            pos = pos[mask] + 1
            states = self.following[states, current][mask]
        for string_idx, start, state in zip(active, pos, states.tolist(), strict=True):
            for symbol in symbols[start : ends[string_idx]].tolist():
                totals[string_idx] += self.log_odds.item(state, symbol)
                state = self.following.item(state, symbol)
        return totals


@dataclass(eq=False)
class _State:
    emitted: Counter = field(default_factory=Counter)
    children: dict[int, "_State"] = field(default_factory=dict)


def infer_automaton(examples: Iterable[str], significance: float = 0.001) -> Automaton:
    """Infer an automaton from one or more examples using red-blue state merging.

    The most frequent blue (frontier) state is merged into the most frequent compatible red
    (retained) state, or promoted to red if none is compatible.
    """
    red_states = [_build_prefix_tree(examples)]
    while frontier := [
        (parent, symbol, child)
        for parent in red_states
        for symbol, child in sorted(parent.children.items())
        if child not in red_states
    ]:
        parent, symbol, state = max(frontier, key=lambda edge: edge[2].emitted.total())
        by_count = sorted(red_states, key=lambda red: -red.emitted.total())
        target = next(
            (red for red in by_count if _are_compatible(red, state, significance)), None
        )
        if target is None:
            red_states.append(state)
        else:
            parent.children[symbol] = target
            _merge_subtree(target, state)
    return _build_automaton(red_states)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example.encode():
            state.emitted[symbol] += 1
            if CHAR_CLASS_TABLE[symbol] not in state.children:
                state.children[CHAR_CLASS_TABLE[symbol]] = _State()
            state = state.children[CHAR_CLASS_TABLE[symbol]]
        state.emitted[STOP] += 1
    return root


def _are_compatible(target: _State, candidate: _State, significance: float) -> bool:
    """Apply Hoeffding's test to the symbol and class frequencies of both states' subtrees."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(target, candidate)]
    while stack:
        left, right = stack.pop()
        bound = scale * (left.emitted.total() ** -0.5 + right.emitted.total() ** -0.5)
        if bound < 1:
            left_freq, right_freq = _emission_frequencies(left), _emission_frequencies(
                right
            )
            if any(
                abs(left_freq[key] - right_freq[key]) > bound
                for key in left_freq | right_freq
            ):
                return False
            common = left.children.keys() & right.children.keys()
            stack += [
                (left.children[symbol], right.children[symbol]) for symbol in common
            ]
    return True


def _emission_frequencies(state: _State) -> Counter:
    frequencies = Counter()
    total = state.emitted.total()
    for symbol, count in state.emitted.items():
        frequencies["symbol", symbol] = count / total
        frequencies["class", CHAR_CLASS_TABLE[symbol]] += count / total
    return frequencies


def _merge_subtree(target: _State, subtree: _State) -> None:
    stack = [(target, subtree)]
    while stack:
        dest, source = stack.pop()
        dest.emitted.update(source.emitted)
        for symbol, child in source.children.items():
            if symbol in dest.children:
                stack.append((dest.children[symbol], child))
            else:
                dest.children[symbol] = child


def _build_automaton(states: list[_State]) -> Automaton:
    """Build an automaton that backs off to a pooled state, also used for unseen transitions."""
    counts = np.zeros((len(states) + 1, SYMBOLS))
    transitions = np.full(counts.shape, len(states))
    classes = np.frombuffer(CHAR_CLASS_TABLE, np.uint8)
    for row, state in enumerate(states):
        counts[row, list(state.emitted)] = list(state.emitted.values())
        for symbol, child in state.children.items():
            transitions[row, classes == symbol] = states.index(child)
    pooled = _smooth_counts(counts.sum(axis=0), np.full(SYMBOLS, 1 / SYMBOLS))
    return Automaton(np.log2(_smooth_counts(counts, pooled)), transitions)


def _smooth_counts(
    counts: np.ndarray, prior: np.ndarray, min_weight: float = 1
) -> np.ndarray:
    """Apply Witten-Bell smoothing, weighting the prior by the number of distinct symbols seen."""
    weight = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), min_weight)
    return (counts + weight * prior) / (counts.sum(axis=-1, keepdims=True) + weight)


def count_transitions(strings: bytes) -> np.ndarray:
    """Return a flattened matrix of symbol bigram counts for ``STOP``-delimited strings."""
    symbols = np.pad(np.frombuffer(strings, np.uint8), 1).astype(int)
    counts = np.bincount(symbols[:-1] * SYMBOLS + symbols[1:], minlength=SYMBOLS**2)
    counts[STOP] = 0
    return counts


def build_markov_chain(transition_counts: np.ndarray) -> Automaton:
    """Build a first-order Markov chain, smoothed towards staying in the same character class."""
    classes = np.frombuffer(CHAR_CLASS_TABLE, np.uint8)
    same_class = classes[:, None] == classes
    prior = 0.8 * same_class / same_class.sum(axis=1, keepdims=True) + 0.2 / SYMBOLS
    probabilities = _smooth_counts(
        transition_counts.reshape(SYMBOLS, SYMBOLS), prior, SYMBOLS
    )
    return Automaton(np.log2(probabilities), np.tile(np.arange(SYMBOLS), (SYMBOLS, 1)))

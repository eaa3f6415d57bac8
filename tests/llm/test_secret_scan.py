"""Tests for secret detection rules and learned token formats. All credentials are synthetic."""

import random
import re
import string

import numpy as np
from meterline.llm.automata import infer_automaton

RNG = random.Random(6)


def generate_random_token(prefix, alphabet, length):
    return prefix + "".join(RNG.choices(alphabet, k=length))


def generate_service_key():
    return generate_random_token("zq_", string.ascii_letters + string.digits, 30)


def reference_secret_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_state_merging_yields_small_automaton_that_generalises():
    examples = [
        generate_random_token("AB-", string.digits + "abc", RNG.randint(5, 40))
        for _ in range(400)
    ]
    automaton = infer_automaton(examples)
    assert len(automaton.following) < 20
    assert np.allclose((2**automaton.log_odds).sum(axis=1), 1)
    unseen_score, wrong_prefix_score, wrong_body_score = automaton.log_likelihoods(
        ["AB-90c1b7a2", "BA-90c1b7a2", "AB-90x1y7z2"]
    )
    assert unseen_score > max(wrong_prefix_score, wrong_body_score) + 20

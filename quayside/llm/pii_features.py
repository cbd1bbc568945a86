"""Candidate span generation and span-level feature extraction for PII detection.

An entity either contains an *anchor* (a digit, an '@', an access key prefix or a cue word such as 'password' or 'Mrs')
or closely follows a cue word. Tokens far from any anchor are never part of an entity, so a text splits into independent
windows and plain prose needs only one regex search. Each window includes its candidates' tokens and their context, so
decoding it gives the same result as decoding the full text.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import xxhash

from quayside.llm.batches import bounds_of
from quayside.llm.pii_patterns import extract_digits, luhn_sum
from quayside.llm.semi_crf import Lattice
from quayside.llm.words import HASH_MULTIPLIER

FEATURE_BITS = 18
MAX_SPAN_TOKENS, MAX_SPAN_WORDS = 17, 8
CUE_WINDOW_TOKENS = 4
CONTEXT_TOKENS = MAX_SPAN_TOKENS + CUE_WINDOW_TOKENS + 1
REMEMBERED_TOKENS = 100_000
LONGEST_REMEMBERED = 32
BLOCK_TOKENS = 2048

STREET_WORDS = [
    "Street",
    "Avenue",
    "Road",
    "Lane",
    "Drive",
    "Boulevard",
    "St",
    "Ave",
    "Rd",
]
_CUES = [
    "mr",
    "mrs",
    "ms",
    "dr",
    "prof",
    "name",
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "key",
    "dot",
]
# Prefixes of common access key formats. These keys may not contain a digit to anchor on.
_KEY_PREFIXES = ["AKIA", "ghp_", "sk_live_", "xoxb-"]
_ANY_CUE = f"(?i:{'|'.join(_CUES)})"
_ANY_PREFIX = "|".join(_KEY_PREFIXES)
# Underscores act as separators, as in tokenization. The first pattern is for RE2, which does not support lookarounds.
ANCHOR = rf"[0-9@]|(?:^|[^A-Za-z])(?:{_ANY_PREFIX}|{_ANY_CUE}(?:[^A-Za-z]|$))"
_ANCHOR = re.compile(
    rf"(?:[0-9@]|(?<![A-Za-z])(?:{_ANY_PREFIX}|{_ANY_CUE}(?![A-Za-z])))[^\W_]*"
)

_KEY_PREFIX = re.compile(rf"(?<![A-Za-z])(?:{_ANY_PREFIX})")
_TOKEN = re.compile(r"[^\W_]+|\S")
_CONTEXT = re.compile(rf"(?:\s*+(?:{_TOKEN.pattern})){{0,{CONTEXT_TOKENS}}}")


class TokenFeatures(NamedTuple):
    """Hashed lexical and shape features of a token, plus counts that can be summed over a span."""

    word: int
    prefix: int
    shape: int
    outline: int
    anchors: int
    cues: int
    plain_words: int
    capitalised: int
    at_signs: int
    beyond_byte: int
    digits: int
    luhn_even: int
    luhn_odd: int


class CandidateWindow(NamedTuple):
    """Candidate spans for one window, with token offsets relative to the full text."""

    blocks: Iterator[Lattice]
    token_starts: np.ndarray
    token_ends: np.ndarray


class CandidateGenerator:
    """Builds candidate lattices, keeping token features in an LRU cache."""

    def __init__(self, block_tokens: int = BLOCK_TOKENS) -> None:
        self._block_tokens = block_tokens
        self._recall = lru_cache(REMEMBERED_TOKENS)(_describe)

    def stretches(self, text: str) -> Iterator[CandidateWindow]:
        for window_start, window_end in _find_anchor_windows(text):
            matches = list(_TOKEN.finditer(text, window_start, window_end))
            starts, ends = np.array([match.span() for match in matches]).T
            gaps = [1] + [
                (a < b) + ("\n" in text[a:b])
                for a, b in zip(ends.tolist(), starts[1:].tolist())
            ]
            tokens = np.array([self._describe(match[0]) for match in matches]).T
            # An access key prefix may span several tokens, so mark the first one as the anchor.
            key_starts = [
                match.start()
                for match in _KEY_PREFIX.finditer(text, window_start, window_end)
            ]
            tokens[
                TokenFeatures._fields.index("anchors"),
                np.searchsorted(ends, key_starts, "right"),
            ] = 1
            yield CandidateWindow(
                _blocks(np.vstack([tokens, gaps, starts, ends]), self._block_tokens),
                starts,
                ends,
            )

    def _describe(self, token: str) -> TokenFeatures:
        return (
            self._recall(token)
            if len(token) <= LONGEST_REMEMBERED
            else _describe(token)
        )


def _find_anchor_windows(text: str) -> Iterator[tuple[int, int]]:
    """Yield disjoint, token-aligned ranges covering every anchor and its context."""
    window_start = window_end = 0
    reversed_text = text[::-1]
    for anchor in _ANCHOR.finditer(text):
        if anchor.start() > window_end:
            context_start = (
                len(text)
                - _CONTEXT.match(reversed_text, len(text) - anchor.start()).end()
            )
            if context_start > window_end:
                if window_end:
                    yield window_start, window_end
                window_start = context_start
        window_end = _CONTEXT.match(text, anchor.end()).end()
    if window_end:
        yield window_start, window_end


def _describe(token: str) -> TokenFeatures:
    word = token.lower()
    digits = extract_digits(token)
    if not token.isalnum() or word in ("at", "dot"):
        token_class, length_bucket = word, 0
    elif token in STREET_WORDS:
        token_class, length_bucket = "street", 0
    elif len(digits) == len(token):
        token_class, length_bucket = "digits", min(len(token), 20)
    elif token.isalpha():
        token_class = (
            "lower"
            if token.islower()
            else "title" if token.istitle() else f"mixed {token.isupper()}"
        )
        length_bucket = len(token) // 16 > 0
    else:
        token_class = (
            "hex"
            if not word.strip("0123456789abcdef")
            else f"code {token.isupper()} {token.islower()}"
        )
        length_bucket = (len(token) - 1).bit_length()
    hashes = (
        xxhash.xxh3_64_intdigest(text.encode()) >> 2
        for text in (word, token[:4], f"{token_class} {length_bucket}", token_class)
    )
    return TokenFeatures(
        *hashes,
        anchors=bool(_ANCHOR.search(token)),
        cues=word in _CUES,
        plain_words=token.isalpha(),
        capitalised=token_class == "title",
        at_signs=word in ("@", "at"),
        beyond_byte=token_class == "digits" and (len(token), token) > (3, "255"),
        digits=len(digits),
        luhn_even=luhn_sum(digits),
        luhn_odd=luhn_sum([*digits, 0]),
    )


def _blocks(token_matrix: np.ndarray, block_tokens: int) -> Iterator[Lattice]:
    """Yield a lattice of the spans starting in each token block, with features computed over their full context."""
    num_tokens = token_matrix.shape[1]
    for block_start in range(0, num_tokens, block_tokens):
        offset = max(block_start - CUE_WINDOW_TOKENS, 0)
        *tokens, gaps, token_starts, token_ends = token_matrix[
            :, offset : block_start + block_tokens + MAX_SPAN_TOKENS + 1
        ]
        _, starts, ends, features = _build_lattice(
            TokenFeatures(*tokens), gaps, token_starts, token_ends
        )
        in_block = (starts + offset - block_start) // block_tokens == 0
        yield Lattice(
            num_tokens,
            starts[in_block] + offset,
            ends[in_block] + offset,
            features[in_block],
        )


def _build_lattice(
    tokens: TokenFeatures,
    gaps: np.ndarray,
    token_starts: np.ndarray,
    token_ends: np.ndarray,
) -> Lattice:
    """Enumerate candidate spans and compute their hashed features.

    ``gaps`` encodes the separator before each token: 0 for none, 1 for whitespace, 2 for a line break.
    """
    num_tokens = len(gaps)
    starts, offsets = np.divmod(
        np.arange(num_tokens * MAX_SPAN_TOKENS), MAX_SPAN_TOKENS
    )
    starts, ends = (
        starts[starts + offsets < num_tokens],
        (starts + offsets + 1)[starts + offsets < num_tokens],
    )
    words, lines, anchors, cues = map(
        bounds_of, (gaps > 0, gaps > 1, tokens.anchors, tokens.cues)
    )
    anchored = (anchors[ends] > anchors[starts]) | (
        cues[starts] > cues[np.maximum(starts - CUE_WINDOW_TOKENS, 0)]
    )
    is_valid = (
        anchored
        & (words[ends] - words[starts + 1] < MAX_SPAN_WORDS)
        & (lines[ends] == lines[starts + 1])
    )
    starts, ends = starts[is_valid], ends[is_valid]

    def sum_spans(values: np.ndarray) -> np.ndarray:
        prefix_sums = bounds_of(values)
        return prefix_sums[ends] - prefix_sums[starts]

    # Polynomial rolling hash: take each span's difference of prefix sums and divide by the power at its start.
    powers = np.cumprod(np.full(num_tokens, HASH_MULTIPLIER)).view(np.int64)
    inverse_powers = np.cumprod(
        np.full(num_tokens, pow(int(HASH_MULTIPLIER), -1, 2**64), np.uint64)
    ).view(np.int64)[starts]
    space_before = np.minimum(gaps, 1)

    def hash_spans(values: np.ndarray) -> np.ndarray:
        return (
            sum_spans((values + space_before) * powers) * inverse_powers
            - space_before[starts]
        )

    # Pad so that positions before the first token and after the last read as 0 (1 for the whitespace flag).
    word, shape, token_class, space = (
        np.concatenate([values, [pad_value] * 3])
        for values, pad_value in (
            (tokens.word, 0),
            (tokens.shape, 0),
            (tokens.outline, 0),
            (space_before, 1),
        )
    )
    first, last = starts, ends - 1
    second = np.minimum(first + 1, last)
    next_to_last = np.maximum(last - 1, first)
    shape_hashes = hash_spans(tokens.shape)
    class_hashes = hash_spans(tokens.outline)
    num_digits = sum_spans(tokens.digits)
    num_gaps = words[ends] - words[starts + 1]
    num_alpha = sum_spans(tokens.plain_words)
    num_chars = token_ends[last] - token_starts[first]
    odd_parity = np.cumsum(tokens.digits) % 2 == 1
    luhn_sums = [
        sum_spans(np.where(odd_parity == ends_odd, tokens.luhn_even, tokens.luhn_odd))
        for ends_odd in (False, True)
    ]
    card_like = (
        (np.where(odd_parity[last], luhn_sums[1], luhn_sums[0]) % 10 == 0)
        & (num_digits >= 13)
        & (num_digits <= 19)
    )
    cue_index = np.maximum.accumulate(np.where(tokens.cues, np.arange(num_tokens), -1))
    cue = word[
        np.where(
            (first > 0) & (first - cue_index[first - 1] <= CUE_WINDOW_TOKENS),
            cue_index[first - 1],
            -1,
        )
    ]
    templates = [
        (shape_hashes,),
        (class_hashes,),
        (class_hashes, cue),
        (class_hashes, sum_spans(tokens.beyond_byte) > 0, card_like),
        (card_like, num_alpha > 0, num_digits >= 13),
        (num_digits, num_alpha),
        (ends - starts, num_gaps),
        (num_gaps, num_alpha, sum_spans(tokens.capitalised)),
        (np.frexp(num_chars)[1], num_gaps > 0, num_digits > 0),
        (sum_spans(tokens.at_signs), sum_spans(tokens.cues)),
        (cue, num_gaps, token_class[first - 1]),
        (word[first],),
        (word[last],),
        (
            token_class[first],
            token_class[last],
            num_alpha - sum_spans(tokens.capitalised),
        ),
        (word[second], ends - starts > 1),
        (word[next_to_last], ends - starts > 1),
        (tokens.prefix[first], num_gaps > 0),
        (shape[first], shape[second], space[second]),
        (shape[next_to_last], shape[last], space[last]),
        (
            token_class[first - 2],
            token_class[first - 1],
            space[first],
            token_class[first],
        ),
        (token_class[last], space[ends], token_class[ends], space[ends + 1]),
        (space[first], token_class[first - 1], space[first - 1]),
        (shape[last], space[ends], shape[ends]),
        (word[first - 1],),
        (word[first - 2],),
        (word[first - 3],),
        (word[ends],),
    ]
    features = np.empty((len(starts), len(templates)), np.int32)
    for template_index, values in enumerate(templates):
        hashed = np.full(len(starts), template_index + 1, np.uint64)
        for value in values:
            hashed = hashed * HASH_MULTIPLIER + value.astype(np.uint64)
        features[:, template_index] = (hashed * HASH_MULTIPLIER) >> np.uint64(
            64 - FEATURE_BITS
        )
    return Lattice(num_tokens, starts, ends, features)

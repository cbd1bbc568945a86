"""Brute-force reference implementations of the corpus operators."""

import base64
import hashlib
import re
from bisect import bisect_left, insort
from collections import defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from quayside.llm.tokens import tokenizer_file


def shingles(text, length):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + length])
        for start in range(max(len(tokens) - length, 0) + 1)
        if tokens
    }


def similar_links(sets, threshold_percent):
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            yield a, b, overlap / (len(left) + len(right) - overlap)


def find_similar_groups(texts, similarity):
    sets = [shingles(text, similarity.words) for text in texts]
    roots = np.arange(len(sets))
    for a, b, _ in similar_links(sets, similarity.percent):
        roots[roots == max(roots[a], roots[b])] = min(roots[a], roots[b])
    return [
        (doc_id, len(sets[doc_id]), root) for doc_id, root in enumerate(roots.tolist())
    ]


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
    ]


def pieces(rows):
    """Yield the document ID, chunk index, start offset and token IDs for each chunk of each document."""
    rows = list(rows)
    for (doc_id, _), ids in zip(
        rows, reference_token_ids("word_bpe_49k.json", (text or "" for _, text in rows))
    ):
        ids.append(1)
        yield from (
            (doc_id, start // 4096, start, ids[start : start + 4096])
            for start in range(0, len(ids), 4096)
        )


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def count_valid_sequences(placements, capacity):
    """Check ``(sequence, offset, length)`` placements for gaps, overlaps and overflow; return the sequence count."""
    used = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == used[sequence]
        used[sequence] += length
    assert sorted(used) == list(range(len(used))) and max(used.values()) <= capacity
    return len(used)


def archive_records(rows, min_revisit_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = max(
            row_id
            for row_id, _, body in rows
            if (body or "") == (html or "") and row_id is not None
        )
        size_and_digest = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        if original_id == page_id or len(payload) < min_revisit_bytes:
            yield page_id, "response", *size_and_digest, None, payload
        else:
            yield page_id, "revisit", *size_and_digest, original_id, None


def pattern_spans(text):
    def get_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_terms = [
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(get_digits(value)))
        ]
        return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, regex, is_valid in rules
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]

"""Brute-force reference implementations of the corpus operators."""

import os
import re
from collections import defaultdict
from itertools import combinations, groupby
from pathlib import Path

import xxhash
from tokenizers import Tokenizer

from reelmatch.llm.tokens import DEFAULT_TOKENIZER

TOKENIZER_FOLDER = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_FOLDER / DEFAULT_TOKENIZER))
MESSAGE_PATTERN = re.compile(
    r"<\|im_start\|>(\w+)(?: name=(\S*))?\n((.*?)<\|im_end\|>)\n", re.DOTALL
)


def shingles(line):
    return {line[i : i + 5] for i in range(max(1, len(line) - 4))}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text):
    tokens = (text or "").encode().lower().split()
    word_shingles = [
        tokens[i : i + 3] for i in range(max(1, len(tokens) - 2)) if tokens
    ]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in word_shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))
    )


def find_pii_by_regex(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate):
        weighted = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(candidate)))
        ]
        return (
            12 <= len(weighted) <= 19
            and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def brute_force_decontaminate(text, benchmark_items):
    ngram_index = {}
    for item_id, item_text in benchmark_items:
        tokens = words(item_text)
        for i in range(max(1, len(tokens) - 9) if tokens else 0):
            ngram_index.setdefault(tuple(tokens[i : i + 10]), set()).add(item_id)
    matches, tokens, hit_positions, matched_ids = (
        find_word_matches(text),
        words(text),
        set(),
        set(),
    )
    for length in set(map(len, ngram_index)):
        for i in range(len(tokens) - length + 1):
            if item_ids := ngram_index.get(tuple(tokens[i : i + length])):
                hit_positions.update(range(i, i + length))
                matched_ids |= item_ids
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(tokens)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [
        (run[0], len(run), matches[run[0]].start(), matches[run[-1]].end())
        for run in runs
    ]
    for *_, start, end in reversed(spans):
        text = text[:start] + text[end:]
    return (
        len(tokens),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        text,
        spans,
    )


def n_tokens(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


def decode_and_check_dialogues(rows):
    """Check loss masks and context, and return (speaker, text) turns per dialogue and perspective."""
    dialogues = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row.first_turn is None, row.first_turn, row.part)
    ):
        messages = list(MESSAGE_PATTERN.finditer(row.text))
        assert "".join(message[0] for message in messages) == row.text
        context, new_messages = messages[: row.n_context], messages[row.n_context :]
        assert row.loss_mask == [False] * len(context) + [
            m[1] == "assistant" for m in new_messages
        ]
        assert row.loss_spans == [
            m.span(3) for m in new_messages if m[1] == "assistant"
        ]
        assert row.n_messages == len(messages)
        turns = [
            (
                {"assistant": row.perspective, "user": name, "system": "system"}[role],
                text,
            )
            for role, name, _, text in map(re.Match.groups, messages)
        ]
        history = dialogues[row.conv_id, row.perspective]
        prompt_indices = [
            i for i, (speaker, _) in enumerate(history) if speaker != "system"
        ][-1:]
        expected_context = [
            m for i, m in enumerate(history) if m[0] == "system" or i in prompt_indices
        ]
        assert turns[: row.n_context] == expected_context
        history.extend(turns[row.n_context :])
    return dialogues


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def find_word_matches(text):
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def words(text):
    return [match[0] for match in find_word_matches(text)]


def brute_force_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted([components[a], components[b]], key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    distinct_components = {
        id(component): component for component in components.values()
    }
    min_nodes = {key: min(component) for key, component in distinct_components.items()}
    return {node: min_nodes[id(component)] for node, component in components.items()}


def brute_force_clusters(values, is_similar):
    """Map each key of `values` to the smallest key in its cluster by comparing all pairs."""
    pairs = combinations(values, 2)
    return brute_force_components(
        values, ((a, b) for a, b in pairs if is_similar(values[a], values[b]))
    )

"""Brute-force reference implementations of the operators, processing one text at a time."""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from emberline.llm.queries import load_word_vocabulary

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def shingles(text: str | None) -> set[tuple]:
    tokens = words(ascii_lower(text))
    return set(sliding_windows(tokens, min(5, len(tokens)))) if tokens else set()


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    adjacency, component_ids = defaultdict(set), {}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids


def find_near_duplicate_groups(texts: Mapping[int, str | None]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_ids = connected_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in shingle_sets
    ]


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_str(load_word_vocabulary().definition)


@cache
def token_bytes(text: str | None) -> bytes:
    token_ids = _tokenizer().encode(text or "", add_special_tokens=False).ids
    return np.array([*token_ids, 1], "<u4").tobytes()

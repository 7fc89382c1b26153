"""Brute-force reference implementations of the text operators, for small inputs."""

import base64
import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations, groupby
from pathlib import Path

import regex
import tiktoken

Texts = Mapping[int, str | None]

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def deduplicate_substrings(
    texts: Texts, window_size: int
) -> dict[int, tuple[bytes, list]]:
    """Return each text's deduplicated bytes and its removed ``(start, length)`` spans."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        is_removed = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                is_removed[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        kept_bytes = bytes(
            byte for byte, removed in zip(data, is_removed) if not removed
        )
        spans = [
            (run.start(), len(run.group())) for run in re.finditer(b"\1+", is_removed)
        ]
        results[doc_id] = kept_bytes, spans
    return results


def build_shingle_set(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    neighbours, component_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def find_near_duplicates(
    texts: Texts, threshold: Fraction = Fraction(3, 4), width: int = 5
) -> dict:
    """Return each text's shingle count and component ID, using all-pairs Jaccard similarity."""
    shingles = {
        doc_id: build_shingle_set(text, width) for doc_id, text in texts.items()
    }
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if (overlap := len(shingles[left] & shingles[right]))
        and overlap
        >= threshold * (len(shingles[left]) + len(shingles[right]) - overlap)
    ]
    return {
        doc_id: (len(shingles[doc_id]), root)
        for doc_id, root in find_connected_components(shingles, edges).items()
    }


def deduplicate_units(
    texts: Texts, split_pattern: str, min_words: int
) -> dict[int, tuple[str, list]]:
    """Return each document's deduplicated text and removed spans, processing in input order."""
    seen, results = set(), {}
    for doc_id, text in texts.items():
        units = []
        for unit in filter(None, regex.split(split_pattern, text or "")):
            words = tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", unit.lower()))
            units.append((words in seen, unit, len(words)))
            seen.add(words)
        kept_text, spans, position = "", [], 0
        for is_duplicate, run in groupby(units, lambda unit: unit[0]):
            _, parts, n_words = zip(*run)
            passage = "".join(parts)
            n_long_unit_words = sum(n for n in n_words if n >= min(3, min_words))
            if is_duplicate and (
                n_long_unit_words >= min_words or sum(n_words) >= max(50, min_words)
            ):
                spans.append((position, len(passage)))
            else:
                kept_text += passage
            position += len(passage)
        results[doc_id] = None if text is None else kept_text, spans
    return results


def quality_counts(text: str | None) -> dict[str, int]:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def compute_conversation_digests(rows: Iterable[tuple]) -> dict[int, tuple]:
    """Compute ``(n_turns, turns_sha256, loss_chars, loss_sha256)`` directly from source rows."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests[conv_id] = (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    return digests


def load_tiktoken_encoding(path: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

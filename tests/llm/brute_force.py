"""Brute-force reference implementations of the corpus operators over (id, text) rows."""

import heapq
import itertools
import os
import re
import string
from collections.abc import Iterable, Sequence

import xxhash

Row = tuple[int | None, str | None]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def extract_normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def collapse_whitespace(text: str | None) -> str:
    return re.sub(r"[ \t-\r]+", " ", text or "")


def get_min_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def fingerprint(text: str | None) -> int:
    words = split_on_whitespace((text or "").translate(_ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        1 << 63 - i
        for i, column in enumerate(zip(*bits, strict=True))
        if 2 * column.count("1") > len(bits)
    )


def components(
    vertices: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    """Map each vertex to its connected component."""
    component_by_vertex = {vertex: frozenset([vertex]) for vertex in vertices}
    for a, b in edges:
        if component_by_vertex[a] is not component_by_vertex[b]:
            merged = component_by_vertex[a] | component_by_vertex[b]
            component_by_vertex.update(dict.fromkeys(merged, merged))
    return component_by_vertex


def cluster_fingerprints(
    fingerprints: Iterable[int], max_distance: int = 2
) -> dict[int, frozenset[int]]:
    values = set(fingerprints)
    pairs = itertools.combinations(values, 2)
    return components(
        values,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def near_copies(rows: Sequence[Row]) -> list[tuple]:
    """Return each row's ID and SimHash fingerprint, with the ID and size of its near-duplicate cluster."""
    hashes = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = cluster_fingerprints(simhash for _, simhash in hashes)
    members = {}
    for doc_id, simhash in hashes:
        members.setdefault(clusters[simhash], []).append(doc_id)
    return [
        (doc_id, simhash, get_min_id(ids := members[clusters[simhash]]), len(ids))
        for doc_id, simhash in hashes
    ]


def remove_duplicate_spans(
    rows: Sequence[Row], ngram_size: int
) -> dict[Row, list[str]]:
    """Return the words remaining after removing repeated n-grams, for each row with a non-null ID."""
    seen, remaining_words = set(), {}
    for row in sorted({row for row in rows if row[0] is not None}):
        words, removed = split_on_whitespace(row[1]), set()
        for start in range(len(words) - ngram_size + 1):
            ngram = tuple(words[start : start + ngram_size])
            if ngram in seen:
                removed.update(range(start, start + ngram_size))
            seen.add(ngram)
        remaining_words[row] = [
            word for position, word in enumerate(words) if position not in removed
        ]
    return remaining_words


def find_contamination(
    text: str | None, ngram_index: dict[tuple[str, ...], set]
) -> tuple[set[int], set]:
    """Return the word positions in ``text`` covered by an indexed n-gram, and the matching benchmark item IDs."""
    words = extract_normalized_words(text)
    positions = set()
    item_ids = set()
    for ngram_size in set(map(len, ngram_index)):
        for start in range(len(words) - ngram_size + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + ngram_size])):
                positions.update(range(start, start + ngram_size))
                item_ids |= matched_ids
    return positions, item_ids


def count_best_fit_sequences(lengths: Iterable[int], capacity: int) -> int:
    """Return the number of sequences used by best-fit decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        if best_fit < capacity:
            free_space.remove(best_fit)
        free_space.append(best_fit - length)
    return len(free_space)


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted([a, b], key=len)
    prefix_len = len(os.path.commonprefix([a, b]))
    return (
        len(longer) == len(shorter) + 1
        and shorter[prefix_len:] == longer[prefix_len + 1 :]
    )


def find_spelling_variants(
    counts: dict[str, int], min_count_ratio: float = 10
) -> list[tuple]:
    """Return (word, preferred form, root form, count, neighbour count, preferred form count) for each word."""
    neighbours = {
        word: sorted(other for other in counts if is_one_edit_apart(word, other))
        for word in counts
    }
    candidates = {
        word: max(others, key=counts.get)
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: other
        for word, other in candidates.items()
        if counts[other] >= min_count_ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]


def find_turn_violations(turns: Sequence[tuple[str, str]]) -> list[str | None]:
    """Return the first violation for each (role, text) turn, or None if it has none."""
    violations = []
    for position, (role, text) in enumerate(turns):
        last_char = "".join(split_on_whitespace(text))[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in turns[:position],
            "truncated": last_char not in ".!?",
        }
        violations.append(
            next((name for name, failed in checks.items() if failed), None)
        )
    return violations


def repair_conversation(turns: Sequence[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return the cost, edit script and repaired turns, searching all edit sequences by cost, then ASCII order."""
    violations = find_turn_violations(turns)
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, edit_script, n_processed, repaired = heapq.heappop(heap)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        if (n_processed, role_codes) in visited or not re.fullmatch(
            "s?(ua)*u?", role_codes
        ):
            continue
        visited.add((n_processed, role_codes))
        if n_processed == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, edit_script, repaired
        candidates = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if n_processed < len(turns):
            (original_role, text), penalty = turns[n_processed], 3 * (
                violations[n_processed] == "truncated"
            )
            candidates.append((4, "D", 1, []))
            if violations[n_processed] not in ("blank", "duplicate"):
                candidates.append((penalty, "K", 1, [(original_role, text)]))
                candidates += [
                    (3 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, n_consumed, added in candidates:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    n_processed + n_consumed,
                    (*repaired, *added),
                ),
            )


def repair_report(
    rows: Iterable[tuple[int | None, str | None, str | None]],
) -> tuple[tuple, tuple]:
    """Return the report values and repaired turns for one conversation's (turn, role, text) rows."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turn_ids = {turn for has_turn_id, turn, _, _ in rows if has_turn_id}
    turns = [row[2:] for row in rows]
    n_gaps = max(turn_ids) - min(turn_ids) + 1 - len(turn_ids) if turn_ids else 0
    violations = find_turn_violations(turns)
    n_illegal = sum(
        a[:1] + b[:1] not in ("su", "ua", "au")
        for (a, _), (b, _) in itertools.pairwise(turns)
    )
    cost, edit_script, repaired = repair_conversation(turns)
    return (
        n_gaps,
        *map(violations.count, ("blank", "duplicate", "truncated")),
        n_illegal,
        cost,
        edit_script,
    ), repaired

"""Plain-Python versions of the operators, one document at a time."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = " \t\n\x0b\f\r"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def crc32(data: bytes) -> int:
    return zlib.crc32(data)


def passes(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def personal_data(text: str | None) -> list[tuple[int, str, int]]:
    kinds = list(PATTERNS)
    found = [(m.start(), kinds.index(kind), m.end()) for kind, pattern in PATTERNS.items()
             for m in re.finditer(pattern, text or "") if passes(kind, m[0])]
    return [(start, kinds[kind], end) for start, kind, end in sorted(found)]


def quality(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed"""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    covered = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered),
            len(words) < 10 or 100 * len(covered) > 20 * len(words))


def line_dedup(docs: dict[int, str | None], min_chars=40, min_docs=5) -> dict[int, tuple]:
    """n_lines, n_dropped and the kept text of each document"""
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))

    holders = defaultdict(set)
    for name, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(name)
    result = {}
    for name, text in docs.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(k := key(line)) < min_chars
                or len(holders[k]) < min_docs or name == max(holders[k])]
        result[name] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return result


def runs(text: str | None) -> frozenset:
    words = WORD.findall((text or "").lower())
    return frozenset(tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1))))


def near_duplicates(docs: dict[int, str | None], similarity=0.8) -> dict[int, int]:
    """The least id of each document's class"""
    sets = {name: runs(text) for name, text in docs.items()}
    by_run = defaultdict(list)
    for name, own in sets.items():
        for run in own:
            by_run[run].append(name)
    label = {name: name for name in docs}

    def root(name):
        while label[name] != name:
            name = label[name]
        return name

    for name, own in sets.items():
        for other in {other for run in own for other in by_run[run] if other < name}:
            shared = len(own & sets[other])
            if shared >= similarity * (len(own) + len(sets[other]) - shared):
                a, b = sorted((root(name), root(other)))
                label[b] = a
    return {name: root(name) for name in docs}


def periodic_runs(words: list[str], least=12) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period"""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start >= max(period, least - period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def prefix_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The rows of the tree of conversations, whose turns are (role, text)"""
    members, children = defaultdict(list), defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = ((len(members[node]) - 1) * len(node[-1][1] if node else "")
                       + sum(saved[child] for child in children[node]))
    return [(min(names), len(node), min(members[node[:-1]]) if node else None, len(names),
             len(children[node]), leaves[node], saved[node],
             sha256(",".join(str(name) for name in sorted(names)
                             if len(conversations[name]) == len(node))))
            for node, names in members.items()]


def vector_links(vectors: list[tuple[int, list | None]], similarity=0.9) -> list[tuple]:
    """(vec_id, n_links, component_id, kept) of every row; ids must differ"""
    def usable(vector):
        return vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector)

    def cosine(a, b):
        return math.sumprod(a, b) / math.sqrt(math.sumprod(a, a) * math.sumprod(b, b))

    links = {name: [other for other, b in vectors if other != name and usable(a) and usable(b)
                    and len(a) == len(b) and cosine(a, b) >= similarity] for name, a in vectors}
    label = {name: name for name, _ in vectors}
    for _ in vectors:
        label = {name: min([label[name], *[label[other] for other in links[name]]]) for name in label}
    return [(name, len(links[name]), label[name], name == label[name]) for name, _ in vectors]

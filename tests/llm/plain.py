"""Plain, single-machine versions of the corpus operators, written from their definitions."""

import hashlib
import re
from collections import Counter

import xxhash

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile("[^\x20\x09-\x0D]+")


def words(text):
    return WORDS.findall((text or "").translate(UPPER))


def benchmark_hits(text, items, size=10):
    """(words, hit words, sorted item ids) for one text and ``items`` of (id, text)."""
    ws, hit, ids = words(text), set(), set()
    for item, wording in items:
        iw = words(wording)
        for k in range(max(1, len(iw) - size + 1)) if iw else ():
            window = iw[k:k + size]
            for at in range(len(ws) - len(window) + 1):
                if ws[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    ids.add(str(item))
    return len(ws), len(hit), sorted(ids)


def phrase_places(text, phrases):
    ws = words(text)
    return [(label, at) for phrase, label in phrases.items() for p in [words(phrase)]
            for at in range(len(ws)) if ws[at:at + len(p)] == p]


def repetition(text):
    """words, characters in words, symbols, repeated lines, words in repeated 3-word windows."""
    text = text or ""
    ws = SPACED.findall(text)
    lines = Counter(x for x in text.split("\n") if SPACED.search(x))
    windows = Counter(tuple(ws[i:i + 3]) for i in range(len(ws) - 2))
    inside = {j for i in range(len(ws) - 2) if windows[tuple(ws[i:i + 3])] > 1 for j in range(i, i + 3)}
    return len(ws), sum(map(len, ws)), sum(c in "#*$%&|<>" for c in text), sum(n - 1 for n in lines.values()), len(inside)


def repeats_removed(texts, length):
    """Per text: bytes, removed bytes, removed runs, digest of what stays."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((len(d), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return out


def simhash(text, size=3):
    ws = SPACED.findall((text or "").translate(UPPER))
    shingles = [" ".join(ws[i:i + size]) for i in range(max(1, len(ws) - size + 1))] if ws else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, most=3):
    """Least id that each (id, fingerprint) reaches over links of at most ``most`` bits."""
    codes = sorted({p for _, p in prints})
    root = {c: c for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for i, a in enumerate(codes):
        for b in codes[i + 1:]:
            if (a ^ b).bit_count() <= most:
                root[find(a)] = find(b)
    least = {}
    for key, p in prints:
        if key is not None:
            least[find(p)] = min(key, least.get(find(p), key))
    return [least.get(find(p)) for _, p in prints]


def source_targets(sizes, weights=(3, 1, 2), budget=1.5, most=2):
    """Target per source of ``sizes``, by handing out the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_sources = {}, budget * sum(sizes.values()), set(names)
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_sources}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_sources -= full
    return target


def infill(key, text, seed=7):
    """lines, form, prefix and middle characters, output, for a text whose middle is moved behind its suffix."""
    text = text or ""
    lines = re.findall("[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    first, second = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:second], lines[second:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def trie(conversations):
    """Rows of the prefix trie over {id: [(role, text), ...]}, as the operator returns them."""
    members = {}
    for key, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(key)
    children = Counter(node[:-1] for node in members if node)
    saved, leaves = Counter(), Counter()
    for node, keys in members.items():
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(keys) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:d]] += not children[node]
    return [(min(keys), len(node), min(members[node[:-1]]) if node else None, len(keys), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, sorted(k for k in keys if len(conversations[k]) == len(node)))).encode()).hexdigest())
            for node, keys in members.items()]

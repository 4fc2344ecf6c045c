"""Plain-Python statements of what the corpus operators return, for small tables."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def fingerprint(text, shingle=4) -> int:
    words = WORD.findall((text or "").translate(UPPER))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + shingle]).encode(), 42)
              for i in range(max(1, len(words) - shingle + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(docs, distance=4):
    """(doc_id, fingerprint, component_id) of every document."""
    prints = [fingerprint(t) for _, t in docs]
    distinct = sorted(set(prints))
    parent = {p: p for p in distinct}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, a in enumerate(distinct):
        for b in distinct[i + 1:]:
            if (a ^ b).bit_count() <= distance:
                parent[find(a)] = find(b)
    least = {}
    for (doc_id, _), p in zip(docs, prints):
        if doc_id is not None:
            least[find(p)] = min(doc_id, least.get(find(p), doc_id))
    return Counter((d, f"{p:016x}", least.get(find(p))) for (d, _), p in zip(docs, prints))


def without_repeats(docs, window=35):
    """(doc_id, n_words, n_removed, digest of what is kept)."""
    words = [WORD.findall(t or "") for _, t in docs]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(docs, words):
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((doc_id, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone))))
    return Counter(out)


def copies(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[text or ""].append(doc_id)
    out = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for n, doc_id in enumerate(sorted(ids, key=lambda i: i != keep)):
            out[(doc_id, keep, len(ids), n == 0, sha(text))] += 1
    return out


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def personal_spans(text) -> list[str]:
    digits = lambda m: re.sub("[^0-9]", "", m)
    valid = {
        "email": lambda m: True, "ip": lambda m: all(int(x) <= 255 for x in m.split(".")),
        "card": lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m)),
        "phone": lambda m: 9 <= len(digits(m)) <= 15}
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in
            (("email", EMAIL), ("ip", IP), ("card", CARD), ("phone", PHONE))
            for m in pattern.finditer(text or "") if valid[kind](m.group())]


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]


def verdict(url, rules=RULES):
    """(host, path, rule, verdict)."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host):]).group()
    host = host.translate(UPPER)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2) -> dict:
    """Reshare by weight, round after round, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, out, free = share * sum(sizes.values()), {}, set(sizes)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] >= most * sizes[s]}
        if not full:
            return out | {s: unit * weight[s] for s in free}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return out


def best_vectors(vectors, k=10, every=100):
    import math
    fixed = {}
    for vec_id, v in vectors:
        if vec_id is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            fixed.setdefault(vec_id, []).append([math.floor(1024 * float(x)) for x in v])
    out = Counter()
    for q, own in fixed.items():
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(own[0], v)), i) for i, vs in fixed.items() if i != q for v in vs)
            out.update((q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1))
    return out



def merkle_paths(leaves):
    """Per leaf its siblings from the bottom up as (before, after), and the root."""
    paths, level, place = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for leaf, at in enumerate(place):
            run = level[at // 2 * 2:at // 2 * 2 + 2]
            paths[leaf].append(("".join(run[:at % 2]), "".join(run[at % 2 + 1:])))
        level = [sha("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
        place = [at // 2 for at in place]
    return paths, level[0]


def manifest(rows):
    """(lang, doc_id, leaf) rows to a bag of (doc_id, leaf, subroot, root, path)."""
    langs = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    groups = [sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in langs]
    trees = [merkle_paths([r[2] for r in g]) for g in groups]
    tops, root = merkle_paths([t[1] for t in trees])
    return Counter((r[1], r[2], tree[1], root, tuple(path + top))
                   for group, tree, top in zip(groups, trees, tops) for r, path in zip(group, tree[0]))


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked_documents(docs, items, k):
    """(doc_id, text) and (item_id, text) rows to a bag of (item_id, rank, doc_id, score)."""
    terms = {i: Counter(TERM.findall((t or "").translate(UPPER))) for i, t in docs}
    held = Counter(t for c in terms.values() for t in c)
    n, total = sum(bool(c) for c in terms.values()), sum(sum(c.values()) for c in terms.values())
    out = Counter()
    for item, text in items:
        scores = Counter()
        for term in TERM.findall((text or "").translate(UPPER)):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
            for i, c in terms.items():
                if term in c:
                    norm = 75 + 25 * sum(c.values()) * n // total
                    scores[i] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * norm))
        ranked = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out.update((item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1))
    return out


def repetition(text):
    """Base measures and the shares of word characters in repeated 5-grams, 10-grams and lines."""
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    chars = sum(map(len, words))

    def inside(n, first_too):
        grams = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(grams)
        hits = [i for i, g in enumerate(grams) if counts[g] > 1 and (first_too or g in grams[:i])]
        return {j for i in hits for j in range(i, i + n)}

    dup = [x for i, x in enumerate(lines) if x in lines[:i]]
    shares = [sum(len(words[j]) for j in inside(n, False)) for n in (5, 10)] + [sum(len(w) for x in dup for w in WORD.findall(x))]
    return (len(words), chars, sum(c in "#*$%&|<>" for c in text), len(dup), len(inside(3, True)),
            *[round(s / max(chars, 1), 9) for s in shares])

"""Plain-Python graph algorithms, the brute-force expectations of the graph tests."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np


def clean(edges):
    return [(a, b) for a, b in edges if a is not None and b is not None]


def nodes_of(edges):
    return {x for e in clean(edges) for x in e}


def undirected_adj(edges):
    adj = defaultdict(set)
    for a, b in clean(edges):
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def components(edges):
    parent = {n: n for n in nodes_of(edges)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in clean(edges):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def pagerank(edges, d=0.85, iters=300):
    nodes = sorted(nodes_of(edges))
    idx = {n: i for i, n in enumerate(nodes)}
    links = sorted({(a, b) for a, b in clean(edges) if a != b})
    n = len(nodes)
    src = np.array([idx[a] for a, _ in links], dtype=np.int64)
    dst = np.array([idx[b] for _, b in links], dtype=np.int64)
    out = np.bincount(src, minlength=n).astype(float)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        c = np.zeros(n)
        np.add.at(c, dst, r[src] / out[src])
        dangling = r[out == 0].sum()
        r = (1 - d) / n + d * (c + dangling / n)
    return dict(zip(nodes, r))


def hits(edges, iters=1000):
    nodes = sorted(nodes_of(edges))
    idx = {n: i for i, n in enumerate(nodes)}
    links = sorted({(a, b) for a, b in clean(edges) if a != b})
    n = len(nodes)
    src = np.array([idx[a] for a, _ in links], dtype=np.int64)
    dst = np.array([idx[b] for _, b in links], dtype=np.int64)
    h = np.ones(n)
    a = np.zeros(n)
    for _ in range(iters):
        a = np.zeros(n)
        np.add.at(a, dst, h[src])
        a /= np.linalg.norm(a) or 1.0
        h = np.zeros(n)
        np.add.at(h, src, a[dst])
        h /= np.linalg.norm(h) or 1.0
    return {x: (a[i], h[i]) for x, i in idx.items()}


def core_numbers(edges):
    adj = undirected_adj(edges)
    deg = {n: len(adj.get(n, ())) for n in nodes_of(edges)}
    core = {}
    remaining = dict(deg)
    k = 0
    while remaining:
        k = max(k, min(remaining.values()))
        queue = [n for n, dd in remaining.items() if dd <= k]
        while queue:
            n = queue.pop()
            if n not in remaining:
                continue
            core[n] = k
            del remaining[n]
            for m in adj.get(n, ()):
                if m in remaining:
                    remaining[m] -= 1
                    if remaining[m] <= k:
                        queue.append(m)
    return core


def triangles(edges):
    adj = undirected_adj(edges)
    out = {n: 0 for n in nodes_of(edges)}
    for u, nb in adj.items():
        nbl = sorted(nb)
        cnt = 0
        for i, v in enumerate(nbl):
            cnt += len(adj[v] & set(nbl[i + 1:]))
        out[u] = cnt
    return out


def two_hop(edges):
    links = {(a, b) for a, b in clean(edges)}
    into = defaultdict(set)
    for a, b in links:
        into[b].add(a)
    res = {}
    for v, us in into.items():
        direct = {u for u in us if u != v}
        within = set(direct)
        for w in us:
            within |= {u for u in into.get(w, ()) if u != v}
        res[v] = (len(direct), len(within))
    return res


def hop_distance(edges):
    counts = defaultdict(int)
    for a, b in clean(edges):
        counts[b] += 1
    if not counts:
        return {}
    target = min(counts, key=lambda k: (-counts[k], k))
    into = defaultdict(set)
    for a, b in clean(edges):
        if a != b:
            into[b].add(a)
    dist = {target: 0}
    q = deque([target])
    while q:
        x = q.popleft()
        for u in into.get(x, ()):
            if u not in dist:
                dist[u] = dist[x] + 1
                q.append(u)
    del dist[target]
    return dist

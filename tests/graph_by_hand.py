"""Direct Python implementations of the ownership analyses, used as test oracles."""

from collections import defaultdict


def scc_labels(nodes, edges):
    """Kosaraju, iterative. Returns {node: component id}."""
    out, inc = defaultdict(list), defaultdict(list)
    for u, v in edges:
        out[u].append(v)
        inc[v].append(u)
    seen, order = set(), []
    for s in nodes:
        if s in seen:
            continue
        seen.add(s)
        stack = [(s, iter(out[s]))]
        while stack:
            n, it = stack[-1]
            for m in it:
                if m not in seen:
                    seen.add(m)
                    stack.append((m, iter(out[m])))
                    break
            else:
                stack.pop()
                order.append(n)
    label = {}
    for s in reversed(order):
        if s in label:
            continue
        label[s] = s
        stack = [s]
        while stack:
            n = stack.pop()
            for m in inc[n]:
                if m not in label:
                    label[m] = s
                    stack.append(m)
    return label


def bfs(root, adj, max_hops):
    dist = {root: 0}
    frontier = [root]
    for h in range(1, max_hops + 1):
        nxt = []
        for u in frontier:
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = h
                    nxt.append(v)
        frontier = nxt
    return dist


def ownership(companies, holdings):
    """companies: {id: name}; holdings: list of (investor, investee, share)."""
    ids = set(companies)
    roots = ids - {d for _, d, _ in holdings}
    stakes = [(u, v, w) for u, v, w in holdings if u in ids and v in ids and w is not None]
    pairs = {(u, v) for u, v, _ in stakes}
    label = scc_labels(sorted({x for p in pairs for x in p}), sorted(pairs))
    kept = {(u, v, w) for u, v, w in stakes if u != v and label[u] != label[v]}
    adj = defaultdict(set)
    for u, v, _ in kept:
        adj[u].add(v)
    members, summary = [], []
    for g in sorted(roots):
        dist = bfs(g, adj, 10)
        rel = defaultdict(set)
        for u, v, w in kept:
            if u in dist and dist[u] <= 9:
                rel[v].add((u, v, w))
        members.append((g, g, 100.0, 100.0, ((g, g, 100.0, 1),)))
        n_major = 0
        for v, rs in rel.items():
            score = sum({w for _, _, w in rs})
            members.append((v, g, score, sum(w for _, _, w in rs), tuple(sorted((a, b, w, 1) for a, b, w in rs))))
            n_major += score >= 50
        summary.append((g, companies[g], len(rel), max([dist[v] for v in rel], default=0), n_major))
    return members, summary


def root_paths(companies, holdings, max_hops=10):
    ids = set(companies)
    roots = ids - {d for _, d, _ in holdings}
    adj = defaultdict(set)
    for u, v, _ in holdings:
        if u in ids and v in ids and u != v:
            adj[u].add(v)
    out = []
    for g in sorted(roots):
        best = {g: (g,)}
        frontier = [g]
        for h in range(1, max_hops + 1):
            cand = {}
            for p in frontier:
                for v in adj.get(p, ()):
                    if v in best:
                        continue
                    path = best[p]
                    if v not in cand or path < cand[v][0]:
                        cand[v] = (path,)
            for v, (path,) in cand.items():
                best[v] = path + (v,)
                out.append((v, g, h, "#".join(str(x) for x in path)))
            frontier = list(cand)
    return out

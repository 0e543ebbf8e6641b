"""A direct, row-at-a-time statement of the text rules, used to check the
distributed jobs on small inputs."""

from __future__ import annotations

import math
import re

ABBREVIATIONS = ("Dr.", "Mr.", "Mrs.", "Ms.", "St.", "vs.", "etc.", "e.g.", "i.e.", "approx.")


def sentences(text: str, abbreviations=ABBREVIATIONS) -> list[str]:
    n = len(text)
    protected = [False] * n
    for abbr in abbreviations:
        i = text.find(abbr)
        while i != -1:
            if i == 0 or not text[i - 1].isalpha():
                for j, ch in enumerate(abbr):
                    if ch == ".":
                        protected[i + j] = True
            i = text.find(abbr, i + 1)
    for i in range(1, n - 1):
        if text[i] == "." and text[i - 1].isdecimal() and text[i + 1].isdecimal():
            protected[i] = True

    def ends(i):
        return text[i] == "\n" or (text[i] in ".!?" and not protected[i])

    out, i = [], 0
    while i < n:
        if ends(i):
            i += 1
            continue
        j = i
        while j < n and not ends(j):
            j += 1
        k = j
        while k < n and text[k] in ".!?" and not protected[k]:
            k += 1
        piece = text[i:k].strip()
        if any(c.isalnum() for c in piece):
            out.append(piece)
        i = k
    return out


def tokens(sentence: str) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\f\r]+", sentence)


def term(token: str) -> str:
    t = token.lower()
    a, b = 0, len(t)
    while a < b and not t[a].isalnum():
        a += 1
    while b > a and not t[b - 1].isalnum():
        b -= 1
    return t[a:b]


def features(sentence: str) -> set[str]:
    out, negs = set(), 0
    for tok in tokens(sentence):
        t = term(tok)
        neg = t in ("not", "no") or t.endswith("n't")
        if neg:
            negs += 1
        elif t:
            out.add("not_" + t if negs % 2 == 1 else t)
        if tok[-1] in ",;:":
            negs = 0
    return out


def label(sentence: str, weights: dict[str, int]) -> tuple[int, str]:
    margin = sum(weights.get(f, 0) for f in features(sentence))
    return margin, "positive" if margin > 0 else "negative" if margin < 0 else "neutral"


def label_array(text, weights) -> list[str]:
    if text is None:
        return []
    results = [label(s, weights)[1] for s in sentences(text)]
    polar = [r for r in results if r != "neutral"]
    return polar or results


def majority(text, weights) -> list[str]:
    arr = label_array(text, weights)
    if not arr:
        return []
    counts = {r: arr.count(r) for r in set(arr)}
    top = max(counts.values())
    return sorted(r for r, c in counts.items() if c == top)


def train(docs, min_count=1):
    pos, neg = {}, {}
    for text, lab in docs:
        feats = set()
        for s in sentences(text):
            feats |= features(s)
        for f in feats:
            twin = f[4:] if f.startswith("not_") else "not_" + f
            (pos if lab == "positive" else neg)[f] = (pos if lab == "positive" else neg).get(f, 0) + 1
            (neg if lab == "positive" else pos)[twin] = (neg if lab == "positive" else pos).get(twin, 0) + 1
    out = {}
    for f in set(pos) | set(neg):
        p, q = pos.get(f, 0), neg.get(f, 0)
        if p + q >= min_count:
            x = 1e6 * math.log((p + 1) / (q + 1))
            out[f] = (p, q, int(math.floor(abs(x) + 0.5)) * (1 if x >= 0 else -1))
    return out


def word_results(text, weights) -> list[str]:
    out = []
    for s in sentences(text):
        negs = 0
        for tok in tokens(s):
            t = term(tok)
            neg = t in ("not", "no") or t.endswith("n't")
            if neg:
                negs += 1
            elif t:
                w = weights.get("not_" + t if negs % 2 == 1 else t, 0)
                out.append("positive" if w > 0 else "negative" if w < 0 else "neutral")
            if tok[-1] in ",;:":
                negs = 0
    return out


def word_majority(text, weights) -> list[str]:
    arr = word_results(text, weights)
    if not arr:
        return []
    p, n = arr.count("positive"), arr.count("negative")
    if p == n == 0:
        return ["neutral"]
    return ["positive"] if p > n else ["negative"] if n > p else ["negative", "positive"]

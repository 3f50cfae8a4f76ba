"""Plain-Python versions of the text rules, written independently of the
Spark operators, for comparing results row by row."""

from __future__ import annotations

import math
import re


def _strip_edges(tok: str) -> str:
    i, j = 0, len(tok)
    while i < j and not tok[i].isalnum():
        i += 1
    while j > i and not tok[j - 1].isalnum():
        j -= 1
    return tok[i:j]


def _caps(tok: str) -> bool:
    return tok.isupper()


def sentiment(text, lexicon: dict, kinds: dict) -> float:
    if text is None or not text.strip():
        return 0.0
    toks = [t for t in (_strip_edges(x) for x in text.split()) if len(t) >= 2]
    mixed = any(not _caps(t) for t in toks)
    lows = [t.lower() for t in toks]
    vals = []
    for i, (tok, low) in enumerate(zip(toks, lows)):
        if low not in lexicon:
            vals.append(0.0)
            continue
        v = lexicon[low]
        if _caps(tok) and mixed:
            v += 0.733 if v > 0 else -0.733
        for j, f in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - j < 0:
                break
            n, nl = toks[i - j], lows[i - j]
            if nl in lexicon:
                continue
            k = kinds.get(nl)
            if k in ("booster", "dampener"):
                step = 0.293 if k == "booster" else -0.293
                if _caps(n) and mixed:
                    step += 0.733
                v += (step if v > 0 else -step) * f
            if k == "negator" or "n't" in nl:
                v *= -0.74
        vals.append(v)
    contrast = [i for i, low in enumerate(lows) if kinds.get(low) == "contrast"]
    if contrast:
        c = contrast[0]
        vals = [v * 0.5 if i < c else v * 1.5 if i > c else v for i, v in enumerate(vals)]
    s = sum(vals)
    if s != 0:
        amp = min(text.count("!"), 4) * 0.292
        q = text.count("?")
        if q > 3:
            amp += 0.96
        elif q > 1:
            amp += q * 0.18
        s = s + amp if s > 0 else s - amp
    return round(s / math.sqrt(s * s + 15), 4)


_TOKEN = re.compile(r"[^\W]+|[^\w\s]+")


def keywords(text, stop: set):
    if text is None:
        return None
    toks = _TOKEN.findall(text.lower())
    phrases, cur = [], []
    for t in toks:
        is_word = all(c.isalnum() or c == "_" for c in t)
        if is_word and t not in stop:
            cur.append(t)
        else:
            if cur:
                phrases.append(cur)
            cur = []
    if cur:
        phrases.append(cur)
    if not phrases:
        return None
    freq, deg = {}, {}
    for p in phrases:
        for w in p:
            freq[w] = freq.get(w, 0) + 1
            deg[w] = deg.get(w, 0) + len(p)
    scored = [(round(sum(deg[w] / freq[w] for w in p), 6), " ".join(p)) for p in phrases]
    scored.sort(key=lambda x: (x[0], x[1].encode("utf-8")), reverse=True)
    return ",".join(p for _, p in scored)

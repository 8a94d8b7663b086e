"""Straightforward versions of the corpus operators over small lists, and rows to try them on."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def odd_documents():
    """Documents made up for tests: copies, near copies, repeats, empty, null, very long and non-ASCII texts."""
    base = [f"w{i}" for i in range(60)]
    changed = base[:30] + ["new"] + base[31:]
    texts = [
        " ".join(base), " ".join(base), " ".join(changed), " ".join(base[:20]), "a b", "A  b", "", None, "  \n\t ",
        " ".join(base[10:40] * 3), "é ü ß 漢字 word" * 3, "x" * 5000, " ".join(f"v{i % 997}" for i in range(30000)),
        "one\x0btwo\x0cthree\r\nfour\x1ffive", "the end\nthe end\n\nthe end", " ".join(changed) + " tail of other words",
    ]
    return list(enumerate(texts))


def components(links, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def shingles(text, length=5):
    words = WORD.findall(lowered(text))
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)} or ({tuple(words)} if words else set())


def without_repeats(rows, window=20):
    seen, out = set(), {}
    for name, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone[i : i + window] = [True] * window
            seen.add(run)
        out[name] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    return out


def secrets(text):
    """(start, rank of the kind, end, kind) of the secrets that fixed patterns give, found run by run."""
    out = []
    for rank, kind, opening, allowed, least in [(1, "access", "AKIA", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 18), (2, "hex", "", "0123456789abcdef", 16)]:
        at = 0
        while at < len(text):
            end = at + len(opening)
            if text.startswith(opening, at):
                while end < len(text) and text[end] in allowed:
                    end += 1
            else:
                end = at
            if end - at >= least:
                out.append((at, rank, end, kind))
            at = max(end, at + 1) if end - at > len(opening) else at + 1
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return out + [(m.start(), 0, m.end(), "assign") for m in re.finditer(pattern, text, re.I | re.A) if len(m[2]) >= 12]

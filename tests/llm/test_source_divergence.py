from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from seastack.llm import source_divergence as D

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def plain_divergence(rows, least, top):
    """Brute force over whole documents, term by term."""
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", folded)
        groups[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang, held in documents.items():
        kept = {t for t, n in held.items() if n >= least}
        own = {s: {t: groups[g][t] for t in kept} for g in groups for s in [g[1]] if g[0] == lang}
        own[None] = {t: sum(c[t] for c in own.values()) for t in kept}
        share = {
            s: {t: 1 + 10**9 * (n + 2) // (sum(c.values()) + 2 * len(kept)) for t, n in c.items()} for s, c in own.items()
        }

        def value(a, b, t):
            p, q = share[a][t], share[b][t]
            return (p - q) ** 2 // (p + q)

        for s in own:
            if s is None:
                continue
            others = [(-sum(value(s, o, t) for t in kept), o.encode()) for o in own if o is not None and o != s]
            used = [(-value(s, None, t), t.encode()) for t in kept if own[s][t] and share[s][t] > share[None][t]]
            out |= {(lang, s, "pair", o.decode(), -v, i) for i, (v, o) in enumerate(sorted(others), 1)}
            out |= {(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(sorted(used)[:top], 1)}
    return out


def test_matches_brute_force(spark):
    rng = random.Random(4)
    words = ["The", "the", "of,", "(of)", "a-b", "É", "é", "x1y", "x", " z", "co-co", "\U0001f600", "12", "Zoo.", "zoo!"]
    rows = [
        (i, " ".join(rng.choices(words, k=rng.randrange(30))), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "É", None]), "x")
        for i in range(150)
    ]
    rows += [(900, None, "en", "empty", "x"), (901, "", "xx", "one", "x"), (902, "rare words", "xx", "two", "x"), (902, "rare words", "xx", "two", "x")]
    rows += [(903, "the " * 20_000, "en", "long", "x"), (None, "the of", "en", "a", None)]
    for least in (1, 10):
        got = D.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), least).collect()
        assert {tuple(r) for r in got} == plain_divergence(rows, least, 10)
        assert len(got) == len({tuple(r) for r in got})


def test_blocks_add_up(spark, monkeypatch):
    rows = [(i, f"word{i % 7} shared w{i}", "en", f"s{i % 3}", "") for i in range(60)]
    monkeypatch.setattr(D, "BLOCK_BYTES", 50)
    got = D.source_divergence(spark.createDataFrame(rows, SCHEMA).coalesce(2), 8).collect()
    assert {tuple(r) for r in got} == plain_divergence(rows, 8, 10)


def test_empty_table(spark):
    assert D.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0

import re
from collections import Counter, defaultdict

from depotlens.llm import divergence
from tests.llm.documents import empty_frame, odd_documents, odd_frame, prose

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, least=3, ranks=200):
    """The audit worked out with all terms of all groups."""
    docs = [(lang or "", source or "", Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))))
            for text, lang, source in rows]
    out = []
    for lang in {d[0] for d in docs}:
        spread = Counter(term for d in docs if d[0] == lang for term in d[2])
        kept = [term for term, n in spread.items() if n >= least]
        counts = defaultdict(Counter)
        for _, source, found in (d for d in docs if d[0] == lang):
            for group in (("source", source), "all"):
                counts[group].update({t: n for t, n in found.items() if t in kept})
        share = {g: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept} for g, c in counts.items()}
        differ = lambda p, q: (p - q) ** 2 // q
        sources = [g for g in counts if g != "all"]
        for own in sources:
            pairs = [(other[1], sum(differ(share[own][t], share[other][t]) for t in kept)) for other in sources if other != own]
            terms = [(t, differ(share[own][t], share["all"][t])) for t in kept
                     if counts[own][t] and share[own][t] > share["all"][t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, ranks)):
                ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, own[1], part, item, value, k) for k, (item, value) in enumerate(ordered, 1)]
    return sorted(out)


def result(df, **settings):
    return sorted(map(tuple, divergence.audit_sources(df, **settings).collect()))


def test_odd_documents_match_the_formulas(spark):
    assert result(odd_frame(spark)) == expected([(r[1], r[2], r[3]) for r in odd_documents()])


def test_many_sources_and_terms_in_several_steps(spark, monkeypatch):
    """More sources than one step compares, terms in several buckets, one source with most texts."""
    monkeypatch.setattr(divergence, "SOURCES", 4)
    monkeypatch.setattr(divergence, "TERMS", 50)
    rows = [(" ".join(prose(k, 30 + k % 50)).title(), "en", "hot" if k % 3 else f"s{k % 11}") for k in range(300)]
    rows += [("", "en", "silent"), ("one two", "xx", "a"), (None, "xx", "b")]
    rows += [("Alpha beta-gamma 5 été", "fr", source) for source in "abc"]
    df = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    assert result(df, ranks=20) == expected(rows, ranks=20)


def test_empty_table(spark):
    assert result(empty_frame(spark)) == []

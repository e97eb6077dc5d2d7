"""Groups of texts that share much, but often just too little, equal those of comparing all pairs."""

import random

from tideview.llm.jaccard_join import jaccard_groups


def _groups(texts):
    """Smallest id reachable by links, from all pairs."""
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_templated_texts_link_only_at_the_threshold(spark):
    # Made up: two templates, each followed by own words, by words that a few texts share, or cut short.
    rng, texts = random.Random(12), []
    some = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    templates, phrases = [some(120), some(30)], [some(12) for _ in range(20)]
    for _ in range(240):
        words = list(rng.choice(templates))
        size = len(words)
        kind = rng.random()
        if kind < 0.5:
            words += some(rng.randrange(size // 10, size // 3))
        elif kind < 0.8:
            words += [w for p in rng.sample(phrases, max(1, size // 60)) for w in p] + some(size // 12)
        else:
            words = words[: rng.randrange(size * 2 // 3, size)] + some(rng.randrange(size // 6))
        texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_groups(rows).collect()}
    want = _groups(texts)
    assert [got[k] for k in range(len(texts))] == want and 20 < len(set(want)) < 220

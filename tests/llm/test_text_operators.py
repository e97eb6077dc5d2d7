"""Text operators on small made-up rows, compared with plain Python where that states the result."""

import base64
import random
import zlib

import pytest

import corpus_pipeline
from tideview.llm.decontamination import find_benchmark_items
from tideview.llm.html_text import common_lines, page_texts
from tideview.llm.jaccard_join import jaccard_groups
from tideview.llm.license_scan import license_scan
from tideview.llm.line_dedup import line_dedup
from tideview.llm.mixing import mix_sources
from tideview.llm.quality import BUCKETS, mark_trusted, ngram_counts, quality_rules
from tideview.llm.secret_scan import find_secrets, secret_scan
from tideview.llm.substring_dedup import substring_dedup
from tideview.llm.toxicity import fit_toxicity, score_toxicity

DRAW = random.Random(5)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(n):
    return " ".join("".join(DRAW.choice("abcdefghij") for _ in range(5)) for _ in range(n))


def changed(text, n):
    """The text with ``n`` words replaced."""
    parts = text.split(" ")
    for k in DRAW.sample(range(len(parts)), n):
        parts[k] = words(1)
    return " ".join(parts)


PASSAGE, BASE = words(60), words(150)
# Made up: nulls in every column, empty and long texts, repeated rows, copies and shared passages.
TEXTS = [
    (1, BASE), (2, BASE), (3, changed(BASE, 2)), (4, changed(BASE, 60)), (5, f"{words(30)} {PASSAGE}"),
    (6, f"{PASSAGE}\n{words(40)}"), (7, ""), (8, None), (9, " \t\n"), (10, "one"), (11, "one"), (12, "One two"),
    (13, words(30_000)), (14, f"{words(5)}\n{PASSAGE}\n{words(5)}"), (14, f"{words(5)}\n{PASSAGE}\n{words(5)}"),
    (None, BASE), (None, None), *[(k, changed(BASE, k % 4)) for k in range(20, 50)],
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i == 3 else "en", None if i == 5 else f"s{(i or 0) % 3}", None) for i, t in TEXTS]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_substring_dedup_equals_brute_force(documents, nothing):
    first = {}
    for i, text in TEXTS:
        parts = (text or "").split()
        for k in range(len(parts) - 12):
            key = tuple(parts[k : k + 13])
            first[key] = min(first.get(key, float("inf")), float("inf") if i is None else i)
    want = []
    for i, text in TEXTS:
        parts, gone = (text or "").split(), set()
        for k in range(len(parts) - 12):
            if first[tuple(parts[k : k + 13])] < (float("inf") if i is None else i):
                gone |= set(range(k, k + 13))
        want.append((i, len(parts), len(gone), " ".join(w for k, w in enumerate(parts) if k not in gone)))
    assert sorted(map(tuple, substring_dedup(documents).collect()), key=str) == sorted(want, key=str)
    assert substring_dedup(nothing).count() == 0


def test_jaccard_groups_equal_brute_force(documents, nothing):
    def grams(text):
        parts = (text or "").lower().split()
        return {tuple(parts[k : k + 5]) for k in range(max(1, len(parts) - 4))} if parts else set()

    rows = [(i, grams(t)) for i, t in dict(TEXTS).items() if i is not None]
    group = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(documents).collect() if r.doc_id is not None}
    assert got == {i: (len(s), group[i]) for i, s in rows}
    assert jaccard_groups(nothing).count() == 0


def test_line_dedup_keeps_the_first_copy(documents, nothing):
    got = {r.doc_id: r for r in line_dedup(documents).collect()}
    assert got[6].removed_lines == [] and PASSAGE in got[6].text
    assert got[14].removed_lines == [1] and PASSAGE not in got[14].text
    assert got[2].text == "" and got[1].text == BASE
    assert got[8].text is None and got[9].text == " \t\n" and got[11].text == "one"
    assert line_dedup(nothing).count() == 0


def test_line_dedup_extends_short_line_runs(spark):
    run = [words(3) for _ in range(4)]
    rows = [(1, "\n".join([words(3), *run])), (2, "\n".join([*run, "", words(3)])), (3, run[0])]
    got = {r.doc_id: r.removed_lines for r in line_dedup(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: [0, 1, 2, 3], 3: []}


def test_mix_reaches_targets(spark, nothing):
    rows = [(k, words(1 + k % 30), "abc"[min(2, k % 9)]) for k in range(3000)] + [(None, None, None), (1, "x y", None)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(mixed) == len(rows) and all(r.taken % max(1, r.size) == 0 and r.taken <= 3 * r.size for r in mixed)
    targets = {r.source_size: r.target for r in mixed}
    taken = {s: sum(r.taken for r in mixed if r.source_size == s) for s in targets}
    total = sum(targets)
    size = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in ("a", "b", "c", None)}
    # "a" and the null source stop at three times their size; the rest is shared 2 : 1.
    assert targets[size[None]] == 6
    left = total - 6 - 3 * size["a"]
    assert targets[size["a"]] == 3 * size["a"]
    assert targets[size["b"]] == pytest.approx(min(3 * size["b"], left * 2 / 3))
    assert all(abs(taken[s] - targets[s]) <= 15 for s in targets)
    assert mix_sources(nothing).count() == 0


def test_secrets_are_found_in_nested_layers(documents, nothing):
    # Made-up credentials.
    secret = "password = hunter2hunter2"
    packed = base64.b64encode(zlib.compress(secret.encode())).decode()
    nested = base64.b64encode(f"see {packed} here".encode()).decode()
    for text in (secret, packed, nested):
        plain, every = find_secrets(f"é {text} end")
        assert {k for _, _, k in every} == {"assign"} and bool(plain) == (text is secret)
        assert every[0][:2] == (2, 2 + len(text))
    quoted = "".join(f"%{ord(c):02x}" for c in secret)
    assert find_secrets(quoted)[1] == [(0, len(quoted), "assign")]
    escaped = "".join(f"\\u{ord(c):04x}" for c in secret)
    assert find_secrets(escaped)[1] == [(0, len(escaped), "assign")]
    twice = find_secrets(f"{packed} {packed}")[1]
    assert [s[0] for s in twice] == [0, len(packed) + 1]
    assert [s[0] for s in find_secrets(f"{nested} {nested}")[1]] == [0, len(nested) + 1]
    assert find_secrets("x" * 300_000 + " 5% of \\u " + quoted)[1][0][2] == "assign"
    assert find_secrets("token: abc")[1] == [] and find_secrets("AKIA" + "B" * 15)[1] == []
    assert secret_scan(documents).where("spans <> ''").count() == 0 and secret_scan(nothing).count() == 0


def test_secrets_are_found_in_wrapped_base64():
    # Made-up credentials and noise.
    noise = random.Random(3)
    text = "".join(noise.choice("ghijklmnop \n") for _ in range(900)) + " password = hunter2hunter2 " + "".join(noise.choice("ghijk ") for _ in range(200))
    for data in (text.encode(), zlib.compress(text.encode())):
        for ending in ("\n", "\r\n", "\n  "):
            run = base64.encodebytes(data).decode().strip().replace("\n", ending)
            assert find_secrets(f"see\n{run}\nend of it")[1] == [(4, 4 + len(run), "assign")]
            assert find_secrets(f"-----BEGIN CERTIFICATE-----\n{run}\n-----END CERTIFICATE-----")[1][0][1] >= 28 + len(run)
    crossing = base64.encodebytes(b"." * 50 + b"password=hunter2hunter2").decode().strip()
    assert find_secrets(crossing)[1] == [(0, len(crossing), "assign")]
    packed = base64.b64encode(zlib.compress(b"password = hunter2hunter2")).decode().rstrip("=")
    assert [s[0] for s in find_secrets(f"{packed}\n{packed}")[1]] == [0, len(packed) + 1]
    assert find_secrets(f"{packed}\n  token of")[1] == [(0, len(packed), "assign")]


def test_secrets_are_found_in_unclean_and_large_layers(monkeypatch):
    # Made-up credentials.
    secret = b"password = hunter2hunter2"
    for odd in ("\u00a0".encode(), b"\x1b[31m", b"\0", b"\xff"):
        run = base64.b64encode(b"log " + odd + b" " + secret).decode()
        assert find_secrets(run)[1] == [(0, len(run), "assign")]
    large = base64.b64encode(zlib.compress(b"line of text\n" * 1_500_000 + secret)).decode()
    assert find_secrets(large)[1] == [(0, len(large), "assign")]
    # Small pieces: secrets and packed runs lie across their borders.
    monkeypatch.setattr("tideview.llm.secret_scan.PIECE", 5000)
    monkeypatch.setattr("tideview.llm.secret_scan.OVERLAP", 100)
    noise = random.Random(4).randbytes(9000).hex("-").encode()
    for inner in (secret, base64.b64encode(zlib.compress(noise + b" " + secret)), base64.encodebytes(zlib.compress(noise + b" " + secret))):
        for before in range(4900, 5010, 10):
            run = base64.b64encode(zlib.compress(b"a b " * (before // 4) + b"\n" + inner + b"\n" + b"c d " * 3000)).decode()
            assert find_secrets(run)[1] == [(0, len(run), "assign")]


def test_licenses(spark, documents, nothing):
    rows = [
        (1, "Used under\nthe MIT License. Under the MIT license!"), (2, "mit der Zeit"), (3, None),
        (4, "This work is licensed under the terms of the GNU General Public License, version 3."),
        (5, "under the"), (6, "MIT license, Apache License, Version 2 (CC-BY-NC)"),
    ]
    got = {r.doc_id: tuple(r)[1:] for r in license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == (9, 2, 1, 5, "mit", "mit", 1.0)
    assert got[2][1:] == (0, None, None, "", "", 0.0) and got[3] == (0, 0, None, None, "", "", 0.0)
    assert got[4][1] == 0 and "gpl-3" in got[4][5].split(",") and got[5][5] == ""
    assert got[6][1:5] == (2, 2, 6, "apache-2,cc-by-nc")
    assert license_scan(nothing).count() == 0


def test_benchmark_items_are_found_with_edits(spark, nothing):
    items = [(k, words(30)) for k in range(5)] + [(9, "short"), (None, words(20)), (8, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    typo = items[1][1][:50] + "xx" + items[1][1][53:]
    rows = [(1, f"{words(50)} {items[0][1].upper()} {words(9)}"), (2, f"{typo} {items[2][1]}"), (3, words(300)),
            (4, items[3][1][:90]), (5, None), (6, ""), (7, "short"), (8, items[4][1]), (8, items[4][1])]
    found = find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r["items"] for r in found} == {1: [0], 2: [1, 2], 3: [], 4: [], 5: [], 6: [], 7: [], 8: [4]}
    assert find_benchmark_items(nothing, benchmark).count() == 0


def test_toxicity_generalises_to_misspellings(spark, nothing):
    # Made-up insults.
    insults = ["grumbleworm", "snotgoblin", "muckbrain"]
    rows = [(k, f"{words(20)} {DRAW.choice(insults) if k % 3 == 0 else words(1)} {words(15)}", int(k % 3 == 0)) for k in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.where("doc_id < 700"))
    right = [(r.toxicity >= 0.5) == bool(r.toxic) for r in score_toxicity(table.where("doc_id >= 700"), model).collect()]
    assert sum(right) / len(right) >= 0.95
    misspelt = spark.createDataFrame([(1, f"{words(20)} grumblwormm {words(15)}"), (2, words(36)), (3, None)], "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in score_toxicity(misspelt, model).collect()}
    assert scores[1] > scores[2] and 0 <= scores[3] <= 1
    assert 0 <= score_toxicity(misspelt, fit_toxicity(nothing, table)).first().toxicity <= 1


def test_quality_counts_and_verdicts(spark, nothing):
    rows = [(k, words(80) if k % 4 else " ".join(f"{w}$$$" for w in words(80).split())) for k in range(200)]
    rows += [(900, "a b c a b c"), (901, None), (902, "x|y\n\nx|y\n"), (903, "é " * 100)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(150)] + [(None, 1), (151, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    unseen = [k for k in range(150, 200)]
    assert sum(got[k].kept == (k % 4 > 0) for k in unseen) >= 48
    counts = lambda k: tuple(got[k])[1:6]
    assert counts(900) == (6, 6, 0, 0, 6) and counts(901) == (0, 0, 0, 0, 0)
    assert counts(902) == (2, 6, 2, 1, 0) and counts(903) == (100, 100, 0, 0, 100)
    assert got[903].base_failed and not got[901].kept
    assert quality_rules(nothing, labels).count() == 0


def test_every_trusted_document_counts(spark):
    own = [f"{words(1)}{k} " * 60 for k in range(24)]
    # Documents 0 to 11 are trusted; 100 and on hold the same texts without a label.
    rows = [(k + copy, text) for k, text in enumerate(own) for copy in (0, 100)]
    labels = spark.createDataFrame([(k, 1) for k in range(12)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert min(scores[100 + k] for k in range(12)) > max(scores[100 + k] for k in range(12, 24))


def test_trusted_texts_are_counted_where_they_are(spark):
    # One word each, so every document is one n-gram. Some untrusted ids share a bit with a trusted one.
    rows = [(k, f"w{k}") for k in range(4000)] + [(None, "w"), (0, "w0"), (1, "w1")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = spark.createDataFrame([(k,) for k in range(0, 6000, 2)], "doc_id long")
    raw, counted = ngram_counts(documents, trusted)
    assert (raw.sum() - BUCKETS, counted.sum() - BUCKETS) == (4003, 2001)
    marked, _ = mark_trusted(documents, trusted)
    assert marked.where("bit is null").count() > 1
    assert "Exchange hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()


def test_page_texts(spark):
    page = lambda body: f"<html><head><title>t</title></head><body>{body}</body></html>"
    article = "<nav><a>Home</a></nav><article><h1>A&amp;B</h1><p>one<b>two</b>\n three<p>Shared words</article><footer>f</footer>"
    plain = "<div>Top line</div><p>Own text {}</p><div class='cookie-notice'>Accept</div><div>Bottom line</div>"
    rows = [(1, "http://a.org/x/1", page(article)), (2, "http://a.org/x/2?q=1", page(article)), (3, "http://b.org/1", page(plain.format(1))),
            (4, "http://b.org/2", page(plain.format(2))), (5, None, None), (6, "odd", "text only <"), (6, "odd", "text only <")]
    got = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows)
    texts = {r.page_id: r.text for r in got}
    assert texts == {1: "A&B onetwo three Shared words", 2: "A&B onetwo three Shared words", 3: "Own text 1", 4: "Own text 2", 5: "", 6: "text only <"}
    assert common_lines([1, 2, 3, 4], [9, 2, 4, 3]) in ({1, 2}, {1, 3})


def test_page_text_outside_the_article_is_kept_unless_shared(spark):
    page = "<div>Site name</div><div>Story {}</div><article class='card'><p>Teaser</p></article><div>All rights</div>"
    rows = [(k, f"http://a.org/{k}", page.format(k)) for k in range(3)]
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Story {k} Teaser" for k in range(3)}


def test_pipeline_stages_keep_columns_and_survive_odd_rows(spark, documents, nothing, scratch):
    spark.createDataFrame([(1, 0), (2, 0), (3, None)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, TEXTS[4][1])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    documents.write.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, scratch).columns == documents.columns, name
        assert stage(spark, nothing, scratch).count() == 0, name
    kept = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {1, 6, 7, 8, 10, 13} <= kept and not {3, 5, 11} & kept


def test_line_dedup_finds_every_pair_and_common_lines(spark):
    pairs = [[words(4), words(4)] for _ in range(20)]
    common, short = words(9), words(7)
    rows = [(k, "\n".join([words(3), *pair, words(3)])) for k, pair in enumerate(pairs)]
    rows += [(100 + k, "\n".join([words(3), *pair, words(3)])) for k, pair in enumerate(pairs)]
    rows += [(200 + k, f"{words(3)}\n{common}\n{words(3)}") for k in range(7)]
    rows += [(300 + k, f"{short}\n{words(3)}\n{short}\n{words(3)}\n{short}") for k in range(9)]
    got = {r.doc_id: r.removed_lines for r in line_dedup(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: [1, 2] if 100 <= k < 200 else [1] if 200 < k < 300 else [] for k, _ in rows}


def test_wrapped_license_notices(spark):
    mit = "# Permission is hereby granted, free of charge, to any person obtaining a\n# copy of this software and associated files"
    bsd = " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that"
    mpl = "This Source Code Form is subject\nto the terms of the Mozilla Public\nLicense, v. 2.0. If a copy"
    narrow = "\n".join(mit.split())
    far = f"\n{words(80)}\n".join(mit.split("\n"))
    rows = [(1, mit), (2, f"{words(33)}\n{bsd}"), (3, f"{words(90)}\n{mpl}\n{words(50)}"), (4, narrow), (5, far)]
    rows += [(6, mit.split("\n")[0]), (7, mit.split("\n")[1])]
    got = {r.doc_id: r.labels for r in license_scan(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert got == {1: "mit", 2: "bsd", 3: "mpl-2", 4: "mit", 5: "", 6: "", 7: ""}


def test_different_texts_under_one_id_stay(spark, scratch):
    one, other = words(40), words(40)
    rows = [(1, one), (1, other), (1, other), (2, one)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert sorted(map(tuple, kept.collect())) == sorted([(1, one), (1, other)])

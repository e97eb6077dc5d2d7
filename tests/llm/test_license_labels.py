"""Every known notice gets its own label and no other."""

from tideview.llm.license_scan import NOTICES, license_scan


def test_each_notice_gets_its_own_label(spark):
    rows = []
    for label, notice in NOTICES.items():
        words = notice.split()
        # Made up: the notice in one line, wrapped inside other text, and next to words of its own.
        wrapped = "\n".join(" ".join(words[k : k + 5]) for k in range(0, len(words), 5))
        rows += [(label, notice.upper()), (label, f"{'other text ' * 40}\n{wrapped}\n{'more text ' * 40}"), (label, f"Note: {notice}, see the file.")]
    both = f"{NOTICES['gpl-2']}\n{NOTICES['gpl-3']}\n{NOTICES['mit']}"
    rows.append(("gpl-2,gpl-3,mit", both))
    texts = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.labels for r in license_scan(texts).collect()}
    assert got == {k: label for k, (label, _) in enumerate(rows)}

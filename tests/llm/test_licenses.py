import re
from collections import Counter

import pytest

from rowtide.llm import queries
from rowtide.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from rowtide.llm.licenses import scan_licenses
from tests.llm.corpora import Doc, create_documents_df, lowercase_ascii, generate_text

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MIT_NOTICE = next(template for template in NOTICE_TEMPLATES if template.label == "mit")


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def plain_report(row):
    words = split(row.text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    hits = [
        (n, label)
        for phrase_words, label in phrases
        for n in range(len(words))
        if words[n : n + len(phrase_words)] == phrase_words
    ]
    positions = [n for n, _ in hits]
    labels = ",".join(sorted({label for _, label in hits}))
    return (
        row.doc_id,
        len(words),
        len(hits),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def assert_report(spark, folder, rows):
    report = queries.license_report(spark, folder).collect()
    assert Counter(row[:6] for row in report) == Counter(map(plain_report, rows))
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0 < row.score <= 1) if row.labels else row.score == 0


def matches(spark, texts, *scan_args):
    scanned_df = scan_licenses(
        create_documents_df(spark, [Doc(n, text) for n, text in enumerate(texts)]),
        *scan_args,
    )
    return [row.matches for row in sorted(scanned_df.collect())]


def test_detects_license_family_names_at_any_position(spark, corpus):
    assert_report(spark, corpus.folder, corpus.rows)


def test_handles_adjacent_repeated_and_partial_license_names(spark, tmp_path):
    texts = [
        "CC-BY cc by_cc\nBY",
        "cc cc by by",
        "gnu general public",
        "general public license",
        "MİT license mit",
    ]
    texts += [
        "xmit license mit licenseé",
        "apache license " * 3000,
        "GNU General Public License/MIT License",
        "cc",
    ]
    rows = [Doc(n // 2 or None, text) for n, text in enumerate(texts)] * 2
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_report(spark, str(tmp_path), rows)


def test_edited_notices_are_aligned_and_scored_by_edit_distance(spark):
    words = split(MIT_NOTICE.text)
    cases = [
        (words, 0),
        ([*words[:12], "and", "quite", "gladly", *words[12:]], 3),
        ([*words[:10], *words[12:30], "also", *words[30:]], 3),
        (["leave", *words[1:20], "stuff", *words[21:]], 2),
    ]
    actual = matches(
        spark,
        [
            f"{generate_text(1, 30)} {' '.join(edited_words)} {generate_text(2, 9)}"
            for edited_words, _ in cases
        ],
        [MIT_NOTICE],
    )
    for (match,), (edited_words, edit_distance) in zip(actual, cases):
        assert (match.first_word, match.wording, match.label) == (
            30,
            " ".join(edited_words),
            "mit",
        )
        assert match.similarity == pytest.approx(1 - edit_distance / len(words))


def test_rejects_fragments_and_reordered_notices_and_matches_repeats_separately(spark):
    words = split(MIT_NOTICE.text)
    texts = [
        words[:25],
        words[24:] + words[:24],
        words[:3] * 2000,
        words * 2,
        words[5:],
    ]
    actual = matches(spark, map(" ".join, texts), [MIT_NOTICE])
    assert [[match.first_word for match in doc_matches] for doc_matches in actual] == [
        [],
        [],
        [],
        [0, len(words)],
        [0],
    ]


def test_supports_custom_templates_of_any_nonzero_length(spark):
    templates = [
        LicenseTemplate("it's ${odd}", "WTFPL"),
        LicenseTemplate("shared", "share and enjoy it all"),
    ]
    (actual,) = matches(spark, ["wtfpl: Share, and enjoy it all. WTFPL"], templates, 4)
    expected = [(0, "it's ${odd}"), (1, "shared"), (6, "it's ${odd}")]
    assert [(match.first_word, match.label) for match in actual] == expected
    with pytest.raises(ValueError, match="words"):
        matches(spark, ["text"], [LicenseTemplate("blank", "--")])

import random
import re

import pytest

from chainframe.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from chainframe.llm.licenses import LicenseScanner
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_df,
    lower_ascii,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def brute_force_license_matches(rows):
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        yield doc_id, len(words), len(matches), *start_bounds, ",".join(labels)


def test_base_phrases_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "Under the",
        "MIT",
        "License",
        "Apache License",
        "version 2",
        "CC_BY",
        "nc",
        "cc",
        "é",
    ]
    fragments += ["MİT License", "20", "under the MIT"]
    separators = [" ", " ", " ", "-", ",\n", ".", "", " "]
    segments = [
        fragment + separator for fragment in fragments for separator in separators
    ]
    rows = [
        (doc_id, "".join(rng.choices(segments, k=40))) for doc_id in range(100, 300)
    ]
    rows += [(None, "cc by nc"), (30, "cc by nc " * 3_000), *make_edge_case_documents()]
    rows += [(31, f"{make_random_text(1, 30_000)} CC BY NC")] * 2
    result = LicenseScanner(
        with_conflicting_columns(make_df(spark, rows), "labels", "score")
    ).labelled()
    columns = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    actual = collect_sorted_rows(result, *columns)
    assert sorted(actual, key=repr) == sorted(
        brute_force_license_matches(rows), key=repr
    )
    assert_conflicting_columns_preserved(result)


def test_each_notice_matches_its_own_template(spark):
    rows = [
        (n, f"{make_random_text(n, n % 4)} {notice.wording}")
        for n, notice in enumerate(LICENSE_NOTICES)
    ]
    result = LicenseScanner(make_df(spark, rows)).labelled()
    assert collect_sorted_rows(result, "doc_id", "labels", "score") == [
        (n, notice.label, 1.0) for n, notice in enumerate(LICENSE_NOTICES)
    ]


def test_key_phrases_are_required_and_optional_words_increase_score(spark):
    # Fictional license used only in this test.
    notice = LicenseTemplate("zoo", "you may {feed the llama} on {rainy days} only")
    texts = [
        "You may feed the llama on rainy days only.",
        "Feed the llama during rainy days. CC BY-NC",
        "You may feed the llama on sunny days only.",
        "You may feed the llama on most rainy days only.",
        "Feed the llama during rainy days.",
    ]
    result = LicenseScanner(
        make_df(spark, list(enumerate(texts))), notices=[notice]
    ).labelled()
    _, labels, scores = zip(*collect_sorted_rows(result, "doc_id", "labels", "score"))
    assert labels == ("zoo", "cc-by-nc,zoo", "", "", "zoo")
    assert scores[:4] == (1.0, 1.0, 0.0, 0.0) and 0 < scores[4] < 1


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        LicenseScanner(
            make_df(spark, []), notices=[LicenseTemplate("vague", "some words")]
        )

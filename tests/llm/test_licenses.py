"""Test the license scan against a brute-force comparison of blocks and templates. Notices are corrupted on purpose."""

import random
import re
from unittest import mock

import pytest

from ringlake.llm import licenses
from ringlake.llm.license_texts import NAMES, TEMPLATES
from ringlake.llm.licenses import find_matching_blocks, scan_licenses
from tests.llm.samples import (
    create_corpus_df,
    apply_random_edits,
    generate_edge_case_rows,
    generate_text,
    texts_of,
)
from tests.support.frames import (
    create_df_from_tuples,
    get_physical_plan,
    collect_sorted_tuples,
)


def _tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", text.lower())


def _rows():
    rng = random.Random(0)
    notices = [
        apply_random_edits(rng, text, num_edits)
        for _, text in (*TEMPLATES, *NAMES)
        for num_edits in (0, 1, 3, 9)
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 70))} {notice} the of {rng.choice(notices)}"
        for notice in notices
    ]
    return [*generate_edge_case_rows(), *enumerate([*notices, *texts], 2000)]


def _compute_expected_matches(threshold):
    for doc_id, text in texts_of(_rows()).items():
        words = _tokenize(text)
        for template_id, (label, template) in enumerate(TEMPLATES):
            template_words = _tokenize(template.encode())
            stride = next(
                2**power for power in range(9) if 2**power >= len(template_words)
            )
            for start in range(0, len(words), stride):
                containment = len(
                    set(template_words) & set(words[start : start + 2 * stride])
                ) / len(set(template_words))
                if containment >= threshold:
                    yield doc_id, start, 2 * stride, template_id, label, containment


@pytest.mark.parametrize("threshold", [0.5, 0.9])
def test_candidate_filters_keep_all_matching_blocks(crowded, threshold):
    assert collect_sorted_tuples(
        find_matching_blocks(create_corpus_df(crowded, _rows()), threshold=threshold)
    ) == sorted(_compute_expected_matches(threshold))


def test_scan_matches_brute_force_without_python_udfs(spark):
    matches = list(_compute_expected_matches(0.9))
    expected = []
    for doc_id, text in texts_of(_rows()).items():
        words = _tokenize(text)
        names = [(label, _tokenize(name.encode())) for label, name in NAMES]
        name_matches = [
            (pos, label)
            for label, name in names
            for pos in range(len(words))
            if words[pos : pos + len(name)] == name
        ]
        positions = [pos for pos, _ in name_matches]
        labels = {label for _, label in name_matches}
        template_matches = [match[-2:] for match in matches if match[0] == doc_id]
        base_fields = (
            len(words),
            len(name_matches),
            min(positions, default=None),
            max(positions, default=None),
            sorted(labels),
        )
        score = max(
            [
                0.5 if name_matches else 0,
                *(containment for _, containment in template_matches),
            ]
        )
        expected.append(
            (
                doc_id,
                *base_fields,
                sorted(labels | dict(template_matches).keys()),
                score,
            )
        )
    result_df = scan_licenses(create_corpus_df(spark, _rows()))
    assert collect_sorted_tuples(result_df) == expected
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_scan_splits_text_once_without_regexp_extract_all(spark):
    with mock.patch.object(
        licenses, "materialize", wraps=licenses.materialize
    ) as materialize_spy:
        scan_licenses(create_corpus_df(spark, [(1, "MIT License")]))
    plans = "".join(
        get_physical_plan(call.args[0]) for call in materialize_spy.call_args_list
    )
    assert plans.count("split(") == 1
    assert "regexp_extract_all" not in plans


def test_only_non_alphanumeric_ascii_delimits_words(spark):
    # The invalid UTF-8 is synthetic test data.
    chars = [
        *(bytes([code]) for code in range(256)),
        *(char.encode() for char in "\xa0\u0130\u212a\u2028😀"),
    ]
    texts = [
        None,
        b"",
        *chars,
        *(char + b"MIT" + 2 * char + b"License" + char for char in chars),
    ]
    rows = list(enumerate(texts))
    result_df = scan_licenses(
        create_df_from_tuples(
            spark, [*rows, rows[-1], (None, b"CC BY")], "doc_id long, text binary"
        )
    )
    words_per_doc = [_tokenize(text or b"") for text in texts]
    expected = [
        (doc_id, len(words), int(words == [b"mit", b"license"]))
        for doc_id, words in enumerate(words_per_doc)
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "n_words", "n_base") == expected

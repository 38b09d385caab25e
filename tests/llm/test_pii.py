"""All names, addresses and numbers in these tests are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.samples import digest, documents, get_executed_plan, write_corpus
from wicketlake.llm import queries
from wicketlake.llm.pii import estimate_reliabilities, find_pii, fit_pii_model
from wicketlake.llm.redaction import redact


def extract_digits(span):
    return [int(digit) for digit in re.findall("[0-9]", span)]


def is_card(span):
    digits = extract_digits(span)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "@", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        ".",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", "", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        lambda span: 10 <= len(extract_digits(span)) <= 15,
    ),
}


def reference_report(doc_id, text):
    spans = sorted(
        (match.start(), priority, pii_type, match.end())
        for priority, (pii_type, (pattern, required_char, is_valid)) in enumerate(
            RULES.items()
        )
        if required_char in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    counts = [sum(span[2] == pii_type for span in spans) for pii_type in RULES]
    return (
        doc_id,
        *counts,
        digest(
            ",".join(f"{pii_type}:{start}:{end}" for start, _, pii_type, end in spans)
        ),
    )


def test_rule_based_spans_match_reference(spark, corpus_dir, corpus):
    pii_df = queries.personal_data(spark, corpus_dir)

    assert_same_rows(pii_df.drop("spans"), [reference_report(*row) for row in corpus])
    assert "Exchange" not in get_executed_plan(
        pii_df
    ) and "Python" not in get_executed_plan(pii_df)
    clean_doc_ids = {doc_id for doc_id, text in corpus} - {
        doc_id for doc_id, text in corpus if re.search("[0-9@]", text or "")
    }
    assert not [
        row for row in pii_df.collect() if row.spans and row.doc_id in clean_doc_ids
    ]


def test_rule_based_spans_match_reference_on_random_text(spark, tmp_path):
    fragments = [
        "a@b.c",
        "@",
        "_",
        ".",
        "-",
        " ",
        "+",
        "😀",
        "x",
        "1",
        "0255",
        "256",
        "1.2.3.4",
        "\n",
    ]
    fragments += ["4111 1111 1111 1111", "+49 (30) 555-0100", "(", "%"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    texts.append("é ann@example.org, 10.0.0.1; " * 5000)
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]

    pii_df = queries.personal_data(spark, write_corpus(tmp_path, documents=rows))

    assert_same_rows(
        pii_df.drop("spans"), [reference_report(*row) for row in enumerate(texts)]
    )


def test_classifier_adds_spans_and_ignores_non_pii_numbers(spark):
    cases = {
        "Dear Zuleika Varrow, hello": "Dear [NAME], hello",
        "We met Maria Quill there.": "We met [NAME] there.",
        "She lives at 12 Tall Elm Street now": "She lives at [ADDRESS] now",
        "Please call (212) 555-0147 today": "Please call [PHONE] today",
        "😀 +1 (212) 555-0147 or 10.0.0.7": "😀 [PHONE] or [IP]",
        "write to ann [at] example [dot] org": "write to [EMAIL]",
        "SSN: 219-09-9999": "SSN: [SSN]",
        "my card 4111 1111 1111 1112 has a typo": "my card [CARD] has a typo",
        "4111111111111111@example.org": "[EMAIL]",
    }
    non_pii_texts = [
        "version 1.2.3.400",
        "order 7111111111111112",
        "In 2024 the Mill Owls won 3-1",
        "",
    ]
    cases |= {text: text for text in [*non_pii_texts, None]}
    docs_df = documents(spark, list(cases))

    redacted_df = redact(find_pii(docs_df, fit_pii_model(docs_df)))

    assert_same_rows(redacted_df.drop("spans"), enumerate(cases.values()))


def test_estimates_reliabilities_from_unlabeled_votes():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.8, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracy, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7

    estimate = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))

    assert estimate == pytest.approx(accuracy, abs=0.02)

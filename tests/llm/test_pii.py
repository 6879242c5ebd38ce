"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import pytest

from tallybin.llm import pii
from tallybin.llm.pii.model import calibrate
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, collect_results
from tests.support import make_df


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}

REDACTIONS = {
    "𝒳é mail jo.doe@example.com, or +1 (212) 555-0142.": "𝒳é mail [EMAIL], or [PHONE].",
    "\ufeffat 192.0.2.17\ufeff with 4111 1111 1111 1111": "\ufeffat [IP]\ufeff with [CARD]",
    "the 4111111111111111 43.73.240.87 end": "the [CARD] [IP] end",
    "so +1 (212) 555-0142 4111111111111111 end": "so [PHONE] [CARD] end",
    "write to jane [at] example [dot] org today": "write to [EMAIL] today",
    "from 2001:db8:85a3:8d3:1319:8a2e:370:7348 today": "from [IP] today",
    "please call 2125550142 today": "please call [PHONE] today",
    "your order 2125550142 is late": "your order 2125550142 is late",
    "Version 2.0 of 2024-03-15 cost 1 250 000, at 12:05:30": "Version 2.0 of 2024-03-15 cost 1 250 000, at 12:05:30",
    "commit 2292759423dee90163 and 9a0641917123ea4e": "commit 2292759423dee90163 and 9a0641917123ea4e",
}


@pytest.fixture(scope="module")
def model(spark):
    return pii.train_pii_model(pii.practice_texts(spark))


def places(spans):
    return {(span["kind"], span["start"], span["end"]) for span in spans}


def test_confirmed_spans_match_reference_rules(spark, model):
    rng = random.Random(0)
    parts = [
        *"@.-+_ (\né𝒳",
        "a@b.c",
        "1.2.3.4",
        "256",
        "007",
        "4111111111111111",
        "+1 212 555 0142",
        "12",
        "x",
    ]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(1500)] + [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
    ]
    for text, spans in collect_results(
        pii.redact_pii(documents(spark, enumerate(texts)), model), "text", "spans"
    ):
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert places(span for span in spans if span["confirmed"]) == set(
            expected
        ), text
        assert len(places(spans)) == len(spans)


def test_model_redacts_pii_missed_by_rules_and_preserves_other_numbers(spark, model):
    rows = [*enumerate(REDACTIONS), *EDGE_CASE_ROWS]
    actual = collect_results(
        pii.redact_pii(documents(spark, rows), model), "text", "redacted"
    )
    assert len(actual) == len(rows)
    assert dict(actual) == REDACTIONS | {text: text for _, text in EDGE_CASE_ROWS}


def test_span_recall_and_precision_on_held_out_sentences(spark, model):
    held_out_df = pii.practice_texts(spark, 2000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = pii.redact_pii(held_out_df, model).toArrow().to_pylist()
    true_positives = sum(
        len(places(row["spans"]) & places(row["truth"])) for row in rows
    )
    model_spans = [
        (span, row["truth"])
        for row in rows
        for span in row["spans"]
        if not span["confirmed"]
    ]
    assert true_positives / sum(len(row["truth"]) for row in rows) > 0.9
    assert (
        sum(places([span]) <= places(true_spans) for span, true_spans in model_spans)
        / len(model_spans)
        > 0.93
    )


def test_handles_very_long_tokens_and_many_spans(spark, model):
    texts = [
        "7" * 200_000,
        "a" * 200_000 + " @",
        "a@" + "b." * 50_000 + "c",
        "é 10.0.0.1 " * 3000,
        generate_text(0, 100_000),
    ]
    actual = dict(
        collect_results(
            pii.redact_pii(documents(spark, enumerate(texts)), model),
            "doc_id",
            "redacted",
        )
    )
    assert actual == dict(
        enumerate([texts[0], texts[1], "[EMAIL]", "é [IP] " * 3000, texts[4]])
    )


def test_physical_plan_has_no_python_udfs_or_shuffles(spark, model, capsys):
    pii.redact_pii(spark.range(3).selectExpr("string(id) AS text"), model).explain()
    assert not re.search("Python|Pandas|Arrow|Exchange|UDF", capsys.readouterr().out)


def test_higher_false_negative_cost_lowers_threshold(spark):
    rows = [
        ("ip", 0.9, 1),
        ("ip", 0.7, 0),
        ("ip", 0.6, 0),
        ("ip", 0.4, 1),
        ("ip", 0.2, 0),
        ("card", 0.8, 0),
    ]
    scored_df = make_df(spark, "kind string, score double, label int", rows)
    assert calibrate(scored_df, 1) == pytest.approx(
        {"ip": 0.8, "card": 0.9, "email": 0.5, "phone": 0.5}
    )
    assert calibrate(scored_df, 3)["ip"] == pytest.approx(0.3)


def test_falls_back_to_rules_without_training_data(spark):
    untrained_model = pii.train_pii_model(pii.practice_texts(spark, 0))
    docs = documents(spark, [(1, "call 2125550142 or a@example.com")])
    assert collect_results(pii.redact_pii(docs, untrained_model), "redacted") == [
        ("call 2125550142 or [EMAIL]",)
    ]
    assert pii.redact_pii(documents(spark, []), untrained_model).isEmpty()

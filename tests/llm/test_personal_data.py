"""Personal data that only the random field finds. All numbers and addresses are made up for the test."""

import pytest

from fleetlake.llm import pii

FILLER = "The meeting was moved to room {} and the report has {} pages. "


@pytest.fixture(scope="module")
def found(spark):
    texts = {}
    for i in range(300):
        number = f"{200 + i} {100 + i * 7 % 900} {1000 + i * 37 % 9000}"
        filler = FILLER.format(i, i * 3) * 3
        if i % 3 == 0:  # a phone number, later repeated without its prefix
            texts[i] = f"Call +1 {number} today. {filler} Again, the number is {number}, thanks."
        elif i % 3 == 1:  # the same number alone, or repeated without any prefix
            texts[i] = f"Order {number} has left. {filler}" + (f"Order {number} is late." if i % 2 else "")
        else:  # an address, later cut short
            texts[i] = f"Write to person{i}@mail.example.com or call +1 {number}. {filler} Or to person{i}@mail soon."
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return {r.doc_id: (r.text, [(s.kind, r.text[s.start:s.end], s.by_rule) for s in r.spans]) for r in pii.find_personal_data(docs).collect()}


def test_repeats_without_prefix_are_found(found):
    for i in range(0, 300, 3):
        text, spans = found[i]
        number = text.split("number is ")[1].split(",")[0]
        assert ("phone", f"+1 {number}", True) in spans
        assert ("phone", number, False) in spans
        assert len(spans) == 2


def test_addresses_cut_short_are_found(found):
    for i in range(2, 300, 3):
        assert ("email", f"person{i}@mail", False) in found[i][1]


def test_harmless_numbers_stay(found):
    assert all(found[i][1] == [] for i in range(1, 300, 3))


def test_long_words_take_linear_time():
    assert pii.Field("a" * 1_000_000, []).words == []
    assert len(pii.Field("1 " * 200_000, []).words) == 1

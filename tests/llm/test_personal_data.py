"""Surrogates for personal data. Every name, number and credential here is made up for the test."""

from __future__ import annotations

import ipaddress
import random
import re
import unicodedata
from collections import Counter
from itertools import accumulate

from lexivote.llm import queries
from lexivote.llm.names import GIVEN_NAMES
from lexivote.llm.personal_data import (
    assign_surrogates,
    find_mentions,
    replace_personal_data,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    corpus,
    preserves_conflicting_columns,
    random_text,
    table,
    add_conflicting_columns,
)


def rewrite_texts(spark, texts: list[str], key: str = "k") -> list[str]:
    rows = replace_personal_data(corpus(spark, enumerate(texts)), key).collect()
    return [row.text for row in sorted(rows)]


def shape(text: str) -> str:
    return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "0", text))


def passes_luhn(number: str) -> bool:
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits)) % 10 == 0
    )


def test_query_replaces_all_pii_and_preserves_other_text(spark, medium_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|[0-9a-f]{40}|(?=[3-6]|2[2-7])\d{16}",
        re.IGNORECASE,
    )
    texts = dict(table(medium_dir, "documents", "doc_id", "text"))
    original_pii = {
        value for text in texts.values() for value in pii_pattern.findall(text)
    }
    actual = queries.personal_data_surrogates(spark, medium_dir).collect()
    assert len(actual) == len(texts) and len(original_pii) > 50
    for row in actual:
        assert pii_pattern.split(row.text) == pii_pattern.split(texts[row.doc_id])
        assert not original_pii & set(pii_pattern.findall(row.text))
        assert row.n_replaced == len(pii_pattern.findall(row.text))


def test_surrogates_preserve_type_and_format_and_are_deterministic_per_key(spark):
    texts = [
        "Write to Zoë.Kim7@Mail.example.org.",
        "zoë.kim7@mail.example.org",
        "+1 (202) 555-0143",
        "202.555.0143",
        "4111 1111 1111 1111",
        "4111111111111111",
        "192.0.2.55",
        "078-05-1120",
        "+44 20 7946 0958",
        'auth_token = "00ff00ff00ff00ff"',
    ]
    rewritten = rewrite_texts(spark, texts)
    assert all(after != before for before, after in zip(texts, rewritten))
    assert list(map(shape, rewritten[:-1])) == list(map(shape, texts[:-1]))
    assert rewritten[0].lower() == f"write to {rewritten[1]}." and rewritten[
        1
    ].endswith(".org")
    assert rewritten[0][9].isupper()
    assert re.sub(r"\D", "", rewritten[2]) == "1" + rewritten[3].replace(".", "")
    assert (
        rewritten[4].replace(" ", "") == rewritten[5]
        and rewritten[5][0] == "4"
        and passes_luhn(rewritten[5])
    )
    assert ipaddress.ip_address(rewritten[6]) and rewritten[8].startswith("+44 ")
    assert re.fullmatch('auth_token = "[0-9a-f]{16}"', rewritten[9])
    assert rewrite_texts(spark, texts[::-1])[::-1] == rewritten
    assert not set(rewrite_texts(spark, texts, key="other")) & set(rewritten)


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    coreference_text = "Mary Quillon met John Quillon. Quillon left."
    texts = [coreference_text, "Dr. Quillon", "Ольга Петрова", "Quillon"]
    family_text, titled_text, cyrillic_text, no_context_text = rewrite_texts(
        spark, texts
    )
    female_name, surname, _, male_name, repeated_surname, bare_surname, _ = re.findall(
        r"\w+", family_text
    )
    assert female_name in set(GIVEN_NAMES["latin", "female"]) - {"Mary"}
    assert male_name in set(GIVEN_NAMES["latin", "male"]) - {"John"}
    assert (
        surname == repeated_surname == bare_surname != "Quillon" and surname.istitle()
    )
    assert (titled_text, no_context_text) == (f"Dr. {surname}", "Quillon")
    given_name, cyrillic_surname = cyrillic_text.split()
    assert given_name in set(GIVEN_NAMES["cyrillic", "female"]) - {"Ольга"}
    assert (
        re.fullmatch("[А-Я][а-я]{3}ова", cyrillic_surname)
        and cyrillic_surname != "Петрова"
    )


def test_standalone_given_name_reuses_full_name_surrogate_without_collisions(spark):
    female_names = GIVEN_NAMES["latin", "female"]
    texts = [
        f"Mary Quillon: {', '.join(female_names)}",
        "Dr. James came. James left.",
        "Mary left.",
    ]
    list_text, titled_text, no_context_text = rewrite_texts(spark, texts)
    given_name, _, *listed_names = re.findall(r"\w+", list_text)
    assert listed_names[female_names.index("Mary")] == given_name != "Mary" and sorted(
        listed_names
    ) == sorted(female_names)
    _, surname, _, repeated_surname, _ = re.findall(r"\w+", titled_text)
    assert surname == repeated_surname != "James" and no_context_text == texts[2]


# Braces mark the spans that must be replaced; all other text must be unchanged.
ANNOTATED_TEXTS = [
    "{Kevin} {Johnson}",
    "Yesterday {Wei} {Zhang} wrote that yesterday was fine.",
    "Contact {Kevin} {Johnson} or Dr. {Park} in New York.",
    "{JOHN} {SMITH}",
    "{OLUWASEUN} {ADEYEMI} signed it.",
    "{Smith}, {John}",
    "As shown by {Zhang}, {Wei} (2020).",
    "Dr. {Kevin} {Johnson} called. {Johnson} said hi.",
    "Prof. Dr. {Ludwig} van {Beethoven} met {Siobhan} K. {O'Neill} and {Anne-Sophie} {McAllister}.",
    "Dear {Priyanka}, it is done. Mr. {Brown} has a brown dog.",
    "{John} {Smith} <{john}.{smith}@{example}.com>",
    "Ask {张伟} about it.",
    "昨天{王小明}先生来了，{王小明}很高兴。",
    "قال {محمد} {الخطيب} في الاجتماع",
    "التقى الدكتور {سمير} {النجار} مع الوفد",
    "Call 0{20} {7946} {0958}.",
    "Authorization: Bearer {q7Zp41xKw0Lm}",
    "Peter The Great ruled. The war ended.",
    "Peter Went Home. He went home.",
    "It is under the Apache License, near Baker Street. The Rolling Stones played.",
    "The bearer instruments of 01.02.2024 were logged at 20240101123000.",
]


def test_replaces_only_annotated_spans_with_consistent_surrogates(spark):
    replacements = set()
    for annotated, rewritten in zip(
        ANNOTATED_TEXTS,
        rewrite_texts(spark, [re.sub("[{}]", "", text) for text in ANNOTATED_TEXTS]),
    ):
        literal_parts = map(re.escape, re.split("{.*?}", annotated))
        match = re.fullmatch(r"([\w'-]+)".join(literal_parts), rewritten)
        assert match, rewritten
        for before, after in zip(re.findall("{(.*?)}", annotated), match.groups()):
            assert (
                before.lower() != after.lower() and before.isupper() == after.isupper()
            ), rewritten
            assert (
                unicodedata.name(before[0]).split()[0]
                == unicodedata.name(after[0]).split()[0]
            )
            replacements.add((before.lower(), after.lower()))
    assert (
        len(replacements)
        == len(dict(replacements))
        == len(set(dict(replacements).values()))
    )


def test_recall_and_precision_on_out_of_vocabulary_names(spark):
    """Capitalised sentence starts and title-case headings are included as distractors."""
    rng = random.Random(2)
    vocabulary = random_text(rng, 3000, "abcdefghiklmnop").split()
    zipf_cum_weights = list(
        accumulate(1 / rank for rank in range(1, len(vocabulary) + 1))
    )
    given_names, surnames = (
        [f"{initial}{word}" for word in random_text(rng, 200).split()]
        for initial in "YZ"
    )
    name_formats = [
        "{0} {1}",
        "{0} {1}",
        "{0} Q. {1}",
        "Dr. {1}",
        "Ms {0} {1}",
        "{0} {1} or {1}",
    ]

    def sample_words(n_words: int) -> str:
        return " ".join(
            rng.choices(vocabulary, cum_weights=zipf_cum_weights, k=n_words)
        )

    def generate_sentence() -> str:
        person = rng.choice(name_formats).format(
            rng.choice(given_names), rng.choice(surnames)
        )
        prefix = sample_words(rng.randint(1, 8)).capitalize()
        return f"{prefix} {person if rng.random() < 0.2 else sample_words(2)} {sample_words(8)}."

    texts = [
        f"{sample_words(3).title()}\n{' '.join(generate_sentence() for _ in range(12))}"
        for _ in range(300)
    ]
    versions = texts, rewrite_texts(spark, texts)
    word_pairs = zip(
        *(re.findall(r"\w\w+", " ".join(version)) for version in versions), strict=True
    )
    confusion_matrix = Counter(
        (before[0] in "YZ", before != after) for before, after in word_pairs
    )
    tp = confusion_matrix[True, True]
    fn = confusion_matrix[True, False]
    fp = confusion_matrix[False, True]
    assert tp > 1000 and tp / (tp + fn) >= 0.98 and tp / (tp + fp) >= 0.95


def test_rewrite_matches_direct_substitution_of_assigned_surrogates(spark):
    rng = random.Random(3)
    pii_values = [
        "Dr. Quillon",
        "Dr. Varrick",
        "192.0.2.55",
        "198.51.100.7",
        "quillon@mail.example",
    ]
    texts = [
        " and ".join(rng.choices([*pii_values, random_text(rng, 5)], k=6))
        for _ in range(40)
    ]
    assignments = assign_surrogates(
        find_mentions(corpus(spark, enumerate(texts))), "k"
    ).collect()
    surrogates = {row.value: row.surrogate for row in assignments}

    def substitute(word: str) -> str:
        replacement = surrogates.get(word.lower(), word)
        return replacement.title() if word.istitle() else replacement

    assert rewrite_texts(spark, texts) == [
        " ".join(map(substitute, text.split())) for text in texts
    ]
    assert surrogates["quillon@mail.example"].startswith(f"{surrogates['quillon']}@")


def test_iban_ipv6_and_mac_surrogates_are_valid_and_consistent_across_formats(spark):
    texts = [
        "GB82 WEST 1234 5698 7654 32",
        "GB82WEST12345698765432",
        "2001:db8::8a2e:370:7334",
        "2001:DB8::8A2E:370:7334",
        "00:00:5e:00:53:af",
        "00-00-5E-00-53-AF",
        "face::add at 12:30:45 in DE12",
    ]
    spaced_iban, iban, ipv6, upper_ipv6, mac, dashed_mac, non_pii = rewritten = (
        rewrite_texts(spark, texts)
    )
    assert set(rewritten) & set(texts) == {non_pii}
    assert (
        shape(spaced_iban) == shape(texts[0]) and spaced_iban.replace(" ", "") == iban
    )
    rotated_digits = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    assert iban.startswith("GB") and int(rotated_digits) % 97 == 1
    assert ipaddress.ip_address(ipv6).version == 6 and ipv6.startswith("2001:")
    assert (len(ipv6), ipv6.upper()) == (len(texts[2]), upper_ipv6)
    assert re.fullmatch("[0-9a-f]{2}(:[0-9a-f]{2}){5}", mac)
    assert mac.upper().replace(":", "-") == dashed_mac


def test_phone_and_ssn_surrogates_use_valid_ranges(spark):
    texts = [f"(202) 555-{n:04} 078-05-{n:04}" for n in range(600)]
    valid_pattern = (
        r"\([2-9]\d\d\) [2-9]\d\d-\d{4} (?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
    )
    assert all(
        re.fullmatch(valid_pattern, text) for text in rewrite_texts(spark, texts)
    )


def test_surrogates_do_not_collide_in_small_value_spaces(spark):
    addresses = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 5)
    ]
    addresses += [f"fe80::{n:x}" for n in range(16)]
    people = [f"Mr {first}{second}" for first in "AEIOU" for second in "aeiou"]
    rewritten = rewrite_texts(spark, addresses + people)
    assert len(set(rewritten)) == len(rewritten) and not set(rewritten) & {
        *addresses,
        *people,
    }
    assert all(map(ipaddress.ip_address, rewritten[: len(addresses)]))


def test_handles_edge_case_long_and_duplicate_rows(spark):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Version 1.2.3.4.5 of 2024-01-15, page 300.1.1.1. The secret: whatever",
    ]
    long_text = random_text(random.Random(1), 100_000)
    rows = [
        *enumerate(clean_texts),
        (20, f"{long_text} a@b.example"),
        *[(None, "a@b.example")] * 2,
    ]
    actual = replace_personal_data(
        add_conflicting_columns(corpus(spark, rows), "n_replaced"), "k"
    ).collect()
    by_id = {row.doc_id: row for row in actual}
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    assert [(by_id[i].text, by_id[i].n_replaced) for i in range(len(clean_texts))] == [
        (text, 0) for text in clean_texts
    ]
    assert (
        by_id[20].text == f"{long_text} {by_id[None].text}"
        and by_id[None].text != "a@b.example"
    )
    assert (by_id[None].n_replaced, by_id[None].entity_kinds) == (1, ["email"])


def test_handles_empty_input_and_plans_have_no_python_udfs(spark, small_dir, capsys):
    docs = queries.read(spark, small_dir, "documents")
    assert replace_personal_data(docs.where("doc_id < 0"), "k").collect() == []
    find_mentions(docs).explain()
    replace_personal_data(docs, "k").explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)

import random
import re

from pyspark.sql import DataFrameWriter

from tests.llm.support import create_documents_df, generate_text, build_span_summary
from tests.support import assert_rows_equal, get_physical_plan
from touchcredit.llm import queries, sanitisation, spans
from touchcredit.llm.tables import read_documents

# All names, addresses and numbers in this file are synthetic test data.


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
KINDS = list(REFERENCE_PATTERNS)


def reference_summary(doc_id, text):
    matched_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return build_span_summary(doc_id, matched_spans, KINDS)


def summarise_personal_data(docs):
    return spans.summarise_findings(docs, sanitisation.find_personal_data(docs), KINDS)


def find_term_spans(spark, rows, policy=sanitisation.DisclosurePolicy()):
    findings_df = sanitisation.find_personal_data(
        create_documents_df(spark, rows), policy
    )
    return findings_df.where("kind = 'term'").select("doc_id", "start", "end")


def test_base_spans_match_reference_regex_scan(spark):
    parts = ["a", "@", "@b.c", ".", "_", "+1", " ", "-", "(", "😀", "\n", "0"]
    parts += ["25.", "256.", "1.2.", "4111 1111 1111 1111", "5550123", "000000000007."]
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(parts, k=40))) for n in range(600)]
    rows += [
        (600, None),
        (601, ""),
        (None, "a@b.c_d@e.f"),
        (0, "1.2.3.4.5.6.7.8"),
        rows[5],
    ]
    summary_df = summarise_personal_data(create_documents_df(spark, rows)).drop("spans")
    assert_rows_equal(summary_df, [reference_summary(*row) for row in rows])


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1" * 300_000 + ".",
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 150_000,
    ]
    summary_df = summarise_personal_data(
        create_documents_df(
            spark, list(enumerate(f"{text} x 1.2.3.4" for text in texts))
        )
    )
    counts_df = summary_df.select("doc_id", "n_email", "n_ip", "n_card")
    assert_rows_equal(
        counts_df, [(0, 0, 1, 0), (1, 0, 1, 0), (2, 0, 1, 0), (3, 1, 1, 0)]
    )


def test_corpus_scan_uses_no_python_udfs_or_cross_joins(spark, data_dir, monkeypatch):
    plans, write_parquet = [], DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        plans.append(get_physical_plan(writer._df))
        write_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    summary_df = queries.personal_data_spans(spark, data_dir)
    docs = read_documents(spark, data_dir).collect()
    assert_rows_equal(
        summary_df.drop("spans"),
        [reference_summary(row.doc_id, row.text) for row in docs],
    )
    plans.append(get_physical_plan(summary_df))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_identifying_terms_are_generalised_or_removed(spark, skewed):
    def make_letter(n, nickname, street, address):
        return f"{nickname} of {street} ba {address} note{n} {generate_text(n, 60)} {nickname.lower()}"

    other_rows = [(n, f"of ba {generate_text(n, 30)}") for n in range(10, 200)]
    other_rows += [(None, None), (200, "")]
    duplicates = [(n, "lonely 10.0.0.1") for n in range(201, 206)]
    letters = [
        (n, make_letter(n, "Zyxie", "Kalegrove", "z@mail.test")) for n in range(4)
    ]
    redacted_rows = [(n, make_letter(n, "", "ka*", "<EMAIL>")) for n in range(4)]
    redacted_rows += [(n, "lonely <IP>") for n, _ in duplicates]
    sanitised_df = sanitisation.sanitise(
        create_documents_df(spark, letters + duplicates + other_rows)
    )
    assert_rows_equal(
        sanitised_df, create_documents_df(spark, redacted_rows + other_rows)
    )


def test_threshold_is_fraction_of_entity_information_content(spark):
    # The entity occurs in 4 of 64 documents (4 bits). The term occurs in 8, so it discloses 3 bits.
    rows = [(n, f"quill {'z@mail.test' * (n < 4)} {n}") for n in range(8)]
    docs = create_documents_df(spark, rows + [(n, "plain") for n in range(8, 64)])
    for threshold, expected in [(0.74, 4), (0.76, 0)]:
        findings_df = sanitisation.find_personal_data(
            docs, sanitisation.DisclosurePolicy(threshold)
        )
        assert findings_df.where("kind = 'term'").count() == expected


def test_detects_identifying_term_far_from_entity(spark):
    letters = [(n, f"Zyxie {'plain ' * 500} note{n} z@mail.test") for n in range(3)]
    logs = [(n, f"Quill 999.1.1.1 10.0.0.1 note{n}") for n in range(3, 6)]
    other_rows = [(n, "plain 999 1") for n in range(6, 60)]
    assert_rows_equal(
        find_term_spans(spark, letters + logs + other_rows),
        [(n, 0, 5) for n in range(6)],
    )


def test_reports_term_in_every_document_with_frequent_entity(spark, skewed):
    letters = [(n, f"Zyxie {'plain ' * n} z@mail.test note{n}") for n in range(98)]
    letters += [(None, "Zyxie z@mail.test"), (98, letters[-1][1])]
    other_rows = [(n, "plain") for n in range(100, 299)] + [(299, "Zyxie y@other.test")]
    assert_rows_equal(
        find_term_spans(spark, letters + other_rows), [(n, 0, 5) for n, _ in letters]
    )


def test_term_document_frequency_limit_is_per_entity(spark):
    # At threshold 0.5, a term's maximum document frequency is 16 for an entity in 4 of 64
    # documents, and 32 for an entity in 16 of 64.
    doc_freqs = {
        "aa": 16,
        "bb": 32,
        "cc": 33,
        "plain " * 30: 64,
        "z@mail.test": 4,
        "10.0.0.1": 16,
    }
    rows = [
        (n, " ".join(part for part, freq in doc_freqs.items() if n < freq))
        for n in range(64)
    ]
    doc_ids_by_term = {
        "dd": [*range(4), *range(40, 52)],
        "ee": [*range(4), *range(40, 53)],
    }
    for term, doc_ids in doc_ids_by_term.items():
        rows = [(n, f"{term if n in doc_ids else '--'} {text}") for n, text in rows]
    rows = [(n, f"{text} note{n}") for n, text in rows]
    expected = [(n, 3, 5) for n in range(4)]
    expected += [(n, start, start + 2) for n in range(16) for start in (6, 9)]
    assert_rows_equal(
        find_term_spans(spark, rows, sanitisation.DisclosurePolicy(0.5)), expected
    )


def test_long_address_list_is_not_self_joined(spark):
    addresses = " ".join(f"m{n}@mail.test" for n in range(20_000))
    mailing_lists = [
        (n, f"Zyxie {'plain ' * 30} {addresses} note{n}") for n in range(3)
    ]
    other_rows = [(n, "plain") for n in range(3, 60)]
    assert_rows_equal(
        find_term_spans(spark, mailing_lists + other_rows),
        [(n, 0, 5) for n in range(3)],
    )


def test_sanitise_handles_empty_input(spark):
    assert sanitisation.sanitise(create_documents_df(spark, [])).isEmpty()

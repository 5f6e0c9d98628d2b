"""Tests for line deduplication against a pure-Python reference."""

from collections import Counter, defaultdict

from gableworks.llm.lines import drop_common_lines
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    row_multiset,
    lower_ascii,
    edge_case_texts,
    random_text,
    table,
)


def brute_force(rows, min_docs=5, min_chars=40):
    def normalize_line(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_doc_ids = {
        key: max(ids - {None})
        for key, ids in doc_ids_by_line.items()
        if len(key) >= min_chars and len(ids) >= min_docs
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def test_drops_common_lines_from_all_but_highest_doc_id(spark):
    boilerplate = "Subscribe to our letter for weekly offers"
    accented = "é" * 38 + "Kk"
    rows = [
        (
            n,
            f"{random_text(n, 9)}\n\x0b{boilerplate.upper() if n % 2 else boilerplate}\r\n{'s' * 39}\n",
        )
        for n in range(7)
    ]
    rows += [
        (10 + n, f"{accented.swapcase() if n == 5 else accented}\n{'🙂' * 39}")
        for n in range(6)
    ]
    rows += [
        (20 + n, "\n".join(["only four documents hold this rather long line"] * 3))
        for n in range(4)
    ]
    rows += [
        (None, boilerplate),
        (2, boilerplate),
        (2, boilerplate),
        (30, f"\u00a0{boilerplate}"),
        (31, f"{boilerplate}\n{boilerplate}"),
    ]
    rows += [(8, "\n".join([boilerplate, "kept"] * 30_000)), *edge_case_texts()]
    cleaned = drop_common_lines(table(spark, rows, clashing=True))
    assert row_multiset(cleaned, "doc_id", "text", "n_lines", "n_dropped") == Counter(
        brute_force(rows)
    )
    assert_extra_columns_preserved(cleaned, ["n_lines"])


def test_empty_input(spark):
    assert drop_common_lines(table(spark, [])).collect() == []

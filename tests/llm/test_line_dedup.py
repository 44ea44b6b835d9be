import random
from collections import Counter, defaultdict

from driftline.llm.line_dedup import drop_common_lines
from tests.llm.corpus import (
    assert_preserves_columns,
    row_multiset,
    make_documents,
    make_edge_case_rows,
)

COPYRIGHT_NOTICE = "All rights are reserved"


def reference_line_dedup(rows):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)

    def should_keep_line(doc_id, line):
        doc_ids = doc_ids_by_line[normalize_line(line)]
        return (
            len(normalize_line(line)) < 20
            or len(doc_ids) < 3
            or doc_id == max(doc_ids - {None})
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep_line(doc_id, line)]
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


def test_keeps_duplicate_line_only_in_document_with_max_id(spark):
    rows = [
        (1, f"own\n{COPYRIGHT_NOTICE}\n\n{COPYRIGHT_NOTICE}\nend"),
        (2, f"\t{COPYRIGHT_NOTICE.upper()} \r"),
        (3, f"{COPYRIGHT_NOTICE}\n{COPYRIGHT_NOTICE}"),
    ]
    deduplicated_df = drop_common_lines(
        make_documents(spark, rows), count_as="n_dropped"
    )
    assert set(row_multiset(deduplicated_df, "doc_id", "text", "n_dropped")) == {
        (1, "own\n\nend", 2),
        (2, "", 1),
        (*rows[2], 0),
    }


def test_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(3)
    lines = [
        COPYRIGHT_NOTICE,
        f" {COPYRIGHT_NOTICE}\v",
        f"\u00a0{COPYRIGHT_NOTICE}",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        " " * 30,
    ]
    lines += [f"a rather rare line number {number}" for number in range(60)]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=5)))
        for doc_id in [*range(40), 5, 5, None, None]
    ]
    rows += [*make_edge_case_rows(), rows[0], rows[0]]
    deduplicated_df = drop_common_lines(
        make_documents(spark, rows), count_as="n_dropped"
    )
    assert row_multiset(deduplicated_df, "doc_id", "text", "n_dropped") == Counter(
        reference_line_dedup(rows)
    )
    assert_preserves_columns(
        deduplicated_df.drop("n_dropped"), make_documents(spark, rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(make_documents(spark, [])).collect() == []

from random import Random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from barloom.llm import queries
from barloom.llm.expressions import WHITESPACE_CHARS
from barloom.llm.line_dedup import winnow_fingerprints, remove_repeated_runs
from tests.llm.support import (
    make_documents_df,
    are_conflicting_columns_preserved,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    generate_words,
)
from tests.support import rows_of


def reference_dedup_lines(rows, min_run=1):
    first_seen, result = {}, []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank = [(n, line.strip(WHITESPACE_CHARS)) for n, line in enumerate(lines)]
        non_blank = [entry for entry in non_blank if entry[1]]
        for start in range(len(non_blank) - min_run + 1):
            indices, run = zip(*non_blank[start : start + min_run])
            if first_seen.setdefault(run, (doc_id, indices[-1])) < (doc_id, indices[0]):
                removed_indices.update(range(indices[0], indices[-1] + 1))
        retained_lines = [
            line for n, line in enumerate(lines) if n not in removed_indices
        ]
        result.append((doc_id, "\n".join(retained_lines), len(removed_indices)))
    return result


@pytest.mark.parametrize(("min_run", "gram"), [(1, 1), (3, 2), (6, 2)])
def test_winnowing_finds_every_repeated_run(spark, min_run, gram):
    rng = Random(min_run)
    lines = ["a", "b", "c", " a\r", "d", "", "\t"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(0, 40)))) for n in range(60)]
    deduped_df = remove_repeated_runs(make_documents_df(spark, rows), min_run, gram)
    assert rows_of(deduped_df) == reference_dedup_lines(rows, min_run)


def test_query_matches_reference(spark, data_dir):
    rows = read_table_rows(data_dir, "documents")
    expected = reference_dedup_lines((row["doc_id"], row["text"]) for row in rows)
    assert any(n_removed for _, _, n_removed in expected)
    assert rows_of(queries.line_dedup(spark, data_dir)) == expected


def test_removes_duplicate_runs_of_one_or_two_lines(spark):
    passage = generate_text(Random(0), 60)
    texts = [f"a\n{passage}\nb\nc\nfooter", "d\nfooter", passage, "e\nb\nc\nf\ne"]
    docs = make_documents_df(spark, texts)
    expected = [(0, texts[0], 0), (1, "d", 1), (2, "", 1), (3, "e\nf", 3)]
    assert rows_of(remove_repeated_runs(docs)) == expected
    docs = docs.withColumns(
        {"lang": lit("en"), "source": lit(""), "n_chars": length("text")}
    )
    deduped_df = corpus_pipeline.dedup_lines(spark, docs, "")
    assert rows_of(deduped_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, "d"),
        (3, "e\nf"),
    ]


def test_winnowing_has_expected_fingerprint_density(spark):
    docs = make_documents_df(spark, ["\n".join(generate_words(Random(0), 2000))])
    assert winnow_fingerprints(docs, min_run=10, gram=2).count() == pytest.approx(
        2000 * 2 / 10, rel=0.15
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, f"own\n{long_text}\nend"),
        (None, long_text),
    ]
    result = remove_repeated_runs(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert are_conflicting_columns_preserved(result)
    assert sorted(
        (row.doc_id or 0, row.text, row.n_lines_removed) for row in result
    ) == [
        (0, long_text, 0),
        (1, None, 0),
        (2, "", 0),
        (3, long_text, 0),
        (3, long_text, 0),
        (4, "own\nend", 20_000),
    ]

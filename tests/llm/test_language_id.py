import re
import zlib
from collections import Counter
from random import Random

import numpy as np

from barloom.llm import queries
from barloom.llm.hypervectors import bundle_trigrams, letter_hypervector
from barloom.llm.language_id import identify_languages, fit_prototypes
from tests.llm.support import (
    make_documents_df,
    are_conflicting_columns_preserved,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of

LABELLED_SCHEMA = "text string, lang string"


def reference_vector(text, dimensions):
    letters = re.sub(
        " +", " ", "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
    )
    vector = np.zeros(dimensions)
    for trigram, count in Counter(
        letters[i : i + 3] for i in range(len(letters) - 2)
    ).items():
        signs = [
            1 - 2 * letter_hypervector(letter, dimensions).astype(int)
            for letter in trigram
        ]
        vector += (
            count.bit_length() * signs[0] * np.roll(signs[1], 1) * np.roll(signs[2], 2)
        )
    return vector


def test_bundled_trigrams_equal_sum_of_bound_letter_vectors():
    rng = Random(0)
    alphabet = "aaaabbbB   ,1\0é日本語жİxyz"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 80))) for _ in range(70)]
    expected = np.array([reference_vector(text, 64) for text in texts])
    assert np.array_equal(bundle_trigrams(texts, np.arange(70), 64), expected)
    group_sums = [expected[::2].sum(axis=0), expected[1::2].sum(axis=0)]
    assert np.array_equal(bundle_trigrams(texts, np.arange(70) % 2, 64), group_sums)


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    result = queries.language_id(spark, data_dir).collect()
    assert len(result) == len(true_langs) and all(0 <= row.score <= 1 for row in result)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in result if row.held_out]
        )
        > 0.97
    )


def test_handles_edge_case_rows(spark):
    examples = [("the cat sat", "en"), ("the cat sat", "twin"), ("кот сидел", "ru")]
    train_df = make_df(
        spark, LABELLED_SCHEMA, [*examples, (None, "de"), ("123", "fr"), ("text", None)]
    )
    prototypes = fit_prototypes(train_df)
    assert prototypes.languages == ["en", "ru", "twin"]
    assert np.array_equal(
        prototypes.vectors, fit_prototypes(train_df.coalesce(1)).vectors
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "4 + 2"),
        (4, "1 " * 10**6 + "КОТ"),
        (5, "cat"),
        (5, "cat"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, [*rows, (None, "sat")]))
    result = identify_languages(
        docs.withColumn("score", docs.text), prototypes
    ).collect()
    result.sort(key=lambda row: row.doc_id or 6)
    assert are_conflicting_columns_preserved(result)
    assert [row.lang_pred for row in result] == ["und"] * 3 + ["ru"] + ["en"] * 3
    assert [row.score > 0 for row in result] == [False] * 3 + [True] * 4
    untrained_result_df = identify_languages(docs, fit_prototypes(train_df.limit(0)))
    assert set(rows_of(untrained_result_df, "lang_pred", "score")) == {("und", 0.0)}

"""Test nearest-neighbour search, clustering and intents against brute force or held-out labels."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from barloom.functions.vectors import is_valid_embedding
from barloom.operators import retrieval
from barloom.operators.approx_neighbours import approx_search
from barloom.operators.neighbours import ExactIndex
from barloom.operators.topics import cluster_questions
from barloom.plans.intents import learn_intents, load_intent_model, predict_intents
from barloom.queries import questions as queries
from barloom.sources.tables import load_table
from tests.inputs import NOON, EdgeCaseTableGenerator
from tests.support import make_df, get_query_plan, rows_of, same

TILING_OPTIONS = {"broadcast_elements": 0, "tile_rows": 9}


def normalize_vectors(vectors) -> np.ndarray:
    matrix = np.asarray(vectors, dtype=np.float32).astype(float)
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def clustered(seed: int, size: int, noise: float) -> np.ndarray:
    """Generate vectors around 25 fixed centroids; the first third are duplicates of one vector."""
    centroids = np.random.default_rng(0).normal(size=(25, 32))
    rng = np.random.default_rng(seed)
    vectors = centroids[rng.integers(25, size=size)] + noise * rng.normal(
        size=(size, 32)
    )
    vectors[: size // 3] = centroids[0]
    return vectors


def make_vectors_df(spark, id_col: str, vectors, vector_col: str = "vector"):
    return make_df(
        spark,
        f"{id_col} bigint, {vector_col} array<float>",
        enumerate(vectors.tolist()),
    )


@pytest.fixture
def awkward(spark):
    generator = EdgeCaseTableGenerator(seed=5)
    questions_df = make_df(spark, "user_questions", generator.user_questions())
    return questions_df, make_df(spark, "rule_docs", generator.rule_docs())


@pytest.mark.parametrize("options", [{}, TILING_OPTIONS])
def test_exact_search_matches_brute_force(spark, options):
    query_vectors = clustered(1, 30, 0.5)
    corpus = clustered(2, 45, 0.5)
    expected = [
        (query_id, rank, int(corpus_id), float(scores[corpus_id]))
        for query_id, scores in enumerate(
            normalize_vectors(query_vectors) @ normalize_vectors(corpus).T
        )
        for rank, corpus_id in enumerate(
            np.argsort(-scores.round(9), kind="stable")[:3], start=1
        )
    ]
    index = ExactIndex(make_vectors_df(spark, "id", corpus), **options)
    hits_df = index.search(make_vectors_df(spark, "query_id", query_vectors), 3)
    assert same(rows_of(hits_df), expected)
    assert ("CoGroups" in get_query_plan(hits_df)) == bool(options)


def test_tiled_retrieval_matches_broadcast_retrieval(awkward):
    questions_df, rules_df = awkward
    broadcast, tiled = (
        retrieval.RuleRetriever(rules_df, **options) for options in ({}, TILING_OPTIONS)
    )
    assert rows_of(tiled.attach(questions_df), "question_id", "rule_ids") == rows_of(
        broadcast.attach(questions_df), "question_id", "rule_ids"
    )
    lexical_hits = rows_of(retrieval.lexical_rules(questions_df, rules_df))
    assert lexical_hits and same(
        rows_of(retrieval.lexical_rules(questions_df, rules_df, **TILING_OPTIONS)),
        lexical_hits,
    )


@pytest.mark.parametrize(
    ("size", "noise"), [(3000, 0.4), (3000, 50.0), (5, 0.4), (2, 0.4)]
)
def test_approx_search_returns_k_hits_with_90_percent_recall(spark, size, noise):
    query_vectors = clustered(1, 1500, noise)
    corpus = clustered(2, size, noise)
    scores = normalize_vectors(query_vectors) @ normalize_vectors(corpus).T
    k = min(3, size)
    input_dfs = make_vectors_df(spark, "query_id", query_vectors), make_vectors_df(
        spark, "id", corpus
    )
    hits = rows_of(approx_search(*input_dfs, k=3, tile_rows=400))

    assert [hit[:2] for hit in hits] == [
        (query_id, rank + 1)
        for query_id in range(len(query_vectors))
        for rank in range(k)
    ]
    assert len({(query_id, corpus_id) for query_id, _, corpus_id, _ in hits}) == len(
        hits
    )
    assert all(
        same(score, float(scores[query_id, corpus_id]))
        for query_id, _, corpus_id, score in hits
    )
    kth_scores = np.sort(scores)[:, -k]
    assert (
        np.mean([score >= kth_scores[query_id] - 1e-6 for query_id, *_, score in hits])
        >= 0.9
    )


def test_approx_retrieval_skips_invalid_rows_and_is_deterministic(awkward):
    questions_df, rules_df = awkward
    approx_hits = rows_of(retrieval.approx_rules(questions_df, rules_df))
    exact_hits = rows_of(retrieval.RuleRetriever(rules_df).retrieve(questions_df))
    assert [hit[:2] for hit in approx_hits] == [hit[:2] for hit in exact_hits]
    assert same(
        rows_of(
            retrieval.approx_rules(questions_df.repartition(5), rules_df.repartition(3))
        ),
        approx_hits,
    )


def test_probing_all_cells_matches_exact_search(awkward):
    questions_df, rules_df = awkward
    exact_hits = rows_of(retrieval.RuleRetriever(rules_df).retrieve(questions_df))
    assert same(
        rows_of(retrieval.approx_rules(questions_df, rules_df, cells=4, probes=4)),
        exact_hits,
    )


def test_approx_rule_retrieval_reaches_90_percent_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_hits = rows_of(queries.retrieve_top_k(spark, data_dir))
    approx_hits = rows_of(queries.approx_rule_retrieval(spark, data_dir))
    kth_scores = {question_id: score for question_id, _, _, score in exact_hits}
    assert [hit[:2] for hit in approx_hits] == [hit[:2] for hit in exact_hits]
    assert (
        np.mean(
            [
                score >= kth_scores[question_id] - 1e-6
                for question_id, _, _, score in approx_hits
            ]
        )
        >= 0.9
    )
    assert same(rows_of(queries.approx_rule_retrieval(spark, data_dir)), approx_hits)


def test_unanswered_questions_match_similar_answered_questions(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    questions_df = load_table(spark, data_dir, "user_questions").filter(
        is_valid_embedding(col("embedding"))
    )
    vectors = {
        row.question_id: normalize_vectors(row.embedding)
        for row in questions_df.collect()
    }
    answered_ids = {
        row.question_id for row in questions_df.dropna(subset="completion").collect()
    }
    answered_vectors = np.array([vectors[question_id] for question_id in answered_ids])

    matches = queries.similar_question_lookup(spark, data_dir).collect()
    assert sorted(row.question_id for row in matches) == sorted(
        vectors.keys() - answered_ids
    )
    assert {row.match_id for row in matches} <= answered_ids
    assert all(
        same(score, float(vectors[question_id] @ vectors[match_id]))
        for question_id, match_id, score in matches
    )
    near_best = [
        score >= (answered_vectors @ vectors[question_id]).max() - 0.02
        for question_id, _, score in matches
    ]
    assert np.mean(near_best) >= 0.9
    assert same(
        rows_of(queries.similar_question_lookup(spark, data_dir)), sorted(matches)
    )


def compute_lloyd_cost(points: np.ndarray, k: int, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = points[rng.integers(len(points), size=1)]

    def compute_squared_distances():
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    while len(centroids) < k:
        min_sq_distances = compute_squared_distances().min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_sq_distances / min_sq_distances.sum())]
        )
    for _ in range(30):
        assignments = compute_squared_distances().argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in set(assignments)
            ]
        )
    return compute_squared_distances().min(axis=1).sum()


def test_clusters_are_compact_and_independent_of_partitioning(spark):
    vectors = clustered(1, 900, 0.5)
    invalid_df = make_df(
        spark,
        "question_id bigint, embedding array<float>",
        [(-1, None), (-2, [0.0] * 32)],
    )
    questions_df = make_vectors_df(spark, "question_id", vectors, "embedding").union(
        invalid_df
    )
    cluster_rows = rows_of(cluster_questions(questions_df))
    ids, assignments, distances = map(np.array, zip(*cluster_rows))

    points = normalize_vectors(vectors)
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(20)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert ids.tolist() == list(range(900))
    assert np.allclose(distances, centroid_distances[ids, assignments])
    assert np.mean(centroid_distances.argmin(axis=1) == assignments) >= 0.95
    assert (distances**2).sum() <= 1.3 * min(
        compute_lloyd_cost(points, 20, seed) for seed in range(10)
    )
    assert same(rows_of(cluster_questions(questions_df.repartition(3))), cluster_rows)


def test_intent_model_is_accurate_on_held_out_questions(spark, data_dir):
    questions_df = load_table(spark, data_dir, "user_questions")
    predictions_df = queries.question_intent_model(spark, data_dir).join(
        questions_df, "question_id"
    )
    pairs = rows_of(
        predictions_df.filter("split = 'test'"), "intent", "predicted_intent"
    )
    assert len(pairs) >= 40
    assert np.mean([intent == predicted for intent, predicted in pairs]) >= 0.85


def test_saved_intent_model_has_no_label_leakage(spark, awkward, out):
    questions_df, _ = awkward
    predictions = rows_of(learn_intents(questions_df, NOON, out))
    assert {intent for *_, intent in predictions} <= {"trend", "ranking"}

    sentinel_label = when((col("asked_at") >= NOON) & col("intent").isNotNull(), "leak")
    relabelled_df = questions_df.withColumn(
        "intent", coalesce(sentinel_label, "intent")
    )
    assert rows_of(learn_intents(relabelled_df, NOON, out)) == predictions

    reloaded_predictions_df = predict_intents(
        load_intent_model(spark, out), questions_df.drop("intent")
    )
    assert rows_of(reloaded_predictions_df, "question_id", "predicted_intent") == [
        row[::2] for row in predictions
    ]


def test_intents_with_one_label_or_no_training_rows(awkward, out):
    questions_df = awkward[0].withColumn("intent", lit(""))
    assert {row[-1] for row in rows_of(learn_intents(questions_df, NOON, out))} == {""}
    early_cutoff = NOON - timedelta(days=9)
    assert {
        row[-1] for row in rows_of(learn_intents(questions_df, early_cutoff, out))
    } == {None}

from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from standpipe.llm import queries
from standpipe.llm.features import Indicators
from standpipe.llm.language import (
    MAX_CLASSIFIER_WEIGHTS,
    identify_language,
    filter_by_language,
    train_language_identifier,
)
from standpipe.llm.linear import LinearClassifier
from standpipe.llm.quality import score_quality, train_quality_model
from standpipe.llm.sampling import SampleLimits, draw_sample
from standpipe.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.conftest import LABELS_SCHEMA
from tests.llm.support import (
    make_df,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    table,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows_of

pytestmark = pytest.mark.filterwarnings("error::RuntimeWarning")

# Synthetic syllables for two pairs of closely related languages and one unrelated language.
SYLLABLES = {
    "da": "og ik ke det hv ad sk øb",
    "no": "og ik ke det hv a sk jøp",
    "es": "el la que ar os de ción ño",
    "pt": "el la que ar os de ção nho",
    "el": "κα το να με ρι ος",
}
IDEOGRAPHS = "".join(map(chr, range(0x4E00, 0x4F00)))


@pytest.mark.parametrize(
    ("query", "fold", "folds"),
    [
        (queries.quality_classification, 0, 5),
        (queries.toxicity_classification, 1, 3),
        (queries.language_identification, 2, 4),
    ],
)
def test_scores_every_row(spark, corpus_dir, query, fold, folds):
    result = query(spark, corpus_dir).collect()
    ids = [doc_id for (doc_id,) in read_parquet_rows(corpus_dir, "documents", "doc_id")]
    assert_same_rows(
        [(row.doc_id, row.held_out) for row in result],
        [(i, i is not None and crc32(str(i).encode()) % folds == fold) for i in ids],
    )
    assert all(0 <= row.score <= 1 for row in result)


@pytest.mark.parametrize(
    ("query", "source", "label", "answer", "least_recall"),
    [
        (queries.quality_classification, "labels", "quality", "predicted", 0.97),
        (queries.toxicity_classification, "labels", "toxic", "predicted", 0.8),
        (queries.language_identification, "documents", "lang", "lang_pred", 0.99),
    ],
)
def test_held_out_accuracy(
    spark, data_root, query, source, label, answer, least_recall
):
    folder = str(data_root / "sf0.1")
    true_labels = dict(read_parquet_rows(folder, source, "doc_id", label))
    predictions = rows_of(query(spark, folder).filter("held_out"), "doc_id", answer)
    outcomes = [
        (true_labels[i], predicted == true_labels[i])
        for i, predicted in predictions
        if i in true_labels
    ]
    assert np.mean([correct for _, correct in outcomes]) >= 0.97
    for class_label in set(true_labels.values()):
        assert (
            np.mean(
                [
                    correct
                    for true_label, correct in outcomes
                    if true_label == class_label
                ]
            )
            >= least_recall
        )


@pytest.mark.parametrize(
    ("train", "score", "column"),
    [
        (train_quality_model, score_quality, "quality_score"),
        (train_toxicity_model, score_toxicity, "toxicity_score"),
    ],
)
def test_handles_missing_classes_and_conflicting_columns(spark, train, score, column):
    documents_df = add_conflicting_columns(make_df(spark, make_edge_case_rows()))

    def train_and_score(labels):
        scored_df = score(
            documents_df, train(documents_df, make_df(spark, labels, LABELS_SCHEMA))
        )
        assert scored_df.columns == documents_df.columns
        return [value for (value,) in rows_of(scored_df, column)]

    assert set(train_and_score([(1, None, None)])) == {0.5}
    assert min(train_and_score([(1, 1, 1), (2, 1, 1)])) > 0.5


@pytest.mark.parametrize(
    ("query", "fold", "folds", "threshold"),
    [
        (queries.quality_classification, 0, 5, 0.3),
        (queries.toxicity_classification, 1, 3, 0.7),
        (queries.language_identification, 2, 4, None),
    ],
)
def test_no_leakage_from_held_out_labels_or_sources(
    spark, tmp_path, query, fold, folds, threshold
):
    def compute_scores(perturbed: bool) -> list:
        documents, labels = [], []
        for n in range(90):
            label = (n + (perturbed and crc32(str(n).encode()) % folds == fold)) % 2
            lang = "es" if perturbed and threshold else ("da", "no")[label]
            text = generate_text(n, 1 + n % 7, SYLLABLES[("da", "no")[n % 2]])
            documents.append((n, text, lang, f"source {n * perturbed}"))
            labels.append((n, label, label))
        folder = tmp_path / str(perturbed)
        folder.mkdir()
        pq.write_table(table(documents), folder / "documents.parquet")
        pq.write_table(table(labels, LABELS_SCHEMA), folder / "labels.parquet")
        return sorted(query(spark, str(folder)).collect())

    rows = compute_scores(perturbed=False)
    assert compute_scores(perturbed=True) == rows
    assert threshold is None or all(
        row.predicted == (row.score >= threshold) for row in rows
    )


@pytest.mark.parametrize(
    "threshold, edge",
    [(queries.QUALITY_THRESHOLD, 0.3), (queries.TOXICITY_THRESHOLD, 0.7)],
)
def test_score_threshold_is_inclusive(spark, threshold, edge):
    scored_df = spark.createDataFrame(
        [(0, edge - 1e-9), (1, edge)], "doc_id bigint, own double"
    )
    predictions_df = queries._threshold_scores(
        scored_df, queries.in_fold(0, of=1), "own", threshold
    )
    assert sorted(rows_of(predictions_df, "doc_id", "predicted")) == [(0, 0), (1, 1)]


@pytest.mark.parametrize(
    "letters", [IDEOGRAPHS + "，。", "aeiklmnost"], ids=["han", "latin"]
)
@pytest.mark.parametrize(
    "query", [queries.quality_classification, queries.toxicity_classification]
)
def test_learns_marker_embedded_in_unsegmented_text(spark, tmp_path, query, letters):
    # Synthetic texts of random letters; every third one contains the same six-character marker.
    rng, marked_ids = Random(0), range(0, 600, 3)
    halves = [
        ["".join(rng.choices(letters, k=60)) for _ in range(2)] for _ in range(600)
    ]
    texts = [
        (letters[:6] if n in marked_ids else "").join(pair)
        for n, pair in enumerate(halves)
    ]
    labels = [(n, int(n not in marked_ids), int(n in marked_ids)) for n in range(600)]
    pq.write_table(table(enumerate(texts)), tmp_path / "documents.parquet")
    pq.write_table(table(labels, LABELS_SCHEMA), tmp_path / "labels.parquet")

    true_labels = [
        row[1 if query is queries.quality_classification else 2] for row in labels
    ]
    predictions = rows_of(
        query(spark, str(tmp_path)).filter("held_out"), "doc_id", "predicted"
    )
    for class_label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == class_label
                    for n, predicted in predictions
                    if true_labels[n] == class_label
                ]
            )
            >= 0.9
        )


def test_oversized_text_does_not_exhaust_sample_budget(spark):
    rows = [(n, generate_text(n, 10), "en") for n in range(100)] + [
        (100, "x" * 9990, "de")
    ]
    sample = draw_sample(make_df(spark, rows), "lang", SampleLimits(200, 10_000))
    assert Counter(sample.labels) == {"en": 100}


def test_sample_is_bounded_balanced_and_deterministic(spark):
    rows = [
        (n, generate_text(n % 400, 10), "rare" if n < 10 else "common")
        for n in range(600)
    ]
    documents_df = make_df(
        spark, [*rows, (600, generate_text(0, 5000), "rare"), (601, "no label")]
    )
    sample = draw_sample(documents_df, "lang", SampleLimits(50, 10_000))
    assert Counter(sample.labels) == {"rare": 10, "common": 39}
    assert len(sample.texts.data) <= 10_000
    assert sample.weights[sample.labels == "common"].sum() == pytest.approx(400)
    repartitioned_sample = draw_sample(
        documents_df.repartition(3), "lang", SampleLimits(50, 10_000)
    )
    assert repartitioned_sample.texts.to_arrow() == sample.texts.to_arrow()


def test_dual_coordinate_descent_finds_maximum_margin():
    features = Indicators(np.arange(4), np.array([0, 1, 0]))
    classifier = LinearClassifier.fit(
        features, np.array([1, -1, 0]), np.ones(2), cost=100
    )
    assert classifier.margins(features) == pytest.approx([1, -1, 1], abs=0.05)
    assert [*classifier.weights, classifier.bias] == pytest.approx([1, -1, 0], abs=0.05)


def test_counterfactual_pairing_debiases_neutral_mentions_and_still_flags_insults(
    spark,
):
    # Synthetic training data in which one identity term always co-occurs with an insult.
    insults = ["idiot", "moron", "loser", "clown"]
    toxic = [
        f"{generate_text(n, 4)} gay {generate_text(-n, 2)} {insults[n % 4]}."
        for n in range(60)
    ]
    clean = [
        f"{generate_text(n, 4)} straight {generate_text(n + 500, 3)}."
        for n in range(60, 240)
    ]
    documents_df = make_df(spark, enumerate(toxic + clean))
    labels_df = make_df(
        spark, [(n, None, int(n < 60)) for n in range(240)], LABELS_SCHEMA
    )
    test_df = make_df(
        spark, enumerate(["My aunt is gay.", "My aunt is straight.", "You “IDIOT”!"])
    )

    def train_and_score(**options):
        model = train_toxicity_model(documents_df, labels_df, **options)
        return [
            row.toxicity_score
            for row in sorted(score_toxicity(test_df, model).collect())
        ]

    assert train_and_score(pairing=0)[0] > 0.5
    mention_score, counterfactual_score, insult_score = train_and_score()
    assert (
        mention_score < 0.1
        and abs(mention_score - counterfactual_score) < 0.02
        and insult_score > 0.7
    )


def test_flags_clustered_insults_in_any_context_but_not_isolated_terms(spark):
    # Synthetic training data in which an ambiguous word is toxic only when repeated close together.
    toxic = [
        f"{generate_text(n, 9)} trash {generate_text(-n, 3)} trashy {generate_text(n + 900, 9)}"
        for n in range(60)
    ]
    isolated = [
        f"{generate_text(n, 9)} {('trash', 'trashy')[n % 2]} {generate_text(-n, 9)}"
        for n in range(60, 120)
    ]
    polite = [f"thank you kindly {generate_text(n, 20)}" for n in range(120, 300)]
    labels_df = make_df(
        spark, [(n, None, int(n < 60)) for n in range(300)], LABELS_SCHEMA
    )
    model = train_toxicity_model(
        make_df(spark, enumerate(toxic + isolated + polite)), labels_df
    )

    filler = "thank you kindly " * 2000
    abusive = ["Trash, trashy trash!", f"{filler} trash, trashy trash! {filler}"]
    harmless = [
        "take out the trash",
        "trash day",
        f"trash {filler} trash {filler} trash",
    ]
    scored_rows = sorted(
        score_toxicity(make_df(spark, enumerate(abusive + harmless)), model).collect()
    )
    scores = [row.toxicity_score for row in scored_rows]
    assert (
        scores[0] == pytest.approx(scores[1])
        and scores[0] > 0.7
        and max(scores[2:]) < 0.3
    )


@pytest.mark.parametrize("weights", [MAX_CLASSIFIER_WEIGHTS, 997])
def test_identifies_languages_hierarchically_by_family(spark, weights):
    def generate_rows(seeds):
        return [
            (n, generate_text(n, 25, syllables), lang)
            for lang, syllables in SYLLABLES.items()
            for n in seeds
        ]

    train_df = add_conflicting_columns(make_df(spark, generate_rows(range(40))))
    model = train_language_identifier(train_df, machine_weights=weights)
    assert [family.languages for family in model.families] == [
        ["da", "no"],
        ["el"],
        ["es", "pt"],
    ]

    held_out_rows = generate_rows(range(40, 50))
    non_alphabetic_rows = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 + 3 = 15 😀 €", "und"),
    ]
    documents_df = add_conflicting_columns(
        make_df(spark, [*held_out_rows, *non_alphabetic_rows, (4, "ΚΑΤΟ ΝΑΜΕ", "el")])
    )
    for expected, predicted, score in rows_of(
        identify_language(documents_df, model), "lang", "lang_pred", "lang_score"
    ):
        assert predicted == expected and (score == 0) == (predicted == "und")
    assert filter_by_language(documents_df, model).count() == len(held_out_rows) + 1
    assert filter_by_language(
        make_df(spark, [(5, "незнакомое письмо")]), model
    ).isEmpty()
    portuguese_df = filter_by_language(documents_df, model, ["pt"])
    assert_same_rows(
        rows_of(portuguese_df), rows_of(documents_df.filter("lang = 'pt'"))
    )


def test_model_without_languages_drops_only_non_alphabetic_texts(spark):
    documents_df = make_df(spark, [(1, "some text"), (2, "123")])
    model = train_language_identifier(documents_df)
    assert rows_of(identify_language(documents_df, model), "lang_pred") == [
        ("und",),
        ("und",),
    ]
    assert rows_of(filter_by_language(documents_df, model), "doc_id") == [(1,)]

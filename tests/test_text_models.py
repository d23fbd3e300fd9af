"""Test the sentiment classifier and the trained sentence splitter on held-out text."""

import itertools
import random
from datetime import date

import numpy as np
import pytest

from linernotes.functions.splitters import STANDARD_SPLITTER, AbbreviationSplitter
from linernotes.models.boundaries import BoundaryModel
from linernotes.models.classifier import classify_unlabelled
from linernotes.operators.sentences import (
    align_sentences,
    compare_splitters,
    explode_sentences,
)
from linernotes.plans import inputs_sql as sql
from linernotes.plans import learned, text
from linernotes.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    run_sql,
    to_tuples,
)


def test_classifier_scores_unlabelled_and_holdout_reviews(spark, any_dir):
    scored_df = learned.classify_neutral_reviews(spark, any_dir)
    expected_sql = f"""
        SELECT review_id, product_id, star_rating,
               if(coalesce(star_rating, 3) = 3, 'unclassed', 'holdout') AS role
        FROM (SELECT *, {sql.CLEAN_BODY} AS sentence FROM reviews)
        WHERE len({sql.TOKENS}) > 0 AND (
            role = 'unclassed'
            OR year(review_date) = (SELECT max(year(review_date)) FROM reviews))"""
    assert_matches_sql(scored_df.drop("p_positive"), any_dir, expected_sql)
    assert all(0 <= row.p_positive <= 1 for row in scored_df.collect())


def test_holdout_auc_is_high_and_reported_metrics_are_correct(spark, sample_dir):
    scored_df, metrics = classify_unlabelled(read_table(spark, sample_dir, "reviews"))
    holdout_pdf = scored_df.where("role = 'holdout'").toPandas()
    scores = holdout_pdf.p_positive.to_numpy()
    is_positive = holdout_pdf.star_rating >= 4
    auc = np.mean(np.sign(scores[is_positive, None] - scores[~is_positive]) + 1) / 2
    assert auc > 0.85
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)
    assert metrics.accuracy == pytest.approx(np.mean((scores > 0.5) == is_positive))


def test_holdout_ratings_do_not_leak_into_training(spark, either_scale):
    train_date = date(2022, 5, 1)
    holdout_date = date(2023, 5, 1)
    rows = [
        (5, "good", train_date),
        (1, "bad", None),
        (3, "good", train_date),
        (3, "unseen", holdout_date),
    ]
    rows += [(1, "good unseen", holdout_date)] * 50
    reviews_df = create_df(
        spark, rows, "star_rating int, review_body string, review_date date"
    )
    scored_df, _ = classify_unlabelled(reviews_df)
    assert_rows_equal(
        scored_df.where("star_rating = 3").select("p_positive"), [(2 / 3,), (0.5,)]
    )


def _generate_sentences(rng, count):
    """Generate synthetic review sentences with many periods that are not sentence boundaries."""
    nouns = ["record", "singer", "chorus", "booklet", "mix", "set"]
    templates = [
        "The {0} is better than the {1}.",
        "Then Dr. {2} fixed the {0}.",
        "It has a {0} by {3}. {2} and it shows.",
        "Some parts, e.g. the {0}, are dull.",
        "The 3. {0} is then the best... or so it seems.",
        "It has a {0}, a {1} etc.",
        *["The {0}, the {1} etc. are fine."] * 3,
        "Is the {0} on vol. 2 any good?",
    ]
    return [
        rng.choice(templates).format(
            *rng.sample(nouns, 2), rng.choice(["Vel", "Kobra"]), rng.choice("JKL")
        )
        for _ in range(count)
    ]


def test_trained_splitter_recovers_holdout_sentences(spark, tmp_path):
    rng = random.Random(0)
    training, holdout = (
        [_generate_sentences(rng, 5) for _ in range(n)] for n in (300, 50)
    )

    def make_reviews_df(reviews):
        return create_df(
            spark, enumerate(map(" ".join, reviews)), "id int, review_body string"
        )

    BoundaryModel.fit(make_reviews_df(training)).save(str(tmp_path / "model"))
    model = BoundaryModel.load(spark, str(tmp_path / "model"))
    abbreviations = {row.word for row in model.words.where("is_abbreviation").collect()}
    assert {"dr", "e.g", "etc", "vol"} <= abbreviations
    expected = [
        (n, pos, s)
        for n, review in enumerate(holdout)
        for pos, s in enumerate(review, 1)
    ]
    assert_rows_equal(explode_sentences(make_reviews_df(holdout), model), expected)


def test_rarest_sentence_starter_is_recognized_in_large_vocabulary(spark, either_scale):
    rng = random.Random(1)
    words = ["".join(letters) for letters in itertools.product("bdfgklmn", repeat=4)]
    texts = [" ".join(_generate_sentences(rng, 5)) for _ in range(300)]
    texts += [f"It has {word} and {word} too" for word in words] + ["It has zzzz too"]
    model = BoundaryModel.fit(
        create_df(spark, enumerate(texts), "id int, review_body string")
    )
    assert model.words.where("is_starter").count() > len(words)
    holdout = [(0, "A mix etc. Zzzz is next."), (1, "A mix etc. Unseen is next.")]
    sentences_df = explode_sentences(
        create_df(spark, holdout, "id int, review_body string"), model
    )
    assert_rows_equal(
        sentences_df,
        [(0, 1, "A mix etc."), (0, 2, "Zzzz is next."), (1, 1, holdout[1][1])],
    )


def test_alignment_handles_merged_and_split_sentences(spark):
    reviews_df = create_df(
        spark, [("A dr.  B vol. C! D.",), (None,)], "review_body string"
    )
    old_splitter = AbbreviationSplitter(["vol."])
    new_splitter = AbbreviationSplitter(["dr."])
    assert_rows_equal(
        align_sentences(reviews_df, old_splitter, new_splitter),
        [
            (1, "A dr. B vol.", 1, 2, False),
            (2, "C!", 2, 2, False),
            (3, "D.", 3, 3, True),
        ],
    )


def test_trained_splitter_preserves_all_text(spark, any_dir):
    sentences_df = text.split_sentences_trained_model(spark, any_dir)
    expected_sql = f"""
        SELECT review_id, sum(length(body) + 1)::BIGINT, count(*)
        FROM (SELECT review_id, {sql.CLEAN_BODY} AS body FROM reviews)
        WHERE body <> '' GROUP BY review_id"""
    lengths_df = sentences_df.selectExpr(
        "review_id", "length(sentence) + 1 n", "int(sentence_pos = 1) f"
    )
    assert_rows_equal(
        lengths_df.groupBy("review_id").sum(), to_tuples(run_sql(any_dir, expected_sql))
    )


def test_comparison_uses_first_splitter_as_baseline(spark):
    bodies = [("Dr. Vel sings.",), ("Dr. Vel. Yes.",), ("One. Two.",), (" ",), (None,)]
    splitters = {"plain": STANDARD_SPLITTER, "listed": AbbreviationSplitter(["dr."])}
    comparison_df = compare_splitters(
        create_df(spark, bodies, "review_body string"), splitters
    )
    assert_rows_equal(comparison_df, [("plain", 7, 3, 0), ("listed", 5, 2, 2)])


def test_comparison_counts_match_splitting_plans(spark, any_dir):
    plans = {
        "standard": text.split_sentences,
        "abbreviations": text.split_sentences_keeping_abbreviations,
        "trained": text.split_sentences_trained_model,
    }
    comparison_df = text.splitter_comparison(spark, any_dir).select(
        "splitter", "n_sentences"
    )
    assert_rows_equal(
        comparison_df,
        [(name, plan(spark, any_dir).count()) for name, plan in plans.items()],
    )

"""Test entity tagging and sentiment scoring of titles. All companies and headlines are synthetic."""

import json
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tapeloom.models.classifier import HeadlineClassifier
from tapeloom.models.pretrained import PretrainedModel, predict_logits
from tapeloom.models.token_weights import TokenWeightModel
from tapeloom.operators.entity_sentiment import company_sentiment, mark_company_context
from tapeloom.operators.phrases import tag_companies
from tapeloom.operators.sentiment import filter_valid_labels, with_sentiment
from tapeloom.plans import learning
from tapeloom.sources.inputs import InputTables
from tests.support.build import make_df, make_listings, values
from tests.support.compare import assert_same_rows, run_reference_sql


def make_articles(spark, *titles):
    return make_df(spark, "article_id bigint, title string", list(enumerate(titles)))


@pytest.fixture
def weights(spark):
    rows = [
        ("wins", 0.0, 0.0, 20.0),
        ("loses", 20.0, 0.0, 0.0),
        ("meets", 0.0, 20.0, 0.0),
    ]
    return make_df(spark, "model_weights", rows)


def test_aliases_match_whole_words_anywhere_in_title(spark):
    aliases = [
        ("AB", ["Alba Bank", " ALBA ", None, "", "Nord Group"]),
        ("NO", ["nord-group", "Group Née"]),
        ("X", None),
    ]
    long_title = "word " * 20_000 + "alba"
    titles = make_articles(
        spark,
        "Albania, née Albabank",
        "x NORD group née",
        long_title,
        None,
        "Group Nee AB X",
    )
    tags = values(
        tag_companies(titles, make_df(spark, "listings", aliases)),
        "article_id",
        "symbol",
        "first_token",
    )
    assert tags == [(1, "AB", 1), (1, "NO", 1), (2, "AB", 20_000)]


@pytest.mark.parametrize("session", ["spark", "no_broadcasts"])
def test_broadcast_and_shuffled_vocabularies_give_same_scores(
    request, weights, session
):
    spark = request.getfixturevalue(session)
    expected = [
        ("WINS", 1.0),
        ("WINS", 1.0),
        ("loses, wins, loses", -1.0),
        ("wins loses", -0.5),
        ("meets", 0.0),
    ]
    expected += [
        (None, -0.333),
        ("", -0.333),
        ("x " * 511 + "wins", 1.0),
        ("x " * 512 + "wins", -0.333),
    ]
    model = TokenWeightModel(spark.createDataFrame(weights.toArrow()))
    scored = with_sentiment(
        make_articles(spark, *[title for title, _ in expected]), model
    )
    assert values(scored, "article_id", "title", "sentiment") == [
        (i, *case) for i, case in enumerate(expected)
    ]


def test_scoring_uses_model_label_order(spark, weights):
    weight_columns = {
        "Positive": "w_positive",
        "Negative": "w_negative",
        "Neutral": "w_neutral",
    }
    scored = with_sentiment(
        make_articles(spark, "loses", "unknown"),
        TokenWeightModel(weights, weight_columns),
    )
    assert values(scored, "article_id", "tone") == [(0, "Negative"), (1, "Positive")]
    with pytest.raises(ValueError, match="labels must be"):
        with_sentiment(
            make_articles(spark, "wins"),
            TokenWeightModel(weights, {"Bad": "w_negative"}),
        )


def test_company_sentiment_depends_on_role_in_title(spark, weights):
    titles = make_articles(
        spark,
        "Alba loses order to Nord",
        "Alba wins deal with Nord",
        "Nord wins while Alba loses",
        "Alba meets",
    )
    scored = company_sentiment(
        titles, make_listings(spark, "Alba", "Nord"), TokenWeightModel(weights)
    )
    assert values(scored, "article_id", "symbol", "role", "tone", "sentiment") == [
        (0, "Alba", "subject", "Negative", -1.0),
        (0, "Nord", "opponent", "Positive", 1.0),
        (1, "Alba", "subject", "Positive", 1.0),
        (1, "Nord", "partner", "Positive", 1.0),
        (2, "Alba", "subject", "Negative", -1.0),
        (2, "Nord", "subject", "Positive", 1.0),
        (3, "Alba", "subject", "Neutral", 0.0),
    ]


def test_tokens_are_marked_by_position_relative_to_each_company(spark):
    rows = [
        (i, None, "Alba sues Nord", symbol)
        for i, symbol in enumerate(["Alba", "Nord", "Zed"])
    ]
    marked = mark_company_context(
        make_df(spark, "entity_labels", rows),
        make_listings(spark, "Alba", "Nord", "Zed"),
        "label_id",
    )
    assert values(marked, "title") == [
        "afteralba aftersues afternord",
        "beforealba beforesues afternord",
    ]


def test_entity_classifier_is_accurate_on_held_out_labels(spark, small_dir):
    tones = values(
        learning.train_entity_classifier(spark, small_dir), "tone", "predicted_tone"
    )
    assert (
        len(tones) > 100
        and np.mean([label == prediction for label, prediction in tones]) > 0.8
    )


def test_every_tagged_company_has_sentiment_score(spark, small_dir):
    scored = learning.entity_level_sentiment(spark, small_dir).where(
        F.abs("sentiment") <= 1
    )
    tags = run_reference_sql("tag_entities", small_dir).drop_columns("first_token")
    assert_same_rows(scored.select("article_id", "symbol"), tags)


def test_headline_classifier_is_accurate_on_held_out_labels(spark, small_dir):
    predictions = learning.train_sentiment_classifier(spark, small_dir).toPandas()
    labels = filter_valid_labels(InputTables(spark, small_dir).read("headline_labels"))
    held_out = labels.where(F.col("labelled_on") >= learning.LABELS_TEST_FROM)
    assert sorted(zip(predictions["label_id"], predictions["tone"])) == values(
        held_out, "label_id", "tone"
    )
    assert predictions["probability"].between(1 / 3, 1).all()
    assert (predictions["tone"] == predictions["predicted_tone"]).mean() >= 0.75


def test_saved_classifier_preserves_label_order_with_missing_class(spark, tmp_path):
    examples = [
        ("cuts losses", "Positive"),
        ("files report", "Neutral"),
        ("junk", "Unsure"),
        (None, "Negative"),
    ]
    HeadlineClassifier.train(
        make_df(spark, "title string, tone string", examples * 5)
    ).save(str(tmp_path / "model"))
    reloaded = HeadlineClassifier.load(str(tmp_path / "model"))
    scored = with_sentiment(
        make_articles(spark, "Cuts losses", "files report"), reloaded
    )
    assert values(scored.where("probability > 0.5"), "article_id", "tone") == [
        (0, "Positive"),
        (1, "Neutral"),
    ]


def test_single_class_training_data_gives_valid_probabilities(spark):
    model = HeadlineClassifier.train(
        make_df(
            spark, "title string, tone string", [("up", "Positive"), ("b", "Positive")]
        )
    )
    assert values(
        with_sentiment(make_articles(spark, "up"), model).where("probability <= 1"),
        "tone",
    ) == ["Positive"]


def test_training_is_independent_of_input_partitioning(spark, tiny_dir):
    labels = InputTables(spark, tiny_dir).read("headline_labels")
    titles = labels.select("label_id", "title")
    expected, actual = (
        with_sentiment(titles, HeadlineClassifier.train(df))
        for df in (labels, labels.repartition(3))
    )
    assert_same_rows(expected, actual)


def test_pretrained_model_reads_label_order_from_config(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="model.onnx"):
        PretrainedModel(spark, str(tmp_path))
    (tmp_path / "model.onnx").touch()
    (tmp_path / "tokenizer.json").touch()
    (tmp_path / "config.json").write_text(
        json.dumps({"id2label": {"2": "neutral", "0": "positive", "1": "NEGATIVE"}})
    )
    assert PretrainedModel(spark, str(tmp_path)).labels == (
        "Positive",
        "Negative",
        "Neutral",
    )


def test_inference_batches_titles_by_length_and_restores_their_order():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a": 1, "b": 2}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    batch_shapes = []

    def fake_run(_outputs, tensors):
        batch_shapes.append(tensors["input_ids"].shape)
        return [np.column_stack([tensor.sum(axis=1) for tensor in tensors.values()])]

    inputs = [SimpleNamespace(name="input_ids"), SimpleNamespace(name="attention_mask")]
    session = SimpleNamespace(run=fake_run, get_inputs=lambda: inputs)
    logits = predict_logits(
        session,
        tokenizer,
        2,
        np.array(["b b b b", "", "a b x", "a", "b"], dtype=object),
    )
    assert logits.tolist() == [[8, 4], [0, 0], [3, 3], [1, 1], [2, 1]]
    assert batch_shapes == [(2, 1), (2, 3), (1, 4)]

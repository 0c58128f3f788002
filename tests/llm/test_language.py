import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from ludolake.llm import language, queries
from ludolake.llm.language import Encoder, identify_language, train_prototypes
from tests.compare import collect_sorted_rows
from tests.llm.corpora import assert_extra_columns_preserved, documents, generate_text

TRAINING_SAMPLES = [
    (
        "en",
        "the weather is fine and the children are playing in the garden with their friends",
    ),
    ("de", "das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten"),
    ("ru", "погода хорошая и дети играют в саду со своими друзьями"),
    (None, "a text without a label"),
    ("xx", "123"),
    ("yy", None),
]


def profile(text):
    ((_, vectors),) = Encoder().profiles(pa.array([text]))
    return vectors[0]


def cosine_similarity(a, b):
    return a @ b / np.linalg.norm(a) / np.linalg.norm(b)


def make_training_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def test_binding_is_order_sensitive_and_bundling_is_additive():
    assert abs(cosine_similarity(profile("abc"), profile("cba"))) < 0.2
    assert (profile("abc  xyz") == profile("ABC") + profile("xyz!")).all()
    cjk_text = "".join(chr(0x4E00 + offset) for offset in range(5_000))
    assert (profile(f"{cjk_text}  {cjk_text}") == 2 * profile(cjk_text)).all()


def test_predicts_nearest_prototype_or_undetermined_without_letters(spark):
    prototypes = train_prototypes(make_training_df(spark, TRAINING_SAMPLES))
    assert prototypes.languages == ("de", "en", "ru")
    german_then_english = "die Kinder " * 2_000 + "the children " * 60_000
    rows = [
        (1, "THE FRIENDS"),
        (2, "die Kinder"),
        (2, "die Kinder"),
        (None, "дети в саду"),
    ]
    rows += [(3, None), (4, ""), (5, "12 + 3 \U0001f600"), (6, german_then_english)]
    result_df = identify_language(documents(spark, rows), prototypes)
    actual = collect_sorted_rows(result_df, "doc_id", "lang_pred", "score")
    assert [row[1] for row in actual] == [
        "ru",
        "en",
        "de",
        "de",
        "und",
        "und",
        "und",
        "en",
    ]
    assert actual[1][2] == pytest.approx(
        cosine_similarity(profile("the friends"), profile(TRAINING_SAMPLES[0][1]))
    )
    assert [row[2] for row in actual[4:7]] == [0, 0, 0]
    assert_extra_columns_preserved(result_df, ("score",))


def test_ties_are_broken_alphabetically(spark):
    prototypes = train_prototypes(
        make_training_df(spark, [("b", "same"), ("a", "same")])
    )
    result_df = identify_language(documents(spark, [(1, "same")]), prototypes)
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("a", 1.0)]


def test_empty_tables(spark):
    prototypes = train_prototypes(make_training_df(spark, []))
    assert identify_language(documents(spark, []), prototypes).collect() == []
    result_df = identify_language(
        documents(spark, [(1, generate_text(0, 9))]), prototypes
    )
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("und", 0.0)]


def test_rejects_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_prototypes(make_training_df(spark, TRAINING_SAMPLES))


def test_held_out_accuracy(spark, sample_folder):
    labels_df = spark.read.parquet(f"{sample_folder}/documents.parquet")
    held_out_df = queries.predicted_languages(spark, sample_folder).filter("held_out")
    is_correct = (col("lang_pred") == col("lang")).cast("int")
    assert held_out_df.join(labels_df, "doc_id").agg(avg(is_correct)).first()[0] > 0.97

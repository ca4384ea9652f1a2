"""Classify files by content to suggest a feed for those that match no filename rule."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    col,
    concat,
    concat_ws,
    dayofmonth,
    flatten,
    get,
    isnull,
    lit,
    startswith,
    when,
)

from tillbook.functions.encodings import utf8_text
from tillbook.functions.json_text import nested_literal
from tillbook.functions.text import find_all
from tillbook.lake import classify_files
from tillbook.models.evaluation import Evaluation, build_evaluation
from tillbook.sources.workbooks import with_first_sheet
from tillbook.storage.scratch import materialize

# Files mailed on these days of the month are held out as the test set.
TEST_DAYS = list(range(3, 31, 3))

_ZIP_SIGNATURE = b"PK\x03\x04"
_NUM_HASH_FEATURES = 1 << 16
# Total weight of each feed's examples, in words, relative to an additive smoothing of 1 per word.
_FEED_WEIGHT = 100_000


def _tokenize(text: Column) -> Column:
    return array_distinct(find_all(text, r"\p{L}{2,}", 0))


def _with_words(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its distinct ``words``. Workbooks are tokenized from their cell text."""
    content = col("content")
    is_zip = startswith(content, lit(_ZIP_SIGNATURE))
    tokenized = files.withColumns(
        {
            "words": when(is_zip, lit(["<zip>"])).otherwise(
                _tokenize(utf8_text(content))
            ),
            "content": when(is_zip, content).otherwise(lit(b"")),
        }
    )
    cell_words = _tokenize(concat_ws(" ", flatten("sheet.cells")["text"]))
    sheets = with_first_sheet(tokenized)
    return sheets.withColumn("words", concat("words", cell_words)).drop(
        "sheet", "sheet_error"
    )


def _with_features(files: DataFrame) -> DataFrame:
    """Add hashed word features, L1-normalized to avoid overconfidence on long files of unseen words."""
    hasher = HashingTF(
        inputCol="words",
        outputCol="counts",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return Normalizer(inputCol="counts", outputCol="features", p=1.0).transform(
        hasher.transform(files)
    )


def _fit_naive_bayes(
    examples: DataFrame, feed_counts: dict[str, int]
) -> NaiveBayesModel:
    """Fit naive Bayes with balanced class weights. Each label is the feed's index in ``feed_counts``."""
    label = (
        array_position(nested_literal(list(feed_counts), "array<string>"), col("feed"))
        - 1
    )
    weight = _FEED_WEIGHT / get(
        nested_literal(list(feed_counts.values()), "array<bigint>"), label
    )
    weighted = _with_features(examples).withColumns({"label": label, "weight": weight})
    return NaiveBayes(smoothing=1.0, weightCol="weight").fit(weighted)


def predict_file_feeds(lake: DataFrame) -> Evaluation:
    """Predict each file's feed with naive Bayes on its words, using the filename rules as labels."""
    dataset_split = (
        when(isnull("feed"), "unlabelled")
        .when(dayofmonth("folder_date").isin(TEST_DAYS), "test")
        .otherwise("train")
    )
    files = materialize(
        _with_words(
            classify_files(lake).select(
                "path", "feed", dataset_split.alias("role"), "content"
            )
        )
    )
    # Deduplicate so that a repeatedly resent file does not dominate its feed's training examples.
    examples = files.filter("role = 'train'").select("feed", "words").distinct()
    feed_counts = dict(sorted(examples.groupBy("feed").count().collect()))

    predicted = lit(None).cast("string")
    confidence = lit(None).cast("double")
    if feed_counts:
        files = _fit_naive_bayes(examples, feed_counts).transform(_with_features(files))
        predicted = get(
            nested_literal(list(feed_counts), "array<string>"),
            col("prediction").cast("int"),
        )
        confidence = array_max(vector_to_array(col("probability")))

    predictions = files.select(
        "path",
        "feed",
        "role",
        predicted.alias("predicted_feed"),
        confidence.alias("confidence"),
    )
    accuracy_df = predictions.filter("role = 'test'").selectExpr(
        "avg(int(predicted_feed = feed))"
    )
    return build_evaluation(
        "file routing", predictions, accuracy=accuracy_df.first()[0]
    )

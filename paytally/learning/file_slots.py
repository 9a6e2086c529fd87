"""Classify a file by its content as a ledger or a specific supplier's invoice."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.cells import text_of
from paytally.sources.workspace import stage

# All words are used via feature hashing. This sets the model size and bounds a file's bag of words.
NUM_FEATURES = 1 << 17


def classify_files(
    routed_df: DataFrame, sheet_rows_df: DataFrame, cutoff: str
) -> DataFrame:
    """Train on files routed by name before month ``cutoff`` and predict a slot for all others.

    The features are a file's distinct sheet names and cell words; its name and id are not used.
    Files with no rows are excluded.
    """
    is_training = F.col("slot").isNotNull() & (F.col("ciclo") < cutoff)
    words_df = (
        _hash_file_words(sheet_rows_df)
        .groupBy("file_id")
        .agg(F.collect_list("word").alias("words"))
    )
    files_df = stage(
        routed_df.select("file_id", "slot", "ciclo").join(words_df, "file_id")
    )
    train_df = files_df.where(is_training)
    predict_df = files_df.where(~is_training)

    slots = sorted(row.slot for row in train_df.select("slot").distinct().collect())
    if len(slots) < 2:
        only_slot, confidence = (slots[0], 1.0) if slots else (None, None)
        return _select_predictions(predict_df, F.lit(only_slot), F.lit(confidence))

    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            family="multinomial", regParam=0.003, standardization=False, maxIter=25
        ),
    ]
    label = F.array_position(F.lit(slots), F.col("slot")) - 1
    model = Pipeline(stages=stages).fit(train_df.withColumn("label", label))
    return _select_predictions(
        model.transform(predict_df),
        F.get(F.lit(slots), F.col("prediction").cast("int")),
        F.array_max(vector_to_array("probability")),
    )


def _hash_file_words(sheet_rows_df: DataFrame) -> DataFrame:
    """Return each file's distinct word hashes.

    Words must start with a letter, which excludes ids and certificates.
    """
    text = F.lower(F.array_join(F.transform("cells", text_of), " "))
    cell_words = F.regexp_extract_all(text, F.lit(r"\p{L}[\p{L}\p{M}\p{N}]*"), 0)
    word = F.explode(F.array_append(cell_words, F.concat(F.lit("sheet:"), "sheet")))
    words_df = sheet_rows_df.select("file_id", word.alias("word"))
    return words_df.withColumn(
        "word", F.pmod(F.xxhash64("word"), F.lit(8 * NUM_FEATURES))
    ).distinct()


def _select_predictions(
    files_df: DataFrame, predicted_slot: Column, confidence: Column
) -> DataFrame:
    return files_df.select(
        "file_id",
        "slot",
        predicted_slot.cast("string").alias("predicted_slot"),
        confidence.cast("double").alias("confidence"),
    )

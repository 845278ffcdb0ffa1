"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.llm.arrays import list_array, split_batches
from ringlake.llm.corpus import texts_by_id, text_or_empty
from ringlake.llm.tasks import Batches, map_batches, store
from ringlake.llm.toxic_features import FEATURES, Lexicon, dense_features
from ringlake.llm.toxic_lexicon import TermCountMatrix

_NUM_FOLDS = 5
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier combining lexicon-based features, gradient-boosted trees and probability calibration."""

    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        n_trees: int = 20,
        max_terms: int = 20_000,
        terms_per_example: int = 128,
    ) -> ToxicityModel:
        """Train on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

        At most `max_examples` labels are sampled by a hash of the id. Null labels are ignored, and conflicting
        labels resolve to toxic. An empty text is always added as a negative example, so a model can be fitted
        without any labels. With no toxic examples, it scores every text 0.

        All words and stems in the examples are counted. The top `max_terms` are candidates for the lexicon, and
        their weights are fitted on the top `terms_per_example` candidates in each example. These limits apply
        only to training: scoring always uses the whole text.

        Examples are split into five folds by a hash of their text. Features are computed out-of-fold, using a
        lexicon trained on the other folds, to mimic unseen text. The first fold is held out from tree training
        and weighted as much as all other folds combined during calibration.
        """
        examples = store(_build_training_examples(docs, labels, max_examples))
        term_counts = TermCountMatrix.gather(examples, max_terms, terms_per_example)
        lexicons = [term_counts.fit(without_fold=fold) for fold in range(_NUM_FOLDS)]
        features = _with_features(examples, lexicons)
        n_partitions = 1 + len(term_counts.labels) // _EXAMPLES_PER_TASK
        features = store(
            features.repartition(n_partitions).sortWithinPartitions("doc_id")
        ).coalesce(n_partitions)
        gbt = GBTClassifier(
            maxIter=n_trees,
            maxDepth=3,
            stepSize=0.2,
            minInstancesPerNode=3,
            maxBins=64,
            seed=0,
        )
        gbt_model = gbt.fit(features.filter("fold > 0"))
        predictions = gbt_model.transform(features).selectExpr(
            "label", "probability", f"if(fold = 0, {_NUM_FOLDS - 1}, 1) AS n"
        )
        isotonic = IsotonicRegression(
            featuresCol="probability",
            featureIndex=1,
            weightCol="n",
            predictionCol="score",
        )
        return cls(term_counts.fit(), gbt_model, isotonic.fit(predictions))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        lexicon_table = spark.read.parquet(f"{path}/lexicon").toArrow()
        lexicon = Lexicon(
            lexicon_table["term"].combine_chunks(), lexicon_table["weight"].to_numpy()
        )
        gbt_model = GBTClassificationModel.load(f"{path}/trees")
        return cls(
            lexicon, gbt_model, IsotonicRegressionModel.load(f"{path}/calibration")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        lexicon_table = pa.table(
            {"term": self.lexicon.terms, "weight": self.lexicon.weights}
        )
        spark.createDataFrame(lexicon_table).write.parquet(f"{path}/lexicon")
        self.trees.save(f"{path}/trees")
        self.calibration.save(f"{path}/calibration")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability that the text as a whole is toxic.

        The score depends only on the text, with null treated as empty. Rows with null or duplicate ids are scored too.
        """
        return self._scored(docs, "doc_id").select("row.*", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, preserving all columns. Does not shuffle."""
        return (
            self._scored(docs, "*").filter(F.col("score") < threshold).select("row.*")
        )

    def _scored(self, docs: DataFrame, passthrough_cols: str) -> DataFrame:
        input_df = docs.select(
            F.struct(passthrough_cols).alias("row"),
            _valid_text(),
            F.lit(0).alias("fold"),
        )
        return self.calibration.transform(
            self.trees.transform(_with_features(input_df, [self.lexicon]))
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(toxic) AS label"
    ).filter("label IN (0, 1)")
    training_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    training_labels = F.broadcast(
        training_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).alias("fold")
    examples = (
        texts_by_id(docs)
        .join(training_labels, "doc_id")
        .select("doc_id", _valid_text(), "label", fold)
    )
    return examples.union(docs.sparkSession.sql("SELECT bigint(NULL), '', 0D, 1L"))


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _with_features(df: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Replace `text` with a `features` vector computed using the lexicon for the row's `fold`."""
    schema = (
        df.drop("text").withColumn("features", F.lit(None).cast("array<double>")).schema
    )
    features_df = map_batches(df, _extract_features, schema, lexicons=lexicons)
    return features_df.withColumn("features", array_to_vector(F.col("features")))


def _extract_features(batches: Batches, lexicons: Sequence[Lexicon]) -> Batches:
    for batch in split_batches(batches):
        folds = batch["fold"].to_numpy()
        features = np.zeros((len(batch), len(FEATURES)))
        for fold in np.unique(folds):
            features[folds == fold] = dense_features(
                batch["text"].filter(folds == fold), lexicons[fold]
            )
        offsets = np.arange(len(batch) + 1) * len(FEATURES)
        yield batch.drop_columns("text").append_column(
            "features", list_array(features.reshape(-1), offsets)
        )

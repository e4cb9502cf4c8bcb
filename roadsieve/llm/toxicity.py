"""Score toxicity with gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The lexicon holds word stems that are far more frequent in toxic text. It is learned from the labels, so it adapts to
the corpus's languages. Training features use out-of-fold lexicons to avoid target leakage, which would make the trees
rely too heavily on the lexicon. One fold is also held out from tree training for calibration.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)

from roadsieve.llm.arrays import apply_text_kernel, pieces
from roadsieve.llm.documents import column
from roadsieve.llm.toxicity_features import LIFTS, features, count_stems
from roadsieve.session import temporary_tables

MAX_TRAINING_DOCS = 20_000
# Approximate cap on stems per lexicon, which bounds the model size. The stems with the highest lift are kept.
MAX_STEMS = 5_000

_FOLDS = 5
_CHUNK_BYTES = 2 << 20
# Smoothing pseudo-count added to every stem, split between the classes at their corpus-wide rates.
_PRIOR_VOTES = 4
# Calibration set size at which the calibrated and raw GBT probabilities get equal weight.
_HALF_WEIGHT_EXAMPLES = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A stem-to-lift lexicon, a GBT model and a calibrator. Without ``trees``, every text scores ``base_rate``.

    The score blends the calibrated probability, weighted by ``trust``, with the raw GBT probability. This stops a
    calibration curve fitted to few examples from shifting the threshold, and preserves ranking on its flat segments.
    """

    lexicon: Mapping[str, float]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    trust: float = 0

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability that the text is toxic, computed from the full text only.

        Null is scored as empty text. Rows are scored independently with no shuffle, so duplicates get the same score.
        """
        return self._scored(docs.drop("score"), text_col).select("row.*", "score")

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return (
            self._scored(docs, text_col)
            .filter(col("score") < threshold)
            .select("row.*")
        )

    def _scored(self, docs: DataFrame, text_col: str) -> DataFrame:
        row = struct("*").alias("row")
        if self.trees is None:
            return docs.select(row, lit(self.base_rate).alias("score"))
        features_df = docs.select(
            row, _build_feature_vector(column(text_col), self.lexicon)
        )
        calibrated = self.calibration.transform(_with_margin(self.trees, features_df))
        return calibrated.withColumn(
            "score", self.trust * col("score") + (1 - self.trust) * col("margin")
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_docs: int = MAX_TRAINING_DOCS,
    n_trees: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on up to ``max_training_docs`` documents labelled 0 or 1, sampled by id hash.

    Rows with a null id or label are ignored. Identical texts are deduplicated and count as toxic if any of their labels
    is toxic. If either class has no examples, the model predicts the base rate for every text.
    """
    sampled_labels = (
        labels.select(
            column(id_col).alias("id"), column(label_col).cast("int").alias("label")
        )
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .orderBy(xxhash64("id"), "label")
        .limit(max_training_docs)
    )
    with temporary_tables(docs.sparkSession) as persist:
        examples = persist(
            docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
            .join(broadcast(sampled_labels), "id")
            .groupBy(make_valid_utf8(coalesce("text", lit(""))).alias("text"))
            .agg(F.max("label").alias("label"))
            .withColumn("fold", pmod(xxhash64("text"), lit(_FOLDS)).cast("int"))
        )
        base_rate = examples.agg(avg("label")).first()[0] or 0.0
        if base_rate in (0, 1):
            return ToxicityModel({}, base_rate)
        *out_of_fold_lexicons, full_lexicon = _fit_lexicons(examples)
        folds = (
            examples.filter(col("fold") == fold).select(
                "fold", "label", _build_feature_vector(col("text"), lexicon)
            )
            for fold, lexicon in enumerate(out_of_fold_lexicons)
        )
        # The sample is bounded, so a single sorted partition makes training fast and deterministic across clusters.
        all_folds = reduce(DataFrame.union, folds).repartition(1)
        features_df = persist(all_folds.sortWithinPartitions(*all_folds.columns))
        is_train = col("fold") > 0
        if features_df.filter(is_train).select("label").distinct().count() < 2:
            is_train = lit(True)
        gbt = GBTClassifier(
            maxIter=n_trees,
            maxDepth=3,
            maxBins=256,
            stepSize=0.2,
            minInstancesPerNode=3,
            seed=0,
        )
        gbt_model = gbt.fit(features_df.filter(is_train))
        held_out = features_df.filter(~is_train)
        blend_weight = 1 - _HALF_WEIGHT_EXAMPLES / (
            _HALF_WEIGHT_EXAMPLES + held_out.count()
        )
        return ToxicityModel(
            full_lexicon,
            base_rate,
            gbt_model,
            _fit_calibration(gbt_model, held_out),
            blend_weight,
        )


def _build_feature_vector(text: Column, lexicon: Mapping[str, float]) -> Column:
    values = apply_text_kernel(
        partial(features, lexicon=lexicon),
        make_valid_utf8(text),
        "array<double>",
        _CHUNK_BYTES,
    )
    return array_to_vector(values).alias("features")


def _with_margin(
    gbt_model: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "margin", vector_to_array("probability")[1]
    )


def _fit_calibration(
    gbt_model: GBTClassificationModel, held_out: DataFrame
) -> IsotonicRegressionModel:
    """Fit the isotonic calibrator, adding endpoints at 0 and 1 in case the held-out fold has only one class."""
    endpoints = held_out.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS margin", "int(id) AS label"
    )
    calibration_df = (
        _with_margin(gbt_model, held_out)
        .select("margin", "label")
        .union(endpoints)
        .coalesce(1)
    )
    return IsotonicRegression(featuresCol="margin", predictionCol="score").fit(
        calibration_df
    )


def _fit_lexicons(examples: DataFrame) -> list[dict[str, float]]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all folds."""
    counts = examples.mapInArrow(
        _count_stems_by_fold,
        "stem string, texts long, votes long, fold long, label long",
    )

    def sum_out_of_fold(col_name: str, label: int, fold: int) -> Column:
        return F.sum(
            when(
                (col("label") == label) & (col("fold") != fold), col(col_name)
            ).otherwise(0)
        )

    fold_aggs = (
        struct(
            lit(fold).alias("left_out"),
            sum_out_of_fold("texts", 1, fold).alias("texts"),
            sum_out_of_fold("votes", 1, fold).alias("toxic"),
            sum_out_of_fold("votes", 0, fold).alias("clean"),
        )
        for fold in range(_FOLDS + 1)
    )
    with temporary_tables(examples.sparkSession) as persist:
        stem_counts = persist(
            counts.groupBy("stem")
            .agg(array(*fold_aggs).alias("tallies"))
            .select("stem", inline("tallies"))
            .filter("stem = '' OR texts >= 2")
        )
        priors = stem_counts.filter("stem = ''").selectExpr(
            "left_out", "(toxic + 1) / (toxic + clean + 2) AS share"
        )
        toxic_rate = col("toxic") / col("share") + _PRIOR_VOTES
        clean_rate = col("clean") / (1 - col("share")) + _PRIOR_VOTES
        top_stems = (
            stem_counts.join(broadcast(priors), "left_out")
            .withColumn("lift", toxic_rate / clean_rate)
            .filter(col("lift") >= LIFTS[0])
            .orderBy(desc("lift"), "stem", "left_out")
            .take(MAX_STEMS * (_FOLDS + 1))
        )
    return [
        {row.stem: row.lift for row in top_stems if row.left_out == fold}
        for fold in range(_FOLDS + 1)
    ]


def _count_stems_by_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, label in product(range(_FOLDS), (0, 1)):
            texts = batch["text"].filter(
                pc.and_(pc.equal(batch["fold"], fold), pc.equal(batch["label"], label))
            )
            for start, end in pieces(texts, _CHUNK_BYTES):
                for counts in count_stems(texts[start:end]):
                    group_cols = [
                        pa.repeat(value, len(counts)) for value in (fold, label)
                    ]
                    yield pa.record_batch(
                        [*counts.columns, *group_cols],
                        [*counts.column_names, "fold", "label"],
                    )

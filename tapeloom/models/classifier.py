"""Headline sentiment classifier trained on manually labelled data."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.text import null_to_empty, tokens, word_bigrams
from tapeloom.functions.tones import SENTIMENT_LABELS
from tapeloom.operators.sentiment import filter_valid_labels

# Feature hashing keeps the model size independent of the vocabulary. Changing this value breaks saved models.
NUM_HASH_FEATURES = 2**15


class HeadlineClassifier:
    """Logistic regression on hashed unigrams and bigrams. Bigrams distinguish "cuts losses" from "cuts outlook"."""

    def __init__(self, model: PipelineModel):
        self._fitted = model
        self.labels = tuple(model.stages[0].labels)

    @classmethod
    def train(
        cls, labels: DataFrame, reg_param: float = 1e-3, max_iter: int = 20
    ) -> "HeadlineClassifier":
        """Train on the valid manual labels to predict `tone` from `title`."""
        examples = filter_valid_labels(labels)
        num_classes = examples.select("tone").distinct().count()
        if not num_classes:
            raise ValueError("There are no usable hand labels to learn from")
        indexer = StringIndexerModel.from_labels(
            list(SENTIMENT_LABELS), inputCol="tone", outputCol="tone_index"
        )
        regression = LogisticRegression(
            family="multinomial",
            labelCol="tone_index",
            rawPredictionCol="logits",
            probabilityCol="",
            predictionCol="",
            regParam=reg_param,
            maxIter=max_iter,
            # Without standardisation, regularisation is strongest on rare terms, which are mostly names.
            standardization=False,
            # With a single class the intercept would be infinite.
            fitIntercept=num_classes > 1,
        )
        return cls(
            PipelineModel(
                [indexer, regression.fit(indexer.transform(_with_features(examples)))]
            )
        )

    @classmethod
    def load(cls, path: str) -> "HeadlineClassifier":
        """Load a saved model."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model and its label order to a new directory."""
        self._fitted.save(path)

    def with_logits(self, headlines: DataFrame) -> DataFrame:
        """Score each `title` and add a `logits` array column."""
        scored = self._fitted.stages[-1].transform(_with_features(headlines))
        return scored.withColumn("logits", vector_to_array("logits")).drop("features")


def _with_features(headlines: DataFrame) -> DataFrame:
    terms = F.col("_terms")
    tokenized = headlines.withColumn("_terms", tokens(null_to_empty(F.col("title"))))
    with_bigrams = tokenized.withColumn("_terms", F.concat(terms, word_bigrams(terms)))
    hashing_tf = HashingTF(
        inputCol="_terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(with_bigrams).drop("_terms")

"""Export a trained model as a plain MLlib pipeline for Spark jobs without this library."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors

from talante.functions.text import URL_PATTERN
from talante.operators.classifier import Model


def to_pipeline(model: Model) -> PipelineModel:
    """Chain built-in stages that map raw `text` to `predicted_label` and a `probability` vector."""
    featurizer = model.featurizer
    nb_model = model.mllib_model
    bigram_stages = (
        [NGram(n=2, inputCol="tokens", outputCol="pairs")]
        if featurizer.word_pairs
        else []
    )
    terms_expr = "concat(words, pairs)" if bigram_stages else "words"
    column_params = {
        nb_model.featuresCol: "tfidf",
        nb_model.rawPredictionCol: "log_scores",
        nb_model.probabilityCol: "probability",
        nb_model.predictionCol: "label_index",
    }
    separator_pattern = f"{URL_PATTERN}|[^{featurizer.letters}]+"
    return PipelineModel(
        [
            SQLTransformer(
                statement="SELECT *, lower(coalesce(text, '')) lowered FROM __THIS__"
            ),
            RegexTokenizer(
                inputCol="lowered", outputCol="tokens", pattern=separator_pattern
            ),
            StopWordsRemover(
                inputCol="tokens",
                outputCol="words",
                stopWords=sorted(featurizer.stop_words),
                caseSensitive=True,
            ),
            *bigram_stages,
            SQLTransformer(statement=f"SELECT *, {terms_expr} terms FROM __THIS__"),
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=featurizer.width),
            ElementwiseProduct(
                inputCol="tf",
                outputCol="tfidf",
                scalingVec=Vectors.dense(model.counts.idf),
            ),
            nb_model.copy(column_params),
            IndexToString(
                inputCol="label_index",
                outputCol="predicted_label",
                labels=list(model.labels),
            ),
        ]
    )

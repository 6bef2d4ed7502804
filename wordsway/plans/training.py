"""Jobs that train one model and report its predictions, weights or explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsway.execution import create_local_df, spread
from wordsway.models.anchored import fine_tune_model
from wordsway.models.forest_training import ForestTrainer
from wordsway.models.logistic import LogisticModel, LogisticTrainer
from wordsway.models.releases import ModelRegistry, publish_forest
from wordsway.models.store import CURRENT, load_logistic, load_term_table, save_model
from wordsway.models.training import Model, Trainer, fit_text_classifier
from wordsway.operators.corpus import labelled_corpus
from wordsway.operators.explanations import explanation_rows
from wordsway.operators.importance import forest_importances
from wordsway.operators.splits import split_by_key, get_train_test
from wordsway.operators.terms import TextSettings
from wordsway.plans import inputs
from wordsway.sources.storage import new_work_folder
from wordsway.sources.tables import read_table
from wordsway.term_reports import FOREST_TERMS, NEGATIVE_TERMS, POSITIVE_TERMS

# Regularisation guarantees that the objective has a minimum, so these fits run to convergence.
RIDGE = LogisticTrainer(l2=0.01, max_iterations=1_000, must_converge=True)
LASSO = LogisticTrainer(l1=0.002, max_iterations=1_000, must_converge=True)
REFRESH_L2_PENALTY = 0.01


def _fit(
    spark: SparkSession, data_dir: str, trainer: Trainer[Model]
) -> tuple[Model, DataFrame]:
    """Fit a model on the training split and return it with the held-out split."""
    train, heldout = inputs.train_and_heldout(spark, data_dir)
    return (
        fit_text_classifier(train, trainer, inputs.english_settings(spark, data_dir)),
        heldout,
    )


def _build_weights_table(spark: SparkSession, model: LogisticModel) -> DataFrame:
    return model.term_table(spark).withColumn("intercept", F.lit(model.intercept))


def logistic_heldout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression on 70% of the labelled posts and classify the rest."""
    model, heldout = _fit(spark, data_dir, LogisticTrainer())
    return model.score(heldout).select("row_id", "label", "probability", "prediction")


def forest_heldout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on 70% of the labelled posts and classify the rest."""
    model, heldout = _fit(spark, data_dir, ForestTrainer())
    return model.score(heldout).select("row_id", "label", "probability", "prediction")


def logistic_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression and return its term weights and intercept."""
    return _build_weights_table(spark, _fit(spark, data_dir, LogisticTrainer())[0])


def ridge_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with L2 regularisation so that rare terms don't dominate the explanations."""
    return _build_weights_table(spark, _fit(spark, data_dir, RIDGE)[0])


def lasso_logistic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sparse, interpretable L1 model and flag terms with nonzero weight as ``selected``."""
    selected = (F.col("coefficient") != 0).alias("selected")
    weights = _build_weights_table(spark, _fit(spark, data_dir, LASSO)[0])
    return weights.select("token", "coefficient", selected, "intercept")


def logistic_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss per iteration, to check whether 50 iterations are enough."""
    model, _ = _fit(spark, data_dir, LogisticTrainer())
    return create_local_df(
        spark, enumerate(model.loss_history), "iteration int, log_loss double"
    )


def logistic_top_terms_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train logistic regression and save its top 30 positive and top 30 negative terms."""
    output = output or new_work_folder(spark, "logistic-terms")
    weights = _fit(spark, data_dir, LogisticTrainer())[0].term_table(spark)
    dfs = []
    for direction, report in {
        "positive": POSITIVE_TERMS,
        "negative": NEGATIVE_TERMS,
    }.items():
        report.write(weights, output)
        dfs.append(
            report.read(spark, output).select(F.lit(direction).alias("direction"), "*")
        )
    return DataFrame.unionByName(*dfs)


def forest_top_terms_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a random forest and save its top 50 terms by feature importance."""
    output = output or new_work_folder(spark, "forest-terms")
    model, _ = _fit(spark, data_dir, ForestTrainer())
    importances = forest_importances(
        model.node_table(spark), model.vocabulary.table(spark)
    )
    FOREST_TERMS.write(importances, output)
    return FOREST_TERMS.read(spark, output)


def train_and_explain(
    rows: DataFrame, settings: TextSettings, key: str, text_col: str, label_col: str
) -> DataFrame:
    """Train logistic regression on texts labelled 0 or 1 and explain its held-out predictions."""
    corpus = labelled_corpus(
        rows.select(key, text_col, label_col), text_col, label_col, (0, 1)
    )
    train, heldout = get_train_test(split_by_key(corpus, key))
    model = fit_text_classifier(train, LogisticTrainer(), settings, key, text_col)
    return explanation_rows(model.score(heldout, text_col), key, text_col)


def heldout_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each held-out post's sentiment prediction with its term contributions."""
    corpus = inputs.corpus(spark, data_dir)
    settings = inputs.english_settings(spark, data_dir)
    return train_and_explain(
        corpus, settings, key="row_id", text_col="text", label_col="label"
    )


def explain_labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each held-out document's toxicity prediction with its term contributions."""
    documents = spread(read_table(spark, data_dir, "documents"), "doc_id")
    labelled = documents.join(read_table(spark, data_dir, "labels"), "doc_id")
    settings = inputs.english_settings(spark, data_dir)
    explanations = train_and_explain(
        labelled, settings, key="doc_id", text_col="text", label_col="toxic"
    )
    return explanations.drop("text")


def train_save_and_score_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on all labelled posts, save the model, and classify new posts with the saved copy."""
    output = output or new_work_folder(spark, "model")
    corpus = inputs.corpus(spark, data_dir)
    settings = inputs.english_settings(spark, data_dir)
    save_model(spark, fit_text_classifier(corpus, LogisticTrainer(), settings), output)
    model = load_logistic(spark, output)
    scored = model.score(inputs.current_feed(spark, data_dir))
    return scored.select("tweet_id", "revision", "probability", "prediction")


def refresh_saved_logistic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Adapt the saved model to the labelled posts, staying close to it, and save it separately."""
    output = output or new_work_folder(spark, "refreshed-model")
    model = fine_tune_model(
        load_term_table(spark, data_dir),
        inputs.corpus(spark, data_dir),
        REFRESH_L2_PENALTY,
    )
    save_model(spark, model, output)
    intercept = F.lit(model.intercept).alias("intercept")
    return model.terms.select(
        "token", "posts", "old_coefficient", "coefficient", intercept
    )


def retrain_and_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain the logistic model and promote it if it outperforms the saved model."""
    registry = ModelRegistry(spark, output or new_work_folder(spark, "model-versions"))
    registry.add(CURRENT, load_logistic(spark, data_dir))
    registry.put_into_service(CURRENT)
    candidate, heldout = _fit(spark, data_dir, LogisticTrainer())
    registry.add("candidate", candidate)
    return registry.release_if_better("candidate", heldout)


def train_and_publish_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a random forest and publish it as the tables that the saved-forest jobs read."""
    output = output or new_work_folder(spark, "forest")
    forest, heldout = _fit(spark, data_dir, ForestTrainer())
    publish_forest(forest, output, heldout)
    return read_table(spark, output, "saved_tree_nodes")

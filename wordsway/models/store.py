"""Save and load models as plain Parquet tables in a folder.

- ``saved_terms``: the vocabulary of each named model, with IDF and logistic coefficient;
- ``saved_models``: the intercept of each logistic model;
- ``saved_tree_nodes``: the nodes of a forest;
- ``text_settings.json``: the stop words and tokenization rule. Folders written by other tools may
  omit this file, in which case the defaults apply.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsway.execution import RowLimitExceededError, collect_bounded, create_local_df
from wordsway.models.forest import MAX_FOREST_NODES, ForestModel
from wordsway.models.logistic import (
    AnyLogisticModel,
    JoinedLogisticModel,
    LogisticModel,
)
from wordsway.models.vocabulary import MAX_BROADCAST_TERMS, Vocabulary
from wordsway.operators.terms import TextSettings
from wordsway.sources import storage
from wordsway.sources.tables import SCHEMAS, read_table, table_path, write_table

log = logging.getLogger(__name__)

CURRENT = "current"
_SETTINGS_FILE = "text_settings.json"


def save_model(
    spark: SparkSession,
    model: AnyLogisticModel | ForestModel,
    folder: str,
    name: str = CURRENT,
    overwrite: bool = False,
) -> None:
    """Save a model with everything needed to score raw text.

    Raises ``FileExistsError`` if the folder already contains a model, unless ``overwrite`` is set.
    The settings file is cleared first and written last, so a partial save can't be loaded.
    """
    if not overwrite and storage.exists(spark, table_path(folder, "saved_terms")):
        raise FileExistsError(f"{folder} already holds a model")

    def save_table(table_name: str, df: DataFrame) -> None:
        is_small = not isinstance(model, JoinedLogisticModel)
        write_table(df.coalesce(1) if is_small else df, table_path(folder, table_name))

    storage.write_json_file(spark, f"{folder}/{_SETTINGS_FILE}", {})
    if isinstance(model, ForestModel):
        terms = model.vocabulary.table(spark).withColumn(
            "coefficient", F.lit(None).cast("double")
        )
        save_table("saved_tree_nodes", model.node_table(spark))
    else:
        terms = model.term_table(spark)
        metadata = (name, model.intercept, datetime.now(UTC))
        save_table(
            "saved_models", create_local_df(spark, [metadata], SCHEMAS["saved_models"])
        )
    save_table("saved_terms", terms.select(F.lit(name).alias("model_name"), "*"))
    settings = asdict(replace(model.settings, stop_words=model.settings.stop_list()))
    storage.write_json_file(spark, f"{folder}/{_SETTINGS_FILE}", settings)


def saved_terms(spark: SparkSession, folder: str, name: str = CURRENT) -> DataFrame:
    """Read ``term_index, token, idf, coefficient`` for the named model."""
    terms = read_table(spark, folder, "saved_terms")
    return terms.where(F.col("model_name") == name).drop("model_name")


def load_term_table(
    spark: SparkSession, folder: str, name: str = CURRENT
) -> JoinedLogisticModel:
    """Load a DataFrame-backed logistic model with an intercept of 0."""
    return JoinedLogisticModel(
        saved_terms(spark, folder, name), 0.0, _load_settings(spark, folder)
    )


def load_term_weights(
    spark: SparkSession,
    folder: str,
    name: str = CURRENT,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> AnyLogisticModel:
    """Load a logistic model with an intercept of 0, for jobs that only need contributions.

    A model with more than ``max_broadcast_terms`` terms remains a DataFrame and is joined to the
    posts. This changes the query plan but not the scores.
    """
    model = load_term_table(spark, folder, name)
    try:
        table = collect_bounded(model.terms, max_broadcast_terms, f"Model {name!r}")
    except RowLimitExceededError as error:
        log.info("%s; applying it by a join", error)
        return model
    table = table.sort_by("term_index")
    if table["coefficient"].null_count:
        raise ValueError(f"Model {name!r} in {folder} has terms without a coefficient")
    vocabulary = Vocabulary(
        table["token"].to_pylist(), table["idf"].to_numpy(), model.settings
    )
    return LogisticModel(vocabulary, table["coefficient"].to_numpy(), 0.0)


def load_logistic(
    spark: SparkSession,
    folder: str,
    name: str = CURRENT,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> AnyLogisticModel:
    """Load a logistic model with :func:`load_term_weights` and restore its intercept."""
    metadata = (
        read_table(spark, folder, "saved_models")
        .where(F.col("model_name") == name)
        .first()
    )
    if metadata is None:
        raise LookupError(f"No model {name!r} in {folder}")
    model = load_term_weights(spark, folder, name, max_broadcast_terms)
    return replace(model, intercept=metadata["intercept"])


def load_forest(
    spark: SparkSession,
    folder: str,
    name: str = CURRENT,
    max_nodes: int = MAX_FOREST_NODES,
) -> ForestModel:
    """Load the forest in ``folder``, using IDF values from model ``name`` for its split terms."""
    nodes = read_table(spark, folder, "saved_tree_nodes")
    split_terms = saved_terms(spark, folder, name).join(nodes, "token", "left_semi")
    return ForestModel(
        Vocabulary.from_table(split_terms, _load_settings(spark, folder)),
        collect_bounded(nodes, max_nodes, "The forest").to_pandas(),
    )


def _load_settings(spark: SparkSession, folder: str) -> TextSettings:
    path = f"{folder}/{_SETTINGS_FILE}"
    if not storage.exists(spark, path):
        return TextSettings()
    settings = storage.read_json_file(spark, path)
    if not settings:
        raise ValueError(f"The model in {folder} was not saved completely")
    return TextSettings(**{**settings, "stop_words": tuple(settings["stop_words"])})

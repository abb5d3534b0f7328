"""Model contacts with branch as a one-hot encoded feature of arbitrarily high cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from separatrix.functions.sql import array, project, with_columns
from separatrix.operators.categories import Categories
from separatrix.operators.classifiers import Fisher, GaussianNB
from separatrix.operators.encoding import OneHotEncoder
from separatrix.operators.examples import Examples
from separatrix.operators.lookup import Lookup, join_on
from separatrix.operators.sparse import (
    SparseRules,
    WithIndicators,
    cooccurrences,
    sparse_moments,
)
from separatrix.operators.validation import cross_validate
from separatrix.plans.contacts.inputs import (
    CAMPAIGN_SPEC,
    NUMERIC_COLUMNS,
    numeric_examples,
    read_contacts,
)
from separatrix.session import run_concurrently
from separatrix.sources.store import TableStore

LEVEL_COLUMNS = (*CAMPAIGN_SPEC.nominals, "branch_id")


def many_level_campaign_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each contact with naive Bayes and Fisher using numeric, nominal and branch features.

    Writes the sparse ``encoded_contacts``, the per-feature ``parameters`` and ``scored_contacts``.
    The last is empty if a class has fewer than two contacts or the class means are equal.
    """
    store = TableStore.open(spark, output_dir, "many_level_campaign_scoring")
    encoder, contacts_df = _encode(read_contacts(spark, data_dir), len(NUMERIC_COLUMNS))
    layout = encoder.layout(len(NUMERIC_COLUMNS))
    encoded_df = store.write(
        "encoded_contacts", numeric_examples(contacts_df, keep=["indicators"]).frame
    )
    contacts = Examples(encoded_df, len(NUMERIC_COLUMNS))
    moments = sparse_moments(contacts, layout)
    bayes, fisher = run_concurrently(
        spark,
        lambda: WithIndicators(GaussianNB(), layout).fit_moments(moments),
        lambda: WithIndicators(Fisher(), layout).fit_moments(moments),
    )
    nb_scored_df = bayes.predict(
        contacts.with_frame(encoded_df.selectExpr("*", "features AS numbers"))
    )
    nb_scored_df = nb_scored_df.drop("probability").withColumnsRenamed(
        {"numbers": "features", "score": "nb_log_odds", "prediction": "nb_prediction"}
    )
    predictions_df = fisher.predict(
        contacts.with_frame(nb_scored_df), ["score", "threshold", "prediction"]
    )
    scored_df = predictions_df.where("threshold IS NOT NULL").selectExpr(
        "row_id AS contact_id",
        f"{layout.width} AS n_features",
        "indicators AS active_indicators",
        *("nb_log_odds", "nb_prediction"),
        *(f"{name} AS fisher_{name}" for name in ("score", "threshold", "prediction")),
    )
    result_df, _ = run_concurrently(
        spark,
        lambda: store.write("scored_contacts", scored_df),
        lambda: store.write("parameters", _feature_parameters(encoder, bayes, fisher)),
    )
    return result_df


def many_level_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42
) -> DataFrame:
    """Measure whether adding the nominal features, and then the branch, improves the models.

    Naive Bayes and Fisher are cross-validated on the same folds for each ``feature_set``:
    ``numbers`` (numeric only), ``answers`` (adds nominals) and ``branches`` (also adds branch).
    """
    encoder, contacts_df = _encode(read_contacts(spark, data_dir), len(NUMERIC_COLUMNS))
    full_layout = encoder.layout(len(NUMERIC_COLUMNS))
    nominal_layout = full_layout._replace(
        widths=full_layout.widths[: len(CAMPAIGN_SPEC.nominals)]
    )
    models = {}
    for name, classifier in (("naive_bayes", GaussianNB()), ("fisher", Fisher())):
        models[f"{name}/numbers"] = classifier
        models[f"{name}/answers"] = WithIndicators(classifier, nominal_layout)
        models[f"{name}/branches"] = WithIndicators(classifier, full_layout)
    contacts = numeric_examples(contacts_df, keep=["indicators"])
    return cross_validate(contacts, models, folds=folds, seed=seed).selectExpr(
        "split_part(model, '/', 1) AS model",
        "split_part(model, '/', 2) AS feature_set",
        "* EXCEPT (model)",
    )


def level_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts per pair of active indicators to show which category levels co-occur."""
    encoder, contacts_df = _encode(read_contacts(spark, data_dir), 0)
    pairs_df = cooccurrences(contacts_df)
    for index_col, name_col in (("i", "indicator_a"), ("j", "indicator_b")):
        pairs_df = Lookup(
            encoder.name_table().toDF(index_col, name_col), [index_col]
        ).attach(pairs_df)
    return project(pairs_df, "indicator_a", "indicator_b", "n_rows")


def _encode(contacts_df: DataFrame, n_numeric: int) -> tuple[OneHotEncoder, DataFrame]:
    encoder = OneHotEncoder(Categories.fit(contacts_df, LEVEL_COLUMNS), LEVEL_COLUMNS)
    indicator_exprs = {"indicators": encoder.active(n_numeric)}
    return encoder, with_columns(encoder.locate(contacts_df), indicator_exprs)


def _feature_parameters(
    encoder: OneHotEncoder, bayes: SparseRules, fisher: SparseRules
) -> DataFrame:
    """Return each feature's class means, variances and weight. Unused levels are all-zero columns."""
    params_df = encoder.name_table(NUMERIC_COLUMNS).withColumnRenamed(
        "feature_index", "position"
    )
    for name, model in (("bayes", bayes), ("fisher", fisher)):
        params_df = join_on(
            params_df, model.levels.frame.drop("gain"), ["position"], "left"
        )
        params_df = model.numbers.table.attach(
            params_df, "left", [f"{model.numbers.column()} AS {name}"]
        )

    def build_class_stat_expr(field: str, default_expr: str) -> str:
        numeric_expr = array(
            f"bayes.{field}[position + {offset}]"
            for offset in (0, len(NUMERIC_COLUMNS))
        )
        level_expr = f"coalesce({field}, array_repeat({default_expr}, 2))"
        return f"IF(position < {len(NUMERIC_COLUMNS)}, {numeric_expr}, {level_expr}) AS nb_{field}s"

    return params_df.selectExpr(
        *("position", "feature"),
        build_class_stat_expr("mean", "0D"),
        build_class_stat_expr("variance", "bayes.least_variance"),
        "coalesce(get(fisher.weights, position), weight, 0D) AS fisher_weight",
    )

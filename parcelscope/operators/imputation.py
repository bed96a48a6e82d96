"""Exact median imputation and the order features available at checkout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.labels import category_or_unknown
from parcelscope.operators.ranks import quantiles, value_counts
from parcelscope.operators.staging import PRODUCT_MEASUREMENTS

# Fact columns that are known before shipping, so they cannot leak the delivery outcome.
CHECKOUT_COLUMNS = (
    "uf_cliente",
    "uf_seller",
    "distancia_km",
    "categoria_principal",
    "mes_compra",
    "dia_semana_compra",
    "prazo_prometido_dias",
    "qtd_itens",
    "qtd_sellers",
    "valor_produtos",
    "frete_total",
    "peso_total_g",
)


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double and replace nulls with each column's median.

    ``n_imputed`` counts the imputed values in each row. An all-null column stays null.
    """
    median_rows = quantiles(value_counts(df, columns), {"median": 0.5}).collect()
    medians = {row.variable: float(row.median) for row in median_rows}
    imputed = {
        n: F.coalesce(F.col(n).cast("double"), F.lit(medians.get(n))) for n in columns
    }
    imputed_count = sum(
        (F.col(name).isNull().cast("int") for name in medians), F.lit(0)
    )
    return df.withColumn("n_imputed", imputed_count).withColumns(imputed)


def impute_products(products: DataFrame) -> DataFrame:
    """Fill nulls in raw products, using medians for measurements and a placeholder category."""
    category = category_or_unknown("product_category_name").alias(
        "product_category_name"
    )
    selected = products.select("product_id", category, *PRODUCT_MEASUREMENTS)
    return impute_median(selected, PRODUCT_MEASUREMENTS)


def purchase_time_features(fact: DataFrame) -> DataFrame:
    """Return each order's checkout features, imputing missing distances with the median."""
    columns = ["order_id", *CHECKOUT_COLUMNS]
    columns.insert(columns.index("distancia_km") + 1, "distance_imputed")
    features = impute_median(fact, ["distancia_km"])
    return features.withColumn("distance_imputed", F.col("n_imputed") > 0).select(
        *columns
    )

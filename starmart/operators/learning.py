"""Models trained with Spark ML on the entity rows.

Both are pipelines of built-in stages: feature assembly, scaling or one-hot
encoding, then k-means or logistic regression, all trained and applied as
distributed jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIX_STATS = ["hp", "ataque", "defensa", "ataque_especial", "defensa_especial", "velocidad"]
NO_TYPE = "(sin tipo)"
#: What the legendary model reads of an entity.
LEGENDARY_COLUMNS = ["criatura_id", *SIX_STATS, "total_estadisticas", "tipo_1", "tipo_2", "generacion_id", "es_legendario"]


def stat_profile_clusters(entities: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """criatura_id and grupo: k-means cluster of the standardised six stats."""
    assembler = VectorAssembler(inputCols=SIX_STATS, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="grupo", maxIter=50)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(entities)
    return model.transform(entities).select("criatura_id", F.col("grupo").cast("int"), *SIX_STATS)


def _legendary_pipeline() -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep")
        for c in ("_tipo_1", "_tipo_2", "_gen")
    ]
    encoder = OneHotEncoder(inputCols=[i.getOutputCol() for i in indexers],
                            outputCols=["_t1_vec", "_t2_vec", "_gen_vec"], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=SIX_STATS + ["total_estadisticas", "_t1_vec", "_t2_vec", "_gen_vec"], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=200, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, lr])


def _features(entities: DataFrame) -> DataFrame:
    return entities.select(
        "criatura_id", *SIX_STATS, "total_estadisticas",
        F.coalesce("tipo_1", F.lit(NO_TYPE)).alias("_tipo_1"),
        F.coalesce("tipo_2", F.lit(NO_TYPE)).alias("_tipo_2"),
        F.col("generacion_id").cast("string").alias("_gen"),
        F.col("es_legendario").cast("double").alias("_label"),
    )


def train_legendary(entities: DataFrame, held_out: F.Column) -> PipelineModel:
    """Fit the legendary model on the rows where ``held_out`` is false."""
    return _legendary_pipeline().fit(_features(entities.where(~held_out)))


def score_legendary(model: PipelineModel, entities: DataFrame) -> DataFrame:
    """criatura_id and probabilidad, the modelled chance of being legendary."""
    scored = model.transform(_features(entities))
    return scored.select("criatura_id", vector_to_array("probability")[1].alias("probabilidad"))

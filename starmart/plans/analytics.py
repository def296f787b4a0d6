"""SQL views and a type function over the published model, kept in the catalog.

They have a schema of their own and name the published tables, so they outlast
the session that made them and follow each version that is published later.
A later session on the same catalog reads the views by name. Spark finds a
table function in the current schema only, so ``USE consultas`` comes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import schema as S

SCHEMA = "consultas"
VIEWS = ["vw_poder_por_tipo", "vw_poder_por_generacion"]


def _mean(column: str) -> str:
    return f"CAST(round(sum(CAST({column} AS DECIMAL(12,2))) / count({column}), 2) AS DECIMAL(12,2))"


DEFINITIONS = [
    f"CREATE SCHEMA IF NOT EXISTS {SCHEMA}",
    f"""CREATE OR REPLACE VIEW {SCHEMA}.vw_criaturas AS
    SELECT f.*, a.nombre_tipo AS tipo_1, b.nombre_tipo AS tipo_2 FROM {S.FACT_TABLE} f
    JOIN {S.TYPE_TABLE} a ON a.tipo_id = f.tipo_1_id LEFT JOIN {S.TYPE_TABLE} b ON b.tipo_id = f.tipo_2_id""",
    f"""CREATE OR REPLACE VIEW {SCHEMA}.vw_poder_por_tipo AS
    SELECT nombre_tipo, count(*) AS total_criaturas, {_mean('total_estadisticas')} AS media_total_estadisticas,
      {_mean('ataque')} AS media_ataque, {_mean('defensa')} AS media_defensa, {_mean('velocidad')} AS media_velocidad
    FROM (SELECT *, explode(array(tipo_1, tipo_2)) AS nombre_tipo FROM {SCHEMA}.vw_criaturas)
    WHERE nombre_tipo IS NOT NULL GROUP BY nombre_tipo""",
    f"""CREATE OR REPLACE VIEW {SCHEMA}.vw_poder_por_generacion AS
    SELECT generacion_id, nombre_generacion, region_principal, count(*) AS total_criaturas,
      {_mean('total_estadisticas')} AS media_total_estadisticas, max(total_estadisticas) AS max_total_estadisticas,
      min(total_estadisticas) AS min_total_estadisticas
    FROM {S.FACT_TABLE} JOIN {S.GENERATION_TABLE} USING (generacion_id) GROUP BY ALL""",
    # Each creature once per lower-cased type, so that a call for many names is an ordinary join.
    f"""CREATE OR REPLACE FUNCTION {SCHEMA}.fn_resumen_tipo(p STRING)
    RETURNS TABLE (nombre_tipo STRING, total_criaturas BIGINT, media_hp DECIMAL(12,2), media_ataque DECIMAL(12,2),
      media_defensa DECIMAL(12,2), media_total_estadisticas DECIMAL(12,2), max_total_estadisticas INT)
    RETURN SELECT p, n, mh, ma, md, mt, mx FROM (
      SELECT count(*) AS n, {_mean('hp')} AS mh, {_mean('ataque')} AS ma, {_mean('defensa')} AS md,
        {_mean('total_estadisticas')} AS mt, max(total_estadisticas) AS mx
      FROM (SELECT *, explode(array_distinct(array(lower(tipo_1), lower(tipo_2)))) AS tipo FROM {SCHEMA}.vw_criaturas)
      WHERE tipo = lower(p))""",
]


def publish_analytics(spark: SparkSession) -> None:
    """Create or replace the views and the function over the published model."""
    for definition in DEFINITIONS:
        spark.sql(definition)


def summaries_of_all_types(spark: SparkSession) -> DataFrame:
    """What the published function returns for every type name."""
    spark.sql(f"USE {SCHEMA}")
    return spark.sql(f"SELECT r.* FROM {S.TYPE_TABLE} t, LATERAL fn_resumen_tipo(t.nombre_tipo) r")

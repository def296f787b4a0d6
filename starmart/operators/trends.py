"""How measures move together, and how loads change over time."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.functions.stats import share2
from starmart.operators.model import MEASURES

#: Staged column of each model column that a rejection reason can name.
STAGED = {model: staged for staged, model, *_ in [
    *S.INT_FIELDS, *S.DECIMAL_FIELDS, *S.FLAG_FIELDS, ("name", "nombre"), ("type_1", "tipo_1"), ("type_2", "tipo_2")]}


def measure_correlations(entities: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of the nine measures, from one pass.

    Spark's ``corr`` merges centred moments, so large values lose no digits.
    It is NULL for fewer than two entities, or if a measure is constant.
    """
    pairs = list(combinations(MEASURES, 2))
    found = entities.agg(*(x for a, b in pairs for x in (
        F.corr(a, b).alias(f"{a}/{b}"), F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias(f"n/{a}/{b}"))))
    rows = F.explode(F.array(*(F.struct(
        F.lit(a).alias("medida_1"), F.lit(b).alias("medida_2"), F.col(f"n/{a}/{b}").alias("total_criaturas"),
        F.col(f"{a}/{b}").alias("r")) for a, b in pairs)))
    return found.select(rows.alias("p")).select(
        "p.medida_1", "p.medida_2", "p.total_criaturas",
        F.when((F.col("p.total_criaturas") > 1) & ~F.isnan("p.r"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "p.r"))).alias("correlacion"))


def columns_at_fault() -> Column:
    """The staged columns that a typed record's reasons name, each once."""
    staged = F.create_map(*(F.lit(x) for pair in STAGED.items() for x in pair))
    columns = F.transform("motivos", lambda m: F.split_part(m, F.lit(":"), F.lit(1)))
    return F.array_distinct(F.transform(columns, lambda c: F.coalesce(staged[c], c)))


def quarantine_trend(typed: DataFrame) -> DataFrame:
    """Rejected records per load day and staged column at fault, with their
    share of the day's records; the rows without a column count all rejected."""
    counts = typed.select(
        F.to_date("fecha_carga").alias("dia_carga"), "aceptada",
        F.explode(F.concat(F.array(F.lit(None).cast("string")), columns_at_fault())).alias("campo")).groupBy("dia_carga", "campo").agg(
        F.count_if(~F.col("aceptada")).alias("filas"), F.count("*").alias("todas"))
    # One row per day and column; a day's row without a column has counted all its records.
    of_day = F.max(F.when(F.col("campo").isNull(), F.col("todas"))).over(Window.partitionBy("dia_carga"))
    return counts.select("dia_carga", "campo", "filas", share2(F.col("filas"), of_day).alias("porcentaje"))


def load_drift(entities: DataFrame) -> DataFrame:
    """For each load month and measure, the largest difference between the
    shares of values up to any number in this month and in all months before."""
    months = F.trunc("fecha_carga", "month")
    values = entities.where("fecha_carga is not null").select(months.alias("mes"), F.explode(F.array(*(
        F.struct(F.lit(m).alias("medida"), F.col(m).cast("decimal(12,2)").alias("valor")) for m in MEASURES))).alias("v")).select(
        "mes", "v.medida", "v.valor").where("valor is not null")
    counts = values.groupBy("mes", "medida", "valor").agg(F.count("*").alias("n"))
    # Each count serves its own month and, as an earlier one, the months after it.
    month_list = counts.agg(F.collect_set("mes").alias("meses"))
    dealt = counts.join(F.broadcast(month_list), F.lit(True)).select(
        "medida", "valor", "n", F.col("mes").alias("cargado"),
        F.explode(F.filter("meses", lambda m: m >= F.col("mes"))).alias("mes"))
    own = F.col("cargado") == F.col("mes")
    dealt = dealt.groupBy("mes", "medida", "valor").agg(
        F.sum(F.when(own, F.col("n")).otherwise(0)).alias("n"), F.sum(F.when(~own, F.col("n")).otherwise(0)).alias("previos"))
    every = Window.partitionBy("mes", "medida")
    upto = every.orderBy("valor")
    shares = dealt.select(
        "mes", "medida", F.sum("n").over(every).alias("valores"), F.sum("previos").over(every).alias("valores_previos"),
        F.sum("n").over(upto).alias("a"), F.sum("previos").over(upto).alias("b")).where("valores > 0 and valores_previos > 0")
    return shares.groupBy("mes", "medida", "valores", "valores_previos").agg(
        F.max(F.abs(F.col("a") / F.col("valores") - F.col("b") / F.col("valores_previos"))).alias("distancia"))

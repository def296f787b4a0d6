"""Typing and validation of staged records.

Projections over staging turn every staged text field into its model type
and collect a reason for each failed conversion or broken rule. A record is
accepted exactly when it has no reason. Everything is a built-in expression
evaluated in one pass over staging, plus one broadcast join to the (at most
nine row) generation dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.functions.text import (
    clean_text_sql,
    parse_decimal_sql,
    parse_flag_sql,
    parse_int_sql,
    split_pieces_sql,
)

# Public column order of the typed projection.
TYPED_COLUMNS = [
    "raw_id", "numero_dex", "nombre", "tipo_1", "tipo_2", "hp", "ataque",
    "defensa", "ataque_especial", "defensa_especial", "velocidad",
    "total_estadisticas", "altura_m", "peso_kg", "generacion_id",
    "es_legendario", "es_mitico", "es_bebe", "aceptada", "motivos",
]

# Model columns that must not be NULL in an accepted record.
REQUIRED_COLUMNS = [
    "numero_dex", "nombre", "tipo_1", "hp", "ataque", "defensa",
    "ataque_especial", "defensa_especial", "velocidad", "total_estadisticas",
    "generacion_id", "es_legendario", "es_mitico", "es_bebe",
]

# Value rules of the model, as (column, SQL predicate); NULL passes.
VALUE_RULES = [
    ("numero_dex", "numero_dex > 0"),
    ("hp", "hp > 0"),
    ("ataque", "ataque >= 0"),
    ("defensa", "defensa >= 0"),
    ("ataque_especial", "ataque_especial >= 0"),
    ("defensa_especial", "defensa_especial >= 0"),
    ("velocidad", "velocidad >= 0"),
    ("total_estadisticas", "total_estadisticas > 0"),
    ("altura_m", "altura_m >= 0"),
    ("peso_kg", "peso_kg >= 0"),
    ("generacion_id", f"generacion_id BETWEEN {S.GENERATION_MIN} AND {S.GENERATION_MAX}"),
]


def value_rules() -> list[tuple[str, Column]]:
    """The value rules as Columns."""
    return [(name, F.expr(rule)) for name, rule in VALUE_RULES]


def cohort_dimension(seed: DataFrame) -> DataFrame:
    """Generation dimension: seed rows inside the allowed id range and name widths."""
    return seed.where(
        F.col("generacion_id").between(S.GENERATION_MIN, S.GENERATION_MAX)
        & (F.length("nombre_generacion") <= S.GENERATION_NAME_LIMIT)
        & (F.length("region_principal") <= S.REGION_NAME_LIMIT)
    ).select(
        F.col("generacion_id").cast("int"),
        F.col("nombre_generacion"),
        F.col("region_principal"),
    )


def _case(cond: str, text: str) -> str:
    return f"CASE WHEN {cond} THEN '{text}' END"


def typed_rows(stage: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Every staged record with typed model values, verdict and reasons.

    Besides ``TYPED_COLUMNS`` the result carries what the model build needs:
    the cleaned descriptive texts, the ability list (``habilidades``, stripped
    and without empty pieces), the cleaned hidden ability (``oculta``), the
    cleaned evolution chain id and the load time.

    Three projections, so that each field is stripped once and parsed once:
    clean the text, convert it, then check the converted values. They are
    written as SQL expression lists, which the session parses in one call.
    """
    needed = [c for c in S.CSV_FIELDS if c not in ("base_experience", "capture_rate", "base_happiness", "abilities")]

    def t(c: str) -> str:
        return f"s_{c}"

    cleaned = stage.selectExpr(
        "raw_id", "fecha_carga",
        *[f"{clean_text_sql(c)} AS {t(c)}" for c in needed],
        f"{split_pieces_sql('abilities', S.ABILITY_SEPARATOR)} AS habilidades",
    )

    parsed: list[str] = []
    reasons: list[str] = []
    for staged, model in S.INT_FIELDS:
        parsed.append(f"{parse_int_sql(t(staged))} AS {model}")
        reasons.append(_case(f"{t(staged)} IS NOT NULL AND {model} IS NULL", f"{model}: entero no valido"))
    for staged, model, p, s in S.DECIMAL_FIELDS:
        parsed.append(f"{parse_decimal_sql(t(staged), p, s)} AS {model}")
        reasons.append(_case(f"{t(staged)} IS NOT NULL AND {model} IS NULL", f"{model}: decimal no valido"))
    for staged, model in S.FLAG_FIELDS:
        parsed.append(f"{parse_flag_sql(t(staged), S.TRUE_WORDS, S.FALSE_WORDS)} AS {model}")
        reasons.append(_case(f"{model} IS NULL", f"{model}: indicador no valido"))
    renamed = {"name": "nombre", "type_1": "tipo_1", "type_2": "tipo_2"}
    typed = cleaned.selectExpr(
        "raw_id", "fecha_carga", "habilidades",
        *[t(c) for c in needed],
        *[f"{t(st)} AS {m}" for st, m in renamed.items()],
        *parsed,
    )

    for model in REQUIRED_COLUMNS:
        if not model.startswith("es_"):  # a flag defaults to false; an unknown word is reported above
            reasons.append(_case(f"{model} IS NULL", f"{model}: obligatorio"))
    reasons += [_case(f"NOT coalesce({rule}, true)", f"{model}: fuera de rango") for model, rule in VALUE_RULES]
    reasons += [_case(f"length({t(c)}) > {limit}", f"{c}: demasiado largo") for c, limit in S.TEXT_LIMITS.items()]
    reasons.append(_case(
        f"exists(habilidades, x -> length(x) > {S.ABILITY_LIMIT})", "abilities: demasiado largo"))
    reasons.append(_case(f"length({t('hidden_ability')}) > {S.ABILITY_LIMIT}", "hidden_ability: demasiado largo"))
    reasons.append(_case("generacion_id IS NOT NULL AND _known IS NULL", "generacion_id: sin generacion"))

    # The generation dimension has at most nine rows: a proven bound.
    known = cohorts.selectExpr("generacion_id AS _gen", "true AS _known")
    joined = typed.join(F.broadcast(known), typed["generacion_id"] == known["_gen"], "left")
    out = joined.selectExpr(
        "raw_id",
        "numero_dex", "nombre", "tipo_1", "tipo_2", "hp", "ataque", "defensa", "ataque_especial",
        "defensa_especial", "velocidad", "total_estadisticas", "altura_m", "peso_kg", "generacion_id",
        "es_legendario", "es_mitico", "es_bebe",
        f"array_compact(array({', '.join(reasons)})) AS motivos",
        "habilidades",
        f"{t('hidden_ability')} AS oculta",
        *[f"{t(st)} AS {m}" for st, m in S.DESCRIPTIVE_FIELDS],
        f"{t('evolution_chain_id')} AS cadena_evolutiva",
        "fecha_carga",
    )
    return out.withColumn("aceptada", F.size("motivos") == 0)


def typed_projection(typed: DataFrame) -> DataFrame:
    """The public typed projection: one row per staged record."""
    return typed.select(*TYPED_COLUMNS)


def accepted(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("aceptada"))


def rejected(typed: DataFrame) -> DataFrame:
    return typed.where(~F.col("aceptada"))

"""Schemas, column mappings, limits and seeds of the creature catalogue.

Everything the operators need to know about this particular catalogue lives
here, so the operators themselves stay generic: they take column names,
limits and seeds as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 text fields of a catalogue CSV record, in file order.
CSV_FIELDS = [
    "dex_number", "name", "type_1", "type_2", "hp", "attack", "defense",
    "sp_attack", "sp_defense", "speed", "base_stat_total", "height_m",
    "weight_kg", "base_experience", "abilities", "hidden_ability",
    "generation", "is_legendary", "is_mythical", "is_baby", "color", "shape",
    "egg_groups", "habitat", "growth_rate", "capture_rate", "base_happiness",
    "genus", "evolution_chain_id", "flavor_text", "sprite_url",
]

STAGE_SCHEMA = T.StructType(
    [T.StructField("raw_id", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in CSV_FIELDS]
    + [T.StructField("fecha_carga", T.TimestampNTZType(), True)]
)

DROPS_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
    T.StructField("body", T.StringType(), False),
])

SEED_SCHEMA = T.StructType([
    T.StructField("generacion_id", T.IntegerType(), False),
    T.StructField("nombre_generacion", T.StringType(), False),
    T.StructField("region_principal", T.StringType(), False),
])

# Staged integer fields and the model column each one becomes.
INT_FIELDS = [
    ("dex_number", "numero_dex"),
    ("hp", "hp"),
    ("attack", "ataque"),
    ("defense", "defensa"),
    ("sp_attack", "ataque_especial"),
    ("sp_defense", "defensa_especial"),
    ("speed", "velocidad"),
    ("base_stat_total", "total_estadisticas"),
    ("generation", "generacion_id"),
]

# Staged decimal fields: (staged, model column, precision, scale).
DECIMAL_FIELDS = [
    ("height_m", "altura_m", 6, 2),
    ("weight_kg", "peso_kg", 8, 2),
]

# Staged flag fields and their model columns.
FLAG_FIELDS = [
    ("is_legendary", "es_legendario"),
    ("is_mythical", "es_mitico"),
    ("is_baby", "es_bebe"),
]

# Flag spellings, compared after lower-casing and stripping spaces.
TRUE_WORDS = ["t", "true", "y", "yes", "1"]
FALSE_WORDS = ["f", "false", "n", "no", "0"]

# Maximum length in characters of each staged text column (after stripping).
TEXT_LIMITS = {
    "name": 120,
    "type_1": 50,
    "type_2": 50,
    "color": 50,
    "shape": 80,
    "egg_groups": 200,
    "habitat": 80,
    "growth_rate": 80,
    "genus": 120,
}
ABILITY_LIMIT = 120
ABILITY_SEPARATOR = "|"

# Descriptive entity columns: (staged, model column).
DESCRIPTIVE_FIELDS = [
    ("color", "color"),
    ("shape", "forma"),
    ("egg_groups", "grupo_huevo"),
    ("habitat", "habitat"),
    ("growth_rate", "ritmo_crecimiento"),
    ("genus", "genero"),
    ("flavor_text", "texto_descriptivo"),
    ("sprite_url", "url_sprite"),
]

# Generation lookup limits.
GENERATION_MIN, GENERATION_MAX = 1, 9
GENERATION_NAME_LIMIT = 30
REGION_NAME_LIMIT = 50

# Power bands: (id, name, lowest total, highest total), bounds inclusive.
BANDS = [
    (1, "Bajo", 0, 330),
    (2, "Medio", 331, 450),
    (3, "Alto", 451, 580),
    (4, "Muy alto", 581, 2147483647),
]

# Labels used by the reports.
FLAG_CLASSES = [("es_legendario", "Legendario"), ("es_mitico", "Mitico"), ("es_bebe", "Bebe")]
FLAG_CLASS_DEFAULT = "Normal"
SINGLE_TYPE_LABEL = "Un solo tipo"
DUAL_TYPE_LABEL = "Doble tipo"
NO_SECOND_TYPE = "Sin segundo tipo"
HABITAT_FILL = "Desconocido"

# Qualified names of the published tables.
STAGE_TABLE = "carga.stg_criatura_raw"
QUARANTINE_TABLE = "carga.cuarentena"
ENTITY_TABLE = "modelo.dim_criatura"
TYPE_TABLE = "modelo.dim_tipo"
GENERATION_TABLE = "modelo.dim_generacion"
BAND_TABLE = "modelo.dim_nivel_poder"
ABILITY_TABLE = "modelo.dim_habilidad"
FACT_TABLE = "modelo.fact_estadisticas_criatura"
BRIDGE_TABLE = "modelo.puente_criatura_habilidad"

MODEL_TABLES = [
    STAGE_TABLE, QUARANTINE_TABLE, ENTITY_TABLE, TYPE_TABLE, GENERATION_TABLE,
    BAND_TABLE, ABILITY_TABLE, FACT_TABLE, BRIDGE_TABLE,
]

TABLE_DESCRIPTIONS = {
    STAGE_TABLE: "Staged catalogue records, every field kept as loaded text.",
    QUARANTINE_TABLE: "Staged records rejected by typing and validation, with their reasons.",
    ENTITY_TABLE: "One descriptive row per accepted creature or form, with lineage to its staged id.",
    TYPE_TABLE: "Every type name used as primary or secondary type by accepted creatures.",
    GENERATION_TABLE: "Generations 1-9 with their name and main region.",
    BAND_TABLE: "Power bands by total base stats, bounds inclusive.",
    ABILITY_TABLE: "Every ability listed as regular or hidden by accepted creatures.",
    FACT_TABLE: "Base stats of each accepted creature with its type, generation and band keys.",
    BRIDGE_TABLE: "Creature and ability pairs, flagged when the ability is only hidden.",
}

"""A seven-row catalogue sitting on every band edge, with expected results
worked out by hand in exact decimal arithmetic. All rows are made up."""

from __future__ import annotations

from starmart import schema as S

# raw_id, number, name, type_1, type_2, six stats, total, height, weight,
# abilities, hidden, generation, (legendary, mythical, baby), habitat
SEVEN = [
    (1, "1", "Aster", "Fire", None, ("55",) * 6, "330", "0.5", "8", "Glow", None, "1", ("False", "False", "True"), None),
    (2, "2", "Brook", "Water", "", ("56", "55", "55", "55", "55", "55"), "331", "1", "20", "Flow|Glow", "Mist", "1",
     ("False", "False", "False"), "  "),
    (3, "3", "Cinder", "Fire", "Dragon", ("75",) * 6, "450", "1.5", "60.5", "Glow", "Glow", "1",
     ("False", "False", "False"), "cave"),
    (4, "3", "Cinder", "Fire", "Dragon", ("76", "75", "75", "75", "75", "75"), "451", "1.5", None, "Glow", "Scale", "1",
     ("False", "False", "False"), "cave"),
    (5, "4", "Drake", "Dragon", "Dragon", ("100", "100", "100", "100", "100", "80"), "580", "3", "200", "Scale", None,
     "2", ("True", "True", "False"), "peak"),
    (6, "5", "Eddy", "Water", "Dragon", ("101", "100", "100", "100", "100", "80"), "581", None, "150.25", "Flow", "Mist",
     "2", ("False", "True", "False"), " sea "),
    (7, "6", "Fern", "Grass", None, ("101", "100", "100", "100", "100", "80"), "581", "2", "99.99", None, None, "2",
     ("False", "False", "False"), "wood"),
]


def stage_rows():
    out = []
    for raw_id, number, name, t1, t2, stats, total, h, w, abil, hidden, gen, flags, habitat in SEVEN:
        rec = dict.fromkeys(S.CSV_FIELDS)
        rec.update(dex_number=number, name=name, type_1=t1, type_2=t2, hp=stats[0], attack=stats[1],
                   defense=stats[2], sp_attack=stats[3], sp_defense=stats[4], speed=stats[5],
                   base_stat_total=total, height_m=h, weight_kg=w, abilities=abil, hidden_ability=hidden,
                   generation=gen, is_legendary=flags[0], is_mythical=flags[1], is_baby=flags[2], habitat=habitat)
        out.append((raw_id, *[rec[c] for c in S.CSV_FIELDS], None))
    return out


def seed_rows(n: int = 9):
    return [(i, f"Generacion {i}", f"Region {i}") for i in range(1, n + 1)]

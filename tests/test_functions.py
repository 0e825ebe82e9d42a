"""Column expressions against plain-Python statements of the same rules."""

import datetime as dt
from decimal import Decimal


from quipu.functions.dates import calendar_parts, parse_dayfirst
from quipu.functions.formatting import format_count, format_millions, format_signed_pct
from quipu.functions.text import first_word_folded, fold_text, fold_text_exact, trim_text
from quipu.plans.rules import GOV_LEVEL_RULES, INTERVENTION_RULES
from tests import expected as E

# Made-up names and dates for the test, with the kinds of dirt the registry has.
TEXTS = [
    "  Mejoramiento, del servicio ", "\tInstalación: de redes ", ".Programa; social",
    "　CREACIÓN de pistas", "'Ampliacion del local", "MEJORAMIENTO,AMPLIACION de vías",
    "Estudio de preinversión", "Estudios de suelos", "   ", "", None, "ñandú adquisición",
    "Rehabilitación del puente", "´Mejoramiento con acento suelto",
    "Municipalidad Distrital de Ñahuimpuquio", "GOBIERNO REGIONAL DE CUSCO",
    "Región Lima Metropolitana", "Ministerio de Salud", "Organismo Internacional",
    "Presidencia del Consejo", "Universidad Nacional Mayor", "Junta vecinal", "jne",
    "Mancomunidad Municipal del Valle", "x" * 5000 + " tail",
]
DATES = ["24/11/2003", "1/2/2004", "09/12/2003 10:30", "09/12/2003 10:30:15", "2004-03-05",
         "2004-3-5 7:05", "31/02/2019", "04/25/2020", "", "SIN FECHA", " 05/06/2007 ",
         "2020-02-30", "5/6/07", "2019/01/02", None, "29/02/2020", "29/02/2019"]


def _rows(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_trim_matches_python_strip(spark):
    got = [r[0] for r in _rows(spark, TEXTS).select(trim_text("s")).collect()]
    assert got == [E.trim(t) for t in TEXTS]


# Worked out by hand: text, folded text, level if it names a body, type if it names a project.
NAMES = [
    ("  Mejoramiento, del servicio ", "MEJORAMIENTO, DEL SERVICIO", "OTROS", "MEJORAMIENTO"),
    ("\tInstalación: de redes ", "INSTALACION: DE REDES", "OTROS", "INSTALACION"),
    (".Programa; social", ".PROGRAMA; SOCIAL", "OTROS", "PROGRAMA"),
    ("\u3000CREACIÓN de pistas", "CREACION DE PISTAS", "OTROS", "CREACION"),
    ("'Ampliacion del local", "'AMPLIACION DEL LOCAL", "OTROS", "OTROS"),
    ("MEJORAMIENTO,AMPLIACION de vías", "MEJORAMIENTO,AMPLIACION DE VIAS", "OTROS", "OTROS"),
    ("Mejoramiento… del canal", "MEJORAMIENTO... DEL CANAL", "OTROS", "MEJORAMIENTO"),
    ("…Rehabilitación del puente", "...REHABILITACION DEL PUENTE", "OTROS", "REHABILITACION"),
    ("Ampliacio\u0301n ½ km", "AMPLIACION 1\u20442 KM", "OTROS", "AMPLIACION"),
    ("Estudio de preinversión", "ESTUDIO DE PREINVERSION", "OTROS", "OTROS"),
    ("   ", "", "OTROS", "OTROS"), ("", "", "OTROS", "OTROS"), (None, None, "OTROS", "OTROS"),
    ("Municipalidad Distrital de Ñahuimpuquio", "MUNICIPALIDAD DISTRITAL DE NAHUIMPUQUIO", "GOBIERNO LOCAL", "OTROS"),
    ("GOBIERNO REGIONAL DE CUSCO", "GOBIERNO REGIONAL DE CUSCO", "GOBIERNO REGIONAL", "OTROS"),
    ("Región Lima Metropolitana", "REGION LIMA METROPOLITANA", "GOBIERNO REGIONAL", "OTROS"),
    ("Ministerio de Salud", "MINISTERIO DE SALUD", "GOBIERNO NACIONAL", "OTROS"),
    ("Presidencia del Consejo", "PRESIDENCIA DEL CONSEJO", "GOBIERNO NACIONAL", "OTROS"),
    ("O\ufb01cina de la SUNAT", "OFICINA DE LA SUNAT", "GOBIERNO NACIONAL", "OTROS"),
    ("Junta vecinal", "JUNTA VECINAL", "OTROS", "OTROS"), ("jne", "JNE", "GOBIERNO NACIONAL", "OTROS"),
]


def test_folds_and_classes_of_names(spark):
    s = trim_text("s")
    found = _rows(spark, [n[0] for n in NAMES]).select(
        "s", fold_text(s), GOV_LEVEL_RULES.column("s"), INTERVENTION_RULES.column("s"), fold_text_exact(s)).collect()
    for row, name in zip(found, NAMES):
        assert tuple(row) == (*name, name[1])


def test_day_first_parse(spark):
    got = [r[0] for r in _rows(spark, DATES).select(parse_dayfirst("s")).collect()]
    assert got == [E.parse_date(d) for d in DATES]


def test_calendar_parts_iso_week_beside_calendar_year(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2024, 12, 30),)], "d date")
    rows = df.select(*calendar_parts("d")).collect()
    assert (rows[0]["year"], rows[0]["iso_week"], rows[0]["day_name"], rows[0]["is_weekend"]) == \
        (2021, 53, "Sunday", True)
    assert (rows[1]["year"], rows[1]["iso_week"], rows[1]["month_name"]) == (2024, 1, "December")


def test_labels(spark):
    df = spark.createDataFrame(
        [(1234, Decimal("1234500000.00"), 15.34), (0, Decimal("0.00"), 0.0),
         (1000000, Decimal("1250000.00"), -2.04), (7, Decimal("1350000.00"), -0.04)],
        "n bigint, amount decimal(28,2), pct double")
    rows = df.select(format_count("n").alias("c"), format_millions("amount").alias("m"),
                     format_signed_pct("pct").alias("p")).collect()
    assert [tuple(r) for r in rows] == [
        ("1,234", "S/ 1,234.5M", "+15.3%"), ("0", "S/ 0.0M", "+0.0%"),
        ("1,000,000", "S/ 1.2M", "-2.0%"), ("7", "S/ 1.4M", "-0.0%")]


def test_first_word_ends_at_any_space(spark):
    # Made-up names with spaces of every kind, spacing accents and a character that unfolds to a space.
    names = {"´ Creación de pistas": "CREACION", "　 ¨\tmejoramiento vial y más": "MEJORAMIENTO",
             "vía´norte": "VIA", "´ ´": "", "uno": "UNO", " ": "", "½ km": "1⁄2"}
    found = _rows(spark, [*names, None]).select("s", first_word_folded("s")).collect()
    assert {r[0]: r[1] for r in found} == {**names, None: None}

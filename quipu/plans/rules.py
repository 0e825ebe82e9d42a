"""Business rules of the investment mart: fixed domains and classifiers.

The lists below are domain values the mart must reproduce exactly; their
order is the order of the ids in the fixed dimensions.
"""

from __future__ import annotations

from quipu.functions.classify import (FirstWordClassifier, KeywordClassifier,
                                      KeywordRule)

# Government levels, in id order (1 national ... 4 other).
GOV_LEVELS = ("GOBIERNO NACIONAL", "GOBIERNO REGIONAL", "GOBIERNO LOCAL", "OTROS")

# Intervention types, in id order; a name whose first word is none of the
# first fifteen is OTROS.
INTERVENTION_TYPES = (
    "MEJORAMIENTO", "CREACION", "CONSTRUCCION", "INSTALACION", "ADQUISICION",
    "AMPLIACION", "FORTALECIMIENTO", "REHABILITACION", "RECUPERACION",
    "MANTENIMIENTO", "EQUIPAMIENTO", "IMPLEMENTACION", "ESTUDIOS",
    "PROGRAMA", "PROYECTO", "OTROS",
)

# Government level of a responsible entity, tested in this order on the
# folded name; keywords match as substrings.
GOV_LEVEL_RULES = KeywordClassifier(rules=(
    KeywordRule("GOBIERNO REGIONAL", contains=("GOBIERNO REGIONAL",), starts_with=("REGION ",)),
    KeywordRule("GOBIERNO LOCAL", contains=("MUNICIPALIDAD", "MANCOMUNIDAD MUNICIPAL")),
    KeywordRule("GOBIERNO NACIONAL", contains=(
        "AUTORIDAD", "CONGRESO", "EMPRESA", "ESSALUD", "FONDO", "FUERO MILITAR",
        "JNE", "MINISTERIO", "NACIONAL", "ONPE", "ORGANISMO", "PODER JUDICIAL",
        "RENIEC", "SUNARP", "SUNAT"), starts_with=("PRESIDENCIA",)),
), default="OTROS")

INTERVENTION_RULES = FirstWordClassifier(words=INTERVENTION_TYPES[:-1], default="OTROS")

# Place names that are missing or blank are stored as this label.
UNSPECIFIED = "NO ESPECIFICADO"

# Spanish workbook headers and the column names used in the engine.
HEADER_MAP = {
    "Código único de inversión": "project_code",
    "Nombre de la inversión": "project_name",
    "Monto viable": "approved_amount",
    "Estado de la inversión": "status",
    "Sector": "sector",
    "Entidad": "entity",
    "Ejecutora": "executing_unit",
    "Fecha de registro": "registered_on",
    "Fecha de viabilidad": "approved_on",
    "Costo actualizado": "updated_cost",
    "Descripción de la alternativa": "description",
    "Beneficiarios": "beneficiaries",
    "Departamento": "department",
    "Provincia": "province",
    "Distrito": "district",
    "Ubigeo": "geo_code",
}

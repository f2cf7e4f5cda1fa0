"""Layouts of the registry files and of the three table layers.

Raw files are headerless and bound by position, so the order of the fields
below is the order of the fields in a file line.  Every raw field is a string:
identifiers and codes keep their leading zeros.  The comment attached to each
field travels with the schema into stored Parquet files.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOAD_TIME = "dataCarga"
LOAD_MONTH = "ano_mes"

# Field names and descriptions of a company line, in file order.
COMPANY_FIELDS = [
    ("cnpj", "registration number of the company (8 digits, leading zeros kept)"),
    ("razao_social", "legal name of the company"),
    ("natureza_juridica", "legal-form code"),
    ("qualificacao_responsavel", "role code of the person responsible for the company"),
    ("capital_social", "share capital, in Brazilian notation (1.234,56)"),
    ("cod_porte", "size code: 00 not stated, 01 micro, 03 small, 05 other"),
]

# Field names and descriptions of a partner line, in file order.
PARTNER_FIELDS = [
    ("cnpj", "registration number of the company the partner belongs to"),
    ("tipo_socio", "partner type: 1 legal entity, 2 person, 3 foreigner"),
    ("nome_socio", "partner name"),
    ("documento_socio", "partner tax document; masked for people, nines for foreigners"),
    ("codigo_qualificacao_socio", "role code of the partner"),
]

COMPANY_COLUMNS = [name for name, _ in COMPANY_FIELDS]
PARTNER_COLUMNS = [name for name, _ in PARTNER_FIELDS]

COMPANY_KEY = ["cnpj"]
PARTNER_KEY = ["cnpj", "documento_socio", "tipo_socio"]

GOLD_COLUMNS = ["cnpj", "qtde_socios", "flag_socio_estrangeiro", "doc_alvo"]


def _struct(fields, types=None) -> T.StructType:
    types = types or {}
    return T.StructType(
        [
            T.StructField(name, types.get(name, T.StringType()), True, {"comment": doc})
            for name, doc in fields
        ]
    )


COMPANY_RAW_SCHEMA = _struct(COMPANY_FIELDS)
PARTNER_RAW_SCHEMA = _struct(PARTNER_FIELDS)

COMPANY_SILVER_SCHEMA = _struct(
    COMPANY_FIELDS,
    {
        "natureza_juridica": T.IntegerType(),
        "qualificacao_responsavel": T.IntegerType(),
        "capital_social": T.DoubleType(),
    },
)
PARTNER_SILVER_SCHEMA = _struct(PARTNER_FIELDS, {"tipo_socio": T.IntegerType()})

METADATA_FIELDS = [
    T.StructField(LOAD_TIME, T.TimestampType(), True, {"comment": "instant the load run wrote the row"}),
    T.StructField(LOAD_MONTH, T.StringType(), True, {"comment": "load month YYYY-MM given by the run"}),
]


def with_metadata(schema: T.StructType) -> T.StructType:
    """The layout followed by the load-time and load-month columns."""
    return T.StructType(list(schema.fields) + METADATA_FIELDS)


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, as from_csv and pandas-based steps take it."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)

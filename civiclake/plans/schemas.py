"""Source schemas and the data contracts for their raw tables."""

from collections.abc import Mapping

from civiclake.functions.quoting import quote
from civiclake.functions.text import normal_name
from civiclake.operators.contracts import Contract, Field

INTEGER = "integer"
REQUIRED = "required"
PROTECTED = "protected"

# Flags for each deputy field, keyed by JSON path. Protected fields are exempt from text cleaning.
DEPUTY_FIELDS = {
    "id": {INTEGER, REQUIRED},
    "uri": {REQUIRED, PROTECTED},
    "nomeCivil": {REQUIRED},
    "cpf": {INTEGER, REQUIRED},
    "sexo": set(),
    "urlWebsite": {PROTECTED},
    "redeSocial": {PROTECTED},
    "dataNascimento": {PROTECTED},
    "dataFalecimento": {PROTECTED},
    "ufNascimento": set(),
    "municipioNascimento": set(),
    "escolaridade": set(),
    "ultimoStatus.id": {INTEGER, REQUIRED},
    "ultimoStatus.uri": {REQUIRED, PROTECTED},
    "ultimoStatus.nome": {REQUIRED},
    "ultimoStatus.siglaPartido": set(),
    "ultimoStatus.uriPartido": {PROTECTED},
    "ultimoStatus.siglaUf": set(),
    "ultimoStatus.idLegislatura": {INTEGER, REQUIRED},
    "ultimoStatus.urlFoto": {REQUIRED, PROTECTED},
    "ultimoStatus.email": {PROTECTED},
    "ultimoStatus.data": {PROTECTED},
    "ultimoStatus.nomeEleitoral": {REQUIRED},
    "ultimoStatus.gabinete.nome": set(),
    "ultimoStatus.gabinete.predio": set(),
    "ultimoStatus.gabinete.sala": set(),
    "ultimoStatus.gabinete.andar": set(),
    "ultimoStatus.gabinete.telefone": {PROTECTED},
    "ultimoStatus.gabinete.email": {REQUIRED, PROTECTED},
    "ultimoStatus.situacao": {REQUIRED},
    "ultimoStatus.condicaoEleitoral": {REQUIRED},
    "ultimoStatus.descricaoStatus": set(),
}

DEPUTY_CONTRACT = Contract(
    tuple(
        Field(
            normal_name(path),
            "bigint" if INTEGER in flags else "string",
            REQUIRED not in flags,
        )
        for path, flags in DEPUTY_FIELDS.items()
    )
)

ALIGNMENT_CONTRACT = Contract(
    (
        Field("id", "bigint", nullable=False),
        Field("afavor", "bigint", nullable=False),
        Field("n", "bigint", nullable=False),
        Field("total", "bigint", nullable=False),
        Field("trimestre", "string", nullable=False),
        Field("perc_governismo", "double"),
    )
)

# URLs, e-mails, phone numbers and dates, which must keep their punctuation, plus lineage columns.
PROTECTED_COLUMNS = (
    *(normal_name(path) for path, flags in DEPUTY_FIELDS.items() if PROTECTED in flags),
    "file_name",
    "fetched_at",
    "arquivo_origem",
    "data_carga",
)

# Social networks used to classify deputies' URLs by substring match.
SOCIAL_NETWORKS = ("twitter", "facebook", "instagram", "youtube")

# The normalized status value of a deputy who is currently in office.
SEATED = "EXERCICIO"


def deputy_document_schema(integer_type: str) -> str:
    """Return the nested DDL schema of a deputy's JSON, reading integers as ``integer_type``."""
    field_types = {
        path: integer_type if INTEGER in flags else "string"
        for path, flags in DEPUTY_FIELDS.items()
    }
    return _build_nested_schema(field_types | {"redeSocial": "array<string>"})


def _build_nested_schema(field_types: Mapping[str, str]) -> str:
    children: dict[str, dict[str, str]] = {}
    for path, data_type in field_types.items():
        name, _, subpath = path.partition(".")
        children.setdefault(name, {})[subpath] = data_type
    return ", ".join(
        f"{quote(name)} {subfields.get('') or f'struct<{_build_nested_schema(subfields)}>'}"
        for name, subfields in children.items()
    )

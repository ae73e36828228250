"""Builders for small test input tables. All people, addresses and numbers are fictitious."""

import copy
import json
import random
from contextlib import nullcontext
from datetime import datetime, timedelta
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from civiclake.plans.inputs import INPUT_SCHEMAS
from civiclake.plans.schemas import DEPUTY_CONTRACT
from civiclake.sources.http import HttpTransport

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SCHEMAS = INPUT_SCHEMAS | {
    "deputies_staged": ", ".join(
        f"{name} string" for name in ("file_name", *DEPUTY_CONTRACT.names, "observacao")
    ),
    "alignment_wide": "id bigint, afavor bigint, n bigint, total double, "
    + ", ".join(
        f"trimestral_{year}_{quarter_end}_{column}"
        for year in (2023, 2024, 2025)
        for quarter_end in ("03_31", "06_30", "09_30", "12_31")
        for column in ("afavor bigint", "n bigint", "total double")
    ),
}


def write_tables(data_dir, **tables):
    """Write all input tables, empty unless given as lists of dicts, and return the directory."""
    data_dir.mkdir(exist_ok=True)
    for name in _SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_table(path, name, rows):
    columns = (column.replace("`", "").split() for column in _SCHEMAS[name].split(","))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def response(response_id, key, body, fetched_at=None, status=200):
    """Build a row for any fetch log; a non-null, non-string body is serialized as JSON."""
    return {
        "response_id": response_id,
        "deputy_id": key,
        "pagina": key,
        "fetched_at": fetched_at or day(response_id),
        "http_status": status,
        "payload": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def make_stub_transport(responses_by_url):
    """Build a transport that returns a canned (status, body) per URL and times out on others."""

    def request(method, url, **kwargs):
        if url not in responses_by_url:
            raise TimeoutError(url)
        status, body = responses_by_url[url]
        text = body if isinstance(body, str) else json.dumps(body)
        return SimpleNamespace(status_code=status, content=text.encode())

    return HttpTransport(2, lambda: nullcontext(SimpleNamespace(request=request)))


def deputy_document(deputy_id, name="Ana", party="PA", **overrides):
    """Build a valid deputy document; ``overrides`` sets fields by ``__``-separated path."""
    record = {
        "id": deputy_id,
        "uri": f"https://chamber.example/{deputy_id}",
        "nomeCivil": name,
        "cpf": "00123456789",
        "redeSocial": [],
        "ultimoStatus": {
            "id": deputy_id,
            "uri": f"https://chamber.example/{deputy_id}",
            "nome": name,
            "siglaPartido": party,
            "idLegislatura": 57,
            "urlFoto": "https://chamber.example/photo.jpg",
            "nomeEleitoral": name,
            "gabinete": {"email": "office@chamber.example"},
            "situacao": "Exercício",
            "condicaoEleitoral": "Titular",
        },
    }
    for path, value in overrides.items():
        *parents, key = path.split("__")
        target = record
        for parent in parents:
            target = target[parent]
        target[key] = copy.deepcopy(value)
    return {"dados": record}


def alignment_entry(radar_id, quarters, **overrides):
    quarterly_totals = {key: {"total": total} for key, total in quarters.items()}
    return {
        "id": radar_id,
        "afavor": 1,
        "n": 2,
        "total": 50,
        "trimestral": quarterly_totals,
    } | overrides


def raw_deputy(deputy_id, party="PA", loaded=0, **fields):
    return {
        "id": deputy_id,
        "ultimostatus_siglapartido": party,
        "arquivo_origem": f"{deputy_id}.csv",
        "data_carga": day(loaded),
    } | fields


def raw_alignment_row(radar_id, quarter, percentage, loaded=0, **fields):
    """Build a raw alignment row; ``quarter`` is a date string or a quarter offset from Q1 2023."""
    if isinstance(quarter, int):
        quarter = f"{2023 + quarter // 4}-{quarter % 4 * 3 + 2:02d}-15"
    return {
        "id": radar_id,
        "trimestre": quarter,
        "perc_governismo": percentage,
        "arquivo_origem": "load.json",
        "data_carga": day(loaded),
    } | fields


def link(radar_id, chamber_id, **fields):
    return {"id_parlamentar_voz": radar_id, "id_parlamentar": chamber_id} | fields


def make_edge_case_tables(seed):
    """Generate raw tables with hot keys, timestamp ties, duplicates, nulls and boundary values."""
    pick = random.Random(seed).choice
    ids = [None, -3, 2**40, *[7] * 20, *range(8, 45)]
    # The half hour before 02:30 on 10 March 2024 does not exist in zones with US daylight saving.
    load_days = [0, 0.5, 68.99, 69.1, 69.13, 200, 366, 547, 600]
    percentages = [
        None,
        float("nan"),
        -0.4,
        100.4,
        1e12,
        0.0,
        0.5,
        1.5,
        30.0,
        86.5,
        87.5,
        100.0,
    ]
    dates = [
        None,
        "",
        "2023-02-30",
        "2023-3-1x",
        "2023-03-011",
        "0000-01-01",
        *range(7),
        9,
    ]
    emails = [
        None,
        " ",
        *["All@chamber.example "] * 6,
        *(f"{n}@chamber.example" for n in range(9)),
    ]
    names = [
        None,
        "",
        "A",
        "AB",
        "ANA LIMA",
        "ANA LIMA",
        "ANNA LIMA",
        "ANA LINO",
        "ÁNA LIMA🌻",
    ]
    social_links = [
        None,
        "",
        "[]",
        "['twitter/facebook', '', 'Twitter', 'a,b', 'youtube', 'twitter']",
    ]
    deputies = [
        raw_deputy(
            pick(ids),
            pick([None, "", "PA", "PA", "PA", "PB"]),
            pick(load_days),
            arquivo_origem=f"{pick('aZé')}{number}.csv",
            nomecivil=pick(names),
            cpf=pick([None, 0, -1, 12345678, 123456789, 1234567890, *range(20, 300)]),
            sexo=pick([None, "F", "M"]),
            redesocial=pick(social_links),
            datanascimento=pick(
                [None, "1969-12-31", "1969-12-31T00:00", "1970-1-1", "31/12/1969"]
            ),
            municipionascimento=pick([None, "", "VILA", "VILA", "VILA"]),
            ultimostatus_siglauf=pick([None, "", "SP", "A/C"]),
            ultimostatus_situacao=pick([None, "EXERCICIO", "EXERCICIO", "EXERCICIO "]),
            ultimostatus_gabinete_email=pick(emails),
        )
        for number in range(150)
    ]
    crosswalk = [
        link(
            pick([*ids, *range(100, 120)]),
            pick([*ids, *[None] * 30]),
            email=pick(emails),
            telefone=pick([None, "", " 555", "444"]),
            raca=pick([None, " ", "parda ", "Indígena"]),
            transparenciaparlamentar_estrelas=pick(
                [None, float("nan"), 2.5, 3.5, 5.4, 1e12]
            ),
        )
        for _ in range(130)
    ]
    alignment = [
        raw_alignment_row(
            pick(ids),
            pick(dates),
            pick(percentages),
            pick(load_days),
            afavor=pick([None, 1, 2**31]),
            total=pick([None, -1, 0, 40, 100, 101, 2**31]),
        )
        for _ in range(2500)
    ]
    responses = [
        response(
            response_id,
            key := pick(ids) or 7,
            pick(
                [None, "{}", '{"dados": 1}', *[deputy_document(key, party=party)] * 9]
            ),
            day(pick(range(-400, 300, 50)) + pick([0, 0.1, 0.2, 0.3, 0.4, 0.5])),
            pick([None, 429, 500, *[200] * 9]),
        )
        for response_id in range(700)
        for party in [pick([None, "-", "Pá", " pa", "PA", "PB"])]
    ]
    return {
        "deputies_raw": deputies + deputies[:20],
        "crosswalk_raw": crosswalk + crosswalk[:10],
        "alignment_raw": alignment + alignment[:50],
        "deputy_responses": responses + responses[:40],
        "deputy_ids": [{"id": pick([*ids, 999])} for _ in range(40)],
    }

"""Table and column descriptions for the warehouse's sources and models."""

from civiclake.sources.lake import TableMetadata

_CHAMBER_ID_DOC = "The deputy's id at the chamber"
_RADAR_ID_DOC = "The deputy's id at the vote tracker, unrelated to the chamber's"
_LEGAL_NAME_DOC = "Full legal name"
_BALLOT_NAME_DOC = "Name under which the deputy now stands for election"
_PARTY_DOC = "Abbreviation of the deputy's current party"
_VOTES_FOR_DOC = "Votes cast with the government"
_OTHER_VOTES_DOC = "The tracker's second vote count, passed on as it was sent"
_OVERALL_ALIGNMENT_DOC = (
    "Percentage of all the deputy's votes that were cast with the government"
)
_QUARTER_DOC = (
    "First day of the calendar quarter; null if the source's text held no date"
)
_QUARTERLY_ALIGNMENT_DOC = (
    "Percentage of the quarter's votes cast with the government, rounded half to even"
)
_SOURCE_FILE_DOC = "Base name of the file that the row was loaded from"
_LOAD_TIME_DOC = "When the row's load ran, in UTC"

DEPUTIES_RAW = TableMetadata(
    "Deputy records from the chamber's API, cleaned and stamped; an id may repeat across loads",
    {
        "id": _CHAMBER_ID_DOC,
        "nomecivil": _LEGAL_NAME_DOC,
        "cpf": "Taxpayer number, which has lost its leading zeros",
        "redesocial": "Links to social networks, as a printed list",
        "datanascimento": "Date of birth, as the text that was sent",
        "ultimostatus_siglapartido": _PARTY_DOC,
        "ultimostatus_nomeeleitoral": _BALLOT_NAME_DOC,
        "arquivo_origem": _SOURCE_FILE_DOC,
        "data_carga": _LOAD_TIME_DOC,
    },
)

CROSSWALK_RAW = TableMetadata(
    "The tracker's deputy details, and the only link between its ids and the chamber's",
    {"id_parlamentar_voz": _RADAR_ID_DOC, "id_parlamentar": _CHAMBER_ID_DOC},
)

ALIGNMENT_RAW = TableMetadata(
    "The tracker's alignment figures, one row per load, deputy and quarter date",
    {
        "id": _RADAR_ID_DOC,
        "afavor": _VOTES_FOR_DOC,
        "n": _OTHER_VOTES_DOC,
        "total": _OVERALL_ALIGNMENT_DOC,
        "trimestre": "A day in the quarter, as text",
        "perc_governismo": "The quarter's percentage, unrounded; null for a gap",
        "arquivo_origem": _SOURCE_FILE_DOC,
        "data_carga": _LOAD_TIME_DOC,
    },
)

BRONZE_DEPUTIES = TableMetadata(
    "The raw deputy rows that have an id, with readable names and proper types",
    {
        "id": _CHAMBER_ID_DOC,
        "nome_civil": _LEGAL_NAME_DOC,
        "nome_eleitoral_atual": _BALLOT_NAME_DOC,
        "partido_atual": _PARTY_DOC,
        "email_gabinete_atual": "E-mail address of the office",
        "redesocial_x_twitter": "The first Twitter link among the first four links",
        "redesocial_instagram": "The first Instagram link among the first four links",
        "redesocial_facebook": "The first Facebook link among the first four links",
        "redesocial_youtube": "The first YouTube link among the first four links",
        "redesociais": "All links to social networks, separated by commas",
        "telefone_gabinete_atual": "Phone number of the office",
        "cpf": "Taxpayer number, with up to two leading zeros restored",
        "sexo": "Sex, as the chamber records it",
        "data_nascimento": "Date of birth",
        "data_falecimento": "Date of death, if any",
        "uf_nascimento": "State of birth",
        "municipio_nascimento": "Town of birth",
        "uf_atual": "State that the deputy represents",
        "escolaridade": "Highest level of schooling",
        "id_legislatura_atual": "Number of the deputy's latest legislature",
        "posse_data": "Date of the deputy's latest status, as the text that was sent",
        "numero_gabinete_predio_atual": "Building of the office",
        "numero_gabinete_andar_atual": "Floor of the office",
        "numero_gabinete_sala_atual": "Room of the office",
        "situacao_atual": "Whether the deputy now holds the seat",
        "condicao_eleitoral_atual": "Whether the deputy was elected or stands in for another",
        "foto_atual": "Address of the official portrait",
        "data_carga": _LOAD_TIME_DOC,
    },
)

BRONZE_CROSSWALK = TableMetadata(
    "The typed map from the tracker's ids to the chamber's, with the tracker's contact details",
    {
        "id_deputado_radar": _RADAR_ID_DOC,
        "id_deputado_congresso": _CHAMBER_ID_DOC,
        "telefone": "Phone number that the tracker lists",
        "email": "E-mail address that the tracker lists",
        "raca": "Race that the tracker lists, in upper case",
        "transparenciaparlamentar_estrelas": "Transparency rating, in whole stars",
    },
)

BRONZE_ALIGNMENT = TableMetadata(
    "The raw alignment rows with calendar quarters and whole percentages",
    {
        "id": _RADAR_ID_DOC,
        "total_votos_favor_governo": _VOTES_FOR_DOC,
        "total_votos_contra_governo": _OTHER_VOTES_DOC,
        "perc_governismo": _OVERALL_ALIGNMENT_DOC,
        "trimestre": _QUARTER_DOC,
        "perc_governismo_trimestre": _QUARTERLY_ALIGNMENT_DOC,
        "data_carga": _LOAD_TIME_DOC,
    },
)

DIM_DEPUTIES = TableMetadata(
    "The deputy dimension; a deputy who was loaded twice has two rows, which its tests report",
    BRONZE_DEPUTIES.columns,
)

FACT_ALIGNMENT_TOTAL = TableMetadata(
    "Vote counts and overall alignment, once per chamber id and load",
    {
        "id": _CHAMBER_ID_DOC,
        "total_votos_favor_governo": _VOTES_FOR_DOC,
        "total_votos_contra_governo": _OTHER_VOTES_DOC,
        "perc_governismo": _OVERALL_ALIGNMENT_DOC,
        "data_carga": _LOAD_TIME_DOC,
    },
)

FACT_ALIGNMENT_QUARTERLY = TableMetadata(
    "Every known quarterly percentage of every load, under its chamber id",
    {
        "id": _CHAMBER_ID_DOC,
        "trimestre": _QUARTER_DOC,
        "perc_governismo_trimestre": _QUARTERLY_ALIGNMENT_DOC,
        "data_carga": _LOAD_TIME_DOC,
    },
)

GOLD_ALIGNMENT = TableMetadata(
    "How often each deputy votes with the government overall, once per load",
    {
        "id": _CHAMBER_ID_DOC,
        "nome_eleitoral_atual": _BALLOT_NAME_DOC,
        "partido_atual": _PARTY_DOC,
        "perc_governismo": _OVERALL_ALIGNMENT_DOC,
    },
)

GOLD_ALIGNMENT_QUARTERLY = TableMetadata(
    "How often each deputy votes with the government per quarter, labelled with today's party",
    {
        "id": _CHAMBER_ID_DOC,
        "nome_eleitoral_atual": _BALLOT_NAME_DOC,
        "partido_atual": _PARTY_DOC,
        "trimestre": _QUARTER_DOC,
        "perc_governismo_trimestre": _QUARTERLY_ALIGNMENT_DOC,
    },
)

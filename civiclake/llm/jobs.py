"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm import (
    exact_dedup,
    language_id,
    licenses,
    mixing,
    near_dedup,
    packing,
    page_archives,
    quality,
    token_files,
    toxicity,
    warc,
)
from civiclake.llm.tokenizing import resolve_tokenizer_path
from civiclake.plans.inputs import read_input
from civiclake.storage import new_scratch_path

SEQUENCE_TOKENS = 4096
SEQUENCE_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_END_ID = 1
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 0

# Standard mix: source weights cycle through 5, 2, 1, and the budget is 1.5x the total word count.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the document kept from its group of exact duplicates."""
    return exact_dedup.find_exact_duplicates(_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the document that is kept."""
    return near_dedup.find_near_duplicates(_documents(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return licenses.scan_licenses(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` split."""
    docs = _documents(spark, data_dir)
    model = language_id.fit_language_model(docs.filter(~_is_held_out()))
    return language_id.identify_languages(docs, model).select(
        "doc_id", _is_held_out(), "lang_pred", "score", "ambiguous"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% ``held_out`` labels."""
    docs = _documents(spark, data_dir)
    labels = read_input(spark, data_dir, "labels")
    model = toxicity.fit_toxicity_model(docs, labels.filter(~_is_held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _is_held_out(), "score", "predicted", "n_suspect_windows"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples per document, with its source's target."""
    return plan_standard_mix(_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "rate",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it and its host (``source``) pass."""
    return quality.evaluate_quality(_documents(spark, data_dir), host="source")


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, normalize the archives, and read each page back.

    ``folder`` must be a new directory. Single-stream archives are written to its ``whole``
    subdirectory and normalized archives to ``indexed``.
    """
    folder = folder or new_scratch_path(spark, "archives")
    archives = page_archives.write_pages(
        read_input(spark, data_dir, "pages"), f"{folder}/whole"
    )
    indexed_dir = f"{folder}/indexed"
    warc.normalise_archives(archives, indexed_dir)
    records = warc.read_records(warc.read_index(spark, indexed_dir), indexed_dir)
    return page_archives.read_pages(records).drop("html")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in a training sequence and its token id checksum."""
    docs = _documents(spark, data_dir)
    chunks = chunk_standard_documents(docs, tokenizer_dir).drop("ids")
    return packing.pack_chunks(
        chunks, SEQUENCE_TOKENS, packing.estimate_stream_count(docs)
    )


def encoded_documents(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to token files, then read them back and summarize each document."""
    folder = folder or new_scratch_path(spark, "token-files")
    tokenizer_path = resolve_tokenizer_path(FILE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        _documents(spark, data_dir), folder, tokenizer_path, FILE_END_ID
    )
    return token_files.read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def chunk_standard_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks of up to ``SEQUENCE_TOKENS``, with token ids and a checksum."""
    tokenizer_path = resolve_tokenizer_path(SEQUENCE_TOKENIZER, tokenizer_dir)
    return _with_checksum(
        packing.chunk_documents(docs, tokenizer_path, SEQUENCE_END_ID, SEQUENCE_TOKENS)
    )


def pack_standard_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the chunks of ``chunk_standard_documents``, each with its position in a sequence."""
    tokenizer_path = resolve_tokenizer_path(SEQUENCE_TOKENIZER, tokenizer_dir)
    return _with_checksum(
        packing.pack_documents(docs, tokenizer_path, SEQUENCE_END_ID, SEQUENCE_TOKENS)
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Compute the copies per document needed for each source to reach its standard mix share."""
    doc_sizes = mixing.compute_document_sizes(docs)
    (n_words,) = doc_sizes.selectExpr("nvl(sum(size), 0)").first()
    sources = mixing.assign_cyclic_weights(
        mixing.compute_source_sizes(doc_sizes), MIX_WEIGHTS
    )
    targets = mixing.allocate_budget(sources, MIX_BUDGET * n_words, MIX_MAX_COPIES)
    return mixing.plan_copies(doc_sizes, targets, MIX_MAX_COPIES)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents")


def _with_checksum(chunks: DataFrame) -> DataFrame:
    return chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32", "ids")


def _is_held_out() -> Column:
    """Flag a deterministic 20% holdout split for model evaluation. Null ids are never held out."""
    return F.expr("nvl(crc32(string(doc_id)) % 5 = 0, false)").alias("held_out")

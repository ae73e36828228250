"""Document-level and host-level quality filters, implemented in pure Spark SQL.

Very short or repetitive documents fail the base rules. Those failures, together with violations of
the soft rules, are also aggregated by host. Each host's failure rate is smoothed towards a beta
prior fitted to all hosts (empirical Bayes), so that a few bad pages do not exclude a small host.
If a host's smoothed rate exceeds the threshold, all its documents are dropped.

Every row is evaluated and counted, including duplicates and rows with a null id. Rows with a null
host are unrelated to each other, so only the base rules apply to them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm import tables

MAX_FAILURE_RATE = 0.5

_REPEAT_WINDOW_WORDS = 5
_SYMBOL_PATTERN = "[#*$%&|<>]"
_BASE_RULES = ("n_words < 10", "100 * n_repeat_words > 20 * n_words")
_SOFT_RULES = (
    "10 * n_symbols > n_words",
    "10 * n_dup_lines > 3 * n_lines",
    "word_chars < 2 * n_words",
)
# Lower and upper bounds on the prior's weight (alpha + beta), as a pseudo-count of documents.
_PRIOR_WEIGHTS = (2.0, 200.0)
_SALT_BUCKETS = 1024


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without the ``www.`` prefix, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def evaluate_quality(
    docs: DataFrame,
    host: Column | str = "source",
    max_failure_rate: float = MAX_FAILURE_RATE,
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, ``base_failed``, ``kept`` and smoothed host rate."""
    metrics = _materialize_metrics(docs, tables.doc_id(), host)
    host_rates = tables.stored(_compute_host_failure_rates(metrics), "host-rates")
    host_failed = F.coalesce(
        F.col("host_failure_rate") > max_failure_rate, F.lit(False)
    )
    joined = metrics.join(host_rates, ["host", "salt"], "left")
    return joined.withColumn("kept", ~F.col("base_failed") & ~host_failed).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "host", "host_failure_rate"),
    )


def drop_low_quality_documents(
    docs: DataFrame,
    host: Column | str = "source",
    max_failure_rate: float = MAX_FAILURE_RATE,
) -> DataFrame:
    """Return the rows of ``docs`` that pass the document and host filters, with all their columns.

    Only failing hosts are joined back, so the text is shuffled only if there are too many of them
    to broadcast.
    """
    metrics = _materialize_metrics(docs, tables.row_as_struct(), host)
    failing_hosts = _compute_host_failure_rates(metrics).filter(
        F.col("host_failure_rate") > max_failure_rate
    )
    return (
        metrics.filter("NOT base_failed")
        .join(
            tables.stored(failing_hosts, "failing-hosts"), ["host", "salt"], "left_anti"
        )
        .select("document.*")
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate (alpha, beta) for the true host failure rates from ``n_failed`` and ``n_docs``.

    Uses the method of moments, subtracting the sampling variance from the observed variance. The
    smaller the remainder, the more similar the hosts and the stronger the prior. Host weights
    saturate with size, so tiny hosts contribute little and a huge one no more than a large one.
    """
    rates = host_counts.selectExpr(
        "n_failed / n_docs AS rate", "n_docs", "n_docs / (n_docs + 10) AS say"
    )
    mean, mean_square, mean_inverse_n = rates.selectExpr(
        *(
            f"nvl(sum(say * {term}) / sum(say), 0)"
            for term in ("rate", "rate * rate", "1 / n_docs")
        )
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHTS
    excess_var = mean_square - mean**2 - mean * (1 - mean) * mean_inverse_n
    weight = (
        mean * (1 - mean) * (1 - mean_inverse_n) / excess_var - 1
        if excess_var > 1e-12
        else max_weight
    )
    weight = min(max(weight, min_weight), max_weight)
    return mean * weight, (1 - mean) * weight


def _materialize_metrics(
    docs: DataFrame, passthrough_col: Column, host: Column | str
) -> DataFrame:
    """Materialize ``passthrough_col``, ``host`` and the metrics; add a ``salt`` for host joins."""
    host = (F.col(host) if isinstance(host, str) else host).cast("string").alias("host")
    metrics = tables.materialize_with_row_id(
        _compute_metrics(docs.select(passthrough_col, host, tables.text())), "measures"
    )
    return metrics.withColumn(
        "salt", F.pmod(F.xxhash64("row_id"), F.lit(_SALT_BUCKETS))
    )


def _compute_host_failure_rates(salted_metrics: DataFrame) -> DataFrame:
    """Return each host's smoothed failure rate, replicated per salt to avoid join skew."""
    counts = (
        salted_metrics.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.expr(" OR ".join(("base_failed", *_SOFT_RULES)))).alias(
                "n_failed"
            ),
            F.collect_set("salt").alias("salts"),
        )
    )
    host_counts = tables.stored(counts, "hosts")
    alpha, beta = fit_beta_prior(host_counts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return host_counts.select(
        "host", F.explode("salts").alias("salt"), rate.alias("host_failure_rate")
    )


def _compute_metrics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its quality metrics. All are computed per row, without a shuffle."""
    tokenized = df.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(tables.WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(tables.WORD_PATTERN)
            ),
        }
    )
    metric_cols = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    return (
        tokenized.withColumns(
            {name: metric.cast("bigint") for name, metric in metric_cols.items()}
        )
        .drop("text", "words", "lines")
        .withColumn("base_failed", F.expr(" OR ".join(_BASE_RULES)))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Most texts take a fast path because their n-gram hashes are all distinct. For the rest, the
    n-grams themselves are sorted so that duplicates become adjacent.
    """
    n_ngrams = F.size(words) - (_REPEAT_WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(1), n_ngrams)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, _REPEAT_WINDOW_WORDS))
    )

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(" ", F.slice(words, start, _REPEAT_WINDOW_WORDS))
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            neighbours = [F.get(ngrams, index + offset)["phrase"] for offset in (-1, 1)]
            return ngram["phrase"].isin(neighbours)

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        newly_covered = F.transform(
            duplicate_starts,
            lambda start, index: F.least(
                start - F.get(duplicate_starts, index - 1), F.lit(_REPEAT_WINDOW_WORDS)
            ),
        )
        return F.aggregate(newly_covered, F.lit(0), lambda acc, x: acc + x)

    # Wrap the value in a single-element array so it is evaluated once, not on every lambda access.
    ngrams = F.array(F.sort_array(F.transform(starts, build_ngram)))
    count = F.transform(
        F.transform(ngrams, find_duplicate_starts), count_covered_words
    )[0]
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(count)
    )

"""License scanning using an exact set-similarity join between text blocks and notice templates.

A block is a paragraph or, for long paragraphs, a sliding window with 50% overlap. It matches a
template if it contains a minimum fraction of the template's distinct words, in any order. Words are
ranked by ascending corpus frequency. A candidate pair must share a word in the prefixes of both
sorted sets (prefix filter), have enough words (length filter), and have enough words left after the
shared ones (positional filter). The remaining pairs are verified exactly, so no match is missed.

Each row is scanned independently, even if its id is null or duplicated.
"""

import itertools
import math
import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm import tables
from civiclake.llm.license_notices import PHRASES, TEMPLATES
from civiclake.llm.texts import map_texts, split_words
from civiclake.session import create_small_dataframe

CONTAINMENT_THRESHOLD = 0.9
BLOCK_WORDS = 64

# A paragraph ends at a blank line or a line that ends a sentence, but not at a wrapped line.
_PARAGRAPH_END = re.compile(r"[.!?\n]\r?\n")
_SCAN_SCHEMA = "n_words bigint, places array<struct<word: bigint, label: string>>, blocks array<array<int>>"
_PREFIX_ENTRY_SCHEMA = (
    "rank int, template_place int, template int, needed int, template_ranks array<int>"
)


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return each row's word count, exact phrase positions, and matched phrase and template labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover exact phrase matches only.
    ``score`` is 1 if a phrase matches, otherwise the highest containment of a matching template, or
    0 if nothing matches. A notice of up to half of ``block_words`` words always fits in one block.
    """
    word_sets = [set(split_words(template)) for template in templates]
    vocabulary = {
        word: token for token, word in enumerate(sorted(set().union(*word_sets)))
    }
    padded = {
        b" %s " % b" ".join(split_words(phrase)): label
        for phrase, label in phrases.items()
    }
    scan = partial(
        _scan_text, phrases=padded, vocabulary=vocabulary, stride=block_words // 2
    )
    scanned = tables.materialize_with_row_id(
        map_texts(docs.select(tables.doc_id(), tables.text()), scan, _SCAN_SCHEMA),
        "license-blocks",
    )

    blocks = scanned.select("row_id", F.posexplode("blocks").alias("block", "tokens"))
    token_sets = [{vocabulary[word] for word in words} for words in word_sets]
    label = F.lit(list(templates.values())).cast("array<string>")[F.col("template")]
    matches = (
        _drop_subsumed_matches(join_templates(blocks, token_sets, threshold))
        .groupBy("row_id")
        .agg(
            F.collect_set(label).alias("matched"),
            F.max("containment").alias("containment"),
        )
    )
    return scanned.join(matches, "row_id", "left").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(places.label, nvl(matched, array()))), ',') AS labels",
        "if(size(places) > 0, 1D, nvl(containment, 0D)) AS score",
    )


def join_templates(
    blocks: DataFrame, templates: Sequence[set[int]], threshold: float
) -> DataFrame:
    """Return every (block, template) pair whose ``containment`` meets the threshold.

    ``blocks`` has the columns ``row_id``, ``block`` and ``tokens``, where ``tokens`` holds the
    block's distinct token ids from the template vocabulary, numbered from 0. The ``template``
    column of the result is an index into ``templates``.
    """
    counts = blocks.select(F.explode("tokens").alias("token")).groupBy("token").count()
    frequency = dict(counts.collect())
    tokens = sorted(set().union(*templates))
    tokens_by_frequency = sorted(tokens, key=lambda token: frequency.get(token, 0))
    token_to_rank = {token: rank for rank, token in enumerate(tokens_by_frequency)}

    prefixes = []
    for template_id, template_tokens in enumerate(templates):
        ranks = sorted(token_to_rank[token] for token in template_tokens)
        min_overlap = max(math.ceil(threshold * len(ranks) - 1e-9), 1)
        prefix = ranks[: len(ranks) - min_overlap + 1]
        prefixes += [
            (rank, i, template_id, min_overlap, ranks) for i, rank in enumerate(prefix)
        ]
    prefix_index = create_small_dataframe(
        blocks.sparkSession, prefixes, _PREFIX_ENTRY_SCHEMA
    )

    rank_lookup = F.lit([token_to_rank[token] for token in tokens]).cast("array<int>")
    sorted_ranks = F.sort_array(F.transform("tokens", lambda token: rank_lookup[token]))
    length_filter = "size(ranks) >= needed"
    prefix_filter = "place <= size(ranks) - needed"
    overlap_upper_bound = "count(*) + min(least(size(ranks) - place, size(template_ranks) - template_place)) - 1"
    return (
        blocks.select("row_id", "block", sorted_ranks.alias("ranks"))
        .select("*", F.posexplode("ranks").alias("place", "rank"))
        .join(F.broadcast(prefix_index), "rank")
        .filter(f"{length_filter} AND {prefix_filter}")
        .groupBy("row_id", "block", "ranks", "template", "needed", "template_ranks")
        .agg(F.expr(f"{overlap_upper_bound} AS most_shared"))
        .filter("most_shared >= needed")
        .withColumn("shared", F.array_intersect("ranks", "template_ranks"))
        .filter("size(shared) >= needed")
        .withColumn("containment", F.size("shared") / F.size("template_ranks"))
        .select("row_id", "block", "template", "shared", "containment")
    )


def _drop_subsumed_matches(matches: DataFrame) -> DataFrame:
    """Drop matches whose words are a subset of a better match in the same or an adjacent block.

    For example, a CC BY-NC notice contains every word of the CC BY notice but does not grant CC BY.
    """
    adjacent_blocks = Window.partitionBy("row_id").orderBy("block").rangeBetween(-1, 1)
    nearby_matches = F.collect_list(F.struct("shared", "containment")).over(
        adjacent_blocks
    )
    return matches.withColumn("rivals", nearby_matches).filter(
        """NOT exists(rivals, rival -> size(array_except(shared, rival.shared)) = 0
            AND (size(rival.shared) > size(shared) OR rival.containment > containment))"""
    )


def _scan_text(
    text: str,
    phrases: Mapping[bytes, str],
    vocabulary: Mapping[bytes, int],
    stride: int,
) -> tuple[int, list[tuple[int, str]], list[list[int]]]:
    """Return the word count, (word offset, label) phrase matches, and token ids of each block."""
    paragraphs = [split_words(paragraph) for paragraph in _PARAGRAPH_END.split(text)]
    blocks = []
    for words in paragraphs:
        for start in range(0, max(len(words) - stride, 1), stride):
            vocab_words = vocabulary.keys() & words[start : start + 2 * stride]
            blocks.append([vocabulary[word] for word in vocab_words])
        # Add an empty separator so that blocks from different paragraphs are never adjacent.
        blocks.append([])

    joined_text = b" %s " % b" ".join(itertools.chain.from_iterable(paragraphs))
    phrase_matches = []
    for phrase, label in phrases.items():
        word, prev_pos, match_pos = 0, 0, joined_text.find(phrase)
        while match_pos >= 0:
            word += joined_text.count(b" ", prev_pos, match_pos)
            phrase_matches.append((word, label))
            prev_pos = match_pos
            match_pos = joined_text.find(phrase, match_pos + 1)
    return sum(map(len, paragraphs)), phrase_matches, blocks

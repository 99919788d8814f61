"""Licence detection as an exact set-similarity join of text blocks and templates, using only built-in Spark functions.

Tokens are word bigrams, so word order matters. Blocks overlap by half and are at least twice as long as any template,
so a notice always fits entirely within one block, regardless of line wrapping. A block matches a template if it
contains enough of the template's distinct tokens.

The join follows PPJoin (Xiao et al., 2008). Tokens are sorted by ascending corpus frequency. A candidate pair must
share a token in both prefixes (prefix filter), have a long enough block (length filter), and have enough tokens after
the shared one on both sides (positional filter). These filters produce no false negatives, and the remaining
candidates are verified by computing their exact overlap.

The texts are scanned once. Only tokens that occur in a template are kept, since no others can add to an overlap.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    create_map,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
)

from wattledger.llm.corpus import select_columns
from wattledger.llm.license_templates import PHRASES, TEMPLATES
from wattledger.sources.scratch import materialize, staging

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_percent: int = 85,
    block_words: int = 96,
) -> DataFrame:
    """Label each row with the licences detected in its text. The result has ``doc_id``, ``n_words`` and:

    - ``n_base``, ``first_word`` and ``last_word``: the number of ``phrases`` matches, and the zero-based word positions
      at which the first and last match start. The positions are null if there is no match.
    - ``base_labels`` and ``labels``: the phrase labels, and the phrase plus template labels, sorted and comma-joined.
    - ``matches``: the ``first_word`` of each block containing at least ``min_percent`` of a template, with its
      ``label`` and ``containment``.
    - ``score``: the highest containment among the matches, or 0.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased; ``phrases`` must use the same form.
    Null or empty texts have no words or labels, and long texts are scanned in full. Duplicate rows and rows with a null
    id each get their own result. Other input columns are ignored.
    """
    spark = docs.sparkSession
    stride = block_words // 2
    template_sets = _build_template_sets(spark, templates, min_percent)
    template_rows = template_sets.collect()
    if not 0 < min_percent <= 100 or not all(
        1 < template.n_words <= stride for template in template_rows
    ):
        raise ValueError(
            f"templates need 2 to {stride} words, of which 1 to 100 percent can be asked for"
        )
    vocabulary = sorted(
        {token for template in template_rows for token in template.tokens}
    )

    with staging(spark, "licenses") as stage:
        scanned = stage(
            _scan(select_columns(docs, "doc_id", "text"), vocabulary, phrases)
        )
        hits = scanned.select("row", inline("hits"))
        # Safe to broadcast: like every broadcast here, its size is bounded by the templates.
        frequencies = stage(hits.groupBy("token").agg(count("*").alias("frequency")))
        block_id = floor(col("place") / stride)
        block_tokens = hits.withColumn(
            "block", explode(sequence(greatest(block_id - 1, lit(0)), block_id))
        )
        blocks = _sort_tokens_by_frequency(block_tokens, frequencies, "row", "block")
        template_tokens = template_sets.withColumn("token", explode("tokens"))
        sorted_templates = _sort_tokens_by_frequency(
            template_tokens, frequencies, "template", "label", "needed"
        )

        match = struct(
            (col("block") * stride).alias("first_word"), "label", "containment"
        )
        matches = (
            _containment_join(
                blocks,
                sorted_templates,
                min(template.needed for template in template_rows),
            )
            .groupBy("row")
            .agg(array_sort(collect_set(match)).alias("matches"))
        )
        return materialize(
            _build_report(scanned.drop("hits").join(matches, "row", "left"))
        )


def _extract_words(text_col: str) -> Column:
    lowercased = translate(
        coalesce(text_col, lit("")), ascii_uppercase, ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _bigram_at(pos: Column) -> Column:
    return concat(get("words", pos), lit(" "), get("words", pos + 1))


def _transform_non_null(items: Column | str, func: Callable[..., Column]) -> Column:
    """Apply ``func`` to each array element and drop null results."""
    return array_compact(transform(items, func))


def _build_template_sets(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], min_percent: int
) -> DataFrame:
    by_label = create_map(
        *(
            lit(item)
            for label, texts in templates.items()
            for item in (label, list(texts))
        )
    )
    return (
        spark.range(1, numPartitions=1)
        .select(explode(by_label).alias("label", "texts"))
        .select("label", explode("texts").alias("template"))
        .withColumn("words", _extract_words("template"))
        .withColumn(
            "tokens",
            array_distinct(
                _transform_non_null("words", lambda _, pos: _bigram_at(pos))
            ),
        )
        .withColumns(
            {
                "n_words": size("words"),
                "needed": ceil(size("tokens") * min_percent / 100),
            }
        )
    )


def _scan(
    docs: DataFrame, vocabulary: list[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Find the positions of phrase matches (``base``) and template tokens (``hits``) in each row."""
    first_words = sorted({text.split()[0] for text in (*vocabulary, *phrases)})

    def match_phrases(pos: Column) -> Column:
        def is_match(phrase: str) -> Column:
            return reduce(
                and_,
                (
                    get("words", pos + offset) == word
                    for offset, word in enumerate(phrase.split())
                ),
            )

        def to_struct(label: str) -> Column:
            return struct(pos.cast("long").alias("place"), lit(label).alias("label"))

        return array_compact(
            array(
                *(
                    when(is_match(text), to_struct(label))
                    for text, label in phrases.items()
                )
            )
        )

    def match_token(pos: Column) -> Column:
        token = _bigram_at(pos)
        return when(
            token.isin(vocabulary), struct(pos.alias("place"), token.alias("token"))
        )

    return (
        docs.select(
            "doc_id",
            monotonically_increasing_id().alias("row"),
            _extract_words("text").alias("words"),
        )
        .withColumn(
            "places",
            _transform_non_null(
                "words", lambda word, pos: when(word.isin(first_words), pos)
            ),
        )
        .select(
            "row",
            "doc_id",
            size("words").cast("long").alias("n_words"),
            flatten(transform("places", match_phrases)).alias("base"),
            _transform_non_null("places", match_token).alias("hits"),
        )
    )


def _sort_tokens_by_frequency(
    tokens: DataFrame, frequencies: DataFrame, *keys: str
) -> DataFrame:
    """Collect the distinct ``tokens`` per key in ascending frequency order. Each set is bounded by the block size."""
    sort_key = struct(coalesce("frequency", lit(0)).alias("frequency"), "token")
    with_frequency = tokens.join(broadcast(frequencies), "token", "left")
    return with_frequency.groupBy(*keys).agg(
        array_sort(collect_set(sort_key))["token"].alias("tokens")
    )


def _containment_join(
    blocks: DataFrame, templates: DataFrame, min_overlap: int
) -> DataFrame:
    """Join blocks to templates that share at least ``needed`` tokens, returning ``label`` and ``containment``."""

    def explode_prefix(overlap: Column | int) -> Column:
        return posexplode(F.slice("tokens", 1, size("tokens") - overlap + 1))

    index = templates.select(
        "label", "needed", col("tokens").alias("wanted"), explode_prefix(col("needed"))
    )
    probes = blocks.where(size("tokens") >= min_overlap).select(
        "*", explode_prefix(min_overlap).alias("place", "token")
    )
    length_filter = size("tokens") >= col("needed")
    # A true match always passes the positional filter at the first token that the two sets share.
    positional_filter = least(
        size("tokens") - col("place"), size("wanted") - col("pos")
    ) >= col("needed")
    return (
        probes.join(
            broadcast(index),
            (col("token") == col("col")) & length_filter & positional_filter,
        )
        .withColumn("overlap", size(array_intersect("wanted", "tokens")))
        .where("overlap >= needed")
        .select(
            "row",
            "block",
            "label",
            (col("overlap") / size("wanted")).alias("containment"),
        )
    )


def _build_report(df: DataFrame) -> DataFrame:
    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return df.withColumn("matches", coalesce("matches", array())).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.place").alias("first_word"),
        array_max("base.place").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(concat("base.label", "matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
        "matches",
    )

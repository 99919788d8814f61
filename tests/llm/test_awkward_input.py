"""Test every operator with empty tables, nulls in any column, duplicate rows, and conflicting column names."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support.results import assert_results_equal
from wattledger.llm.exact_dedup import exact_duplicates
from wattledger.llm.licenses import scan_licenses
from wattledger.llm.near_dedup import near_duplicates
from wattledger.llm.piece_sampling import encode_sampled
from wattledger.llm.quality_classifier import fit_quality_classifier
from wattledger.llm.quality_rules import apply_quality_rules, fit_log_ratios
from wattledger.llm.queries import standard_mix
from wattledger.llm.string_kernel import Landmarks
from wattledger.llm.surrogates import replace_personal_data
from wattledger.llm.token_counts import count_tokens
from wattledger.llm.toxicity import ToxicityModel

PROSE = generate_prose(Random(1), 40)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, PROSE),
    (20, PROSE),
    (21, PROSE, None),
    (None, PROSE),
    (None, None, None),
]

# Maps each name to (operator, number of input rows it is expected to drop).
OPERATORS = {
    "quality_rules": (
        lambda docs, _: apply_quality_rules(docs, fit_log_ratios(docs, docs)),
        0,
    ),
    "surrogates": (lambda docs, _: replace_personal_data(docs, b"key"), 0),
    "exact_dedup": (lambda docs, _: exact_duplicates(docs), 1),
    "near_dedup": (lambda docs, _: near_duplicates(docs), 1),
    "mixing": (lambda docs, _: standard_mix(docs).usage(), 3),
    "encoding": (encode_sampled, 0),
    "licenses": (lambda docs, _: scan_licenses(docs), 0),
    "toxicity": (
        lambda docs, _: ToxicityModel(Landmarks(["same"]), np.ones(1), -0.5).score(
            docs
        ),
        0,
    ),
    "quality_classifier": (lambda docs, _: fit_quality_classifier(docs).score(docs), 0),
    "token_counts": (count_tokens, 0),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_tables(spark, vocabulary, name):
    operator, n_dropped = OPERATORS[name]
    docs = documents(spark, ROWS)
    baseline = operator(docs, vocabulary).toArrow()
    assert len(baseline) == len(ROWS) - n_dropped

    conflicting_names = {
        *baseline.column_names,
        "salt",
        "hash",
        "group",
        "count",
        "row",
        "words",
        "draw",
    } - set(docs.columns)
    wide_df = docs.select(
        "*",
        *(
            lit("other").alias(col_name)
            for col_name in [*conflicting_names, "TEXT", "a.b"]
        )
    )
    assert_results_equal(operator(wide_df, vocabulary), baseline)

    empty_result = operator(documents(spark, []), vocabulary).toArrow()
    assert (len(empty_result), empty_result.schema.types) == (0, baseline.schema.types)


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert replace_personal_data(docs, b"key").first().text == "a�b"

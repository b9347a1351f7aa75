import logging
import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from firmfold.columns import COUNTRY, ID
from firmfold.functions.rows import create_local_dataframe
from firmfold.functions.text import WHITE_SPACE, clean_name, has_name, distinct_words
from firmfold.operators.cleaning import (
    clean_records,
    distinct_spellings,
    rejected_rows,
    report_record_count,
    require_unique_ids,
)
from tests.support import brute_force
from tests.support.results import assert_rows, collect_tuples
from tests.support.sessions import make_records_df


def test_names_and_countries_are_normalised(spark):
    cases = [
        (("  A&B, Inc. ", " us "), ("ab inc", "US")),
        (("A & B", "na"), ("a  b", "NA")),
        (("가람(주)", "kr\u3000"), ("가람주", "KR")),
        (("\xa0x²_y\u2009", "u.s."), ("x²_y", "U.S.")),
        (("Caf\xe9 Cafe\u0301", "fr"), ("caf\xe9 cafe", "FR")),
        (("ΟΔΟΣ İZ", "ß"), ("οδος iz", "SS")),
        (("- two\nlines -", "NULL"), ("two\nlines", "NULL")),
    ]
    cleaned = clean_records(
        make_records_df(spark, [(n, *raw) for n, (raw, _) in enumerate(cases)])
    )
    assert_rows(cleaned, [(n, *expected) for n, (_, expected) in enumerate(cases)])
    assert_rows(clean_records(cleaned), collect_tuples(cleaned))


def test_clean_name_matches_reference_for_all_stable_unicode_characters(spark):
    def has_stable_category(character: str) -> bool:
        category = unicodedata.category(character)
        return (
            category == unicodedata.ucd_3_2_0.category(character)
            and category not in "Cn Co Cs"
        )

    characters = filter(has_stable_category, map(chr, range(sys.maxunicode + 1)))
    texts = create_local_dataframe(
        spark, [(character,) for character in characters], "text string"
    )
    for text, name, is_valid in collect_tuples(
        texts.select("text", clean_name("text"), has_name("text"))
    ):
        assert (name, is_valid) == (brute_force.clean_name(text), bool(name)), ascii(
            text
        )


def test_whitespace_is_consistent_between_spark_and_python(spark):
    assert set(WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )
    text = "".join(f"w{i}{space}" for i, space in enumerate(WHITE_SPACE))
    assert spark.range(1).select(distinct_words(F.lit(text))).first()[0] == text.split()


def test_each_row_is_either_valid_or_rejected_with_reason(spark):
    raw = make_records_df(
        spark,
        [
            (1, None, None),
            (2, " \t", "US"),
            (3, "!!!", None),
            (4, "a", " "),
            (5, "N/A", "NA"),
        ],
    )
    reasons = ["name_missing", "name_missing", "name_only_symbols", "country_missing"]
    assert_rows(rejected_rows(raw).select(ID, "reason"), enumerate(reasons, 1))
    assert_rows(clean_records(raw), [(5, "na", "NA")])


def test_null_id_is_dropped_but_empty_id_is_kept(spark):
    raw = make_records_df(spark, [(None, "a", "US"), ("", "b", "US")], id_type="string")
    assert_rows(clean_records(raw), [("", "b", "US")])


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match=COUNTRY):
        clean_records(make_records_df(spark, []).drop(COUNTRY))


def test_record_count_is_logged(spark, caplog):
    with caplog.at_level(logging.INFO, "firmfold"):
        assert (
            report_record_count(
                make_records_df(spark, [(1, "a", "US"), (2, "b", "US")])
            )
            == 2
        )
    assert "2 records" in caplog.text


def test_duplicate_id_error_includes_id_and_count(spark):
    require_unique_ids(make_records_df(spark, [(1, "a", "US"), (2, "a", "US")]))
    with pytest.raises(ValueError, match="7 occurs 2 times"):
        require_unique_ids(make_records_df(spark, [(7, "a", "US"), (7, "b", "US")]))


def test_distinct_spellings_deduplicates_and_counts_records(spark):
    records = make_records_df(spark, [(5, "a", "US"), (2, "a", "US"), (9, "a", "DE")])
    assert_rows(distinct_spellings(records), [(2, "a", "US", 2), (9, "a", "DE", 1)])

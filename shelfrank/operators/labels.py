"""Parse and validate the raters' relevance labels.

A string label is valid if it is a plain, finite decimal after trimming spaces. Numeric labels only
need to be finite. No range check is applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim, when
from pyspark.sql.types import NumericType

from shelfrank.columns import LABEL
from shelfrank.errors import BadInputError
from shelfrank.sources.sinks import Quarantine

_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def _label_as_double() -> Column:
    return col(LABEL).try_cast("double")


def _is_valid_label(pairs: DataFrame) -> Column:
    is_finite = F.abs(_label_as_double()) < float("inf")
    if isinstance(pairs.schema[LABEL].dataType, NumericType):
        return is_finite
    return col(LABEL).rlike(_DECIMAL_PATTERN) & is_finite


def parse_labels(pairs: DataFrame) -> DataFrame:
    """Cast ``relevance`` to double (null if invalid) and add ``raw_relevance`` and ``status``.

    The status is ``ok`` for valid labels, ``missing`` for null or blank, and ``invalid`` otherwise.
    """
    raw_label = col(LABEL)
    is_valid = _is_valid_label(pairs)
    is_missing = raw_label.isNull() | (trim(raw_label.cast("string")) == "")
    status = when(is_valid, "ok").when(is_missing, "missing").otherwise("invalid")
    parsed_label = when(is_valid, _label_as_double())
    return pairs.withColumns(
        {"raw_relevance": raw_label, "status": status, LABEL: parsed_label}
    )


def validate_labels(
    pairs: DataFrame, quarantine: Quarantine | None, strict: bool = False
) -> None:
    """Raise on missing or invalid labels if ``strict``; otherwise optionally quarantine them."""
    if not (strict or quarantine):
        return
    invalid_pairs = parse_labels(pairs).filter(col("status") != "ok").drop(LABEL)
    if not strict:
        quarantine.add("labels", invalid_pairs)
    elif examples := invalid_pairs.take(3):
        raise BadInputError(f"some labels are unusable, for example in {examples}")


def filter_valid_labels(
    pairs: DataFrame, quarantine: Quarantine | None = None, strict: bool = False
) -> DataFrame:
    """Return pairs with valid labels, cast to double. ``validate_labels`` handles the rest."""
    validate_labels(pairs, quarantine, strict)
    return pairs.filter(_is_valid_label(pairs)).withColumn(LABEL, _label_as_double())

"""Column expressions for parsing numeric strings and computing ratios. None of them raise on invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_like, replace, trim, try_divide, when

from chalklake.functions.text import fold
from chalklake.schema import CHANGE, SCORE

# Validate the range on the raw digits, so values just above 100 are not rounded into range.
_SCORE_PATTERN = r"\A *0*(?:[0-9]{1,2}(?:[.,][0-9]+)?|100(?:[.,]0+)?) *\z"
_SIGNED_NUMBER_PATTERN = r"\A *-?[0-9]+(?:[.,][0-9]+)? *\z"

# Holds a score to 30 decimal places, with enough precision for exact differences and small multiples.
SCORE_DECIMAL_TYPE = "decimal(33,30)"

# A variance below this is indistinguishable from the floating-point error of averaging identical scores.
ZERO_VARIANCE_TOLERANCE = 1e-20

# Change direction labels: up, down, unchanged.
RISING, FALLING, STEADY = "naik", "turun", "tetap"


def to_number(text: Column | str, data_type: str = "double") -> Column:
    """Cast an already validated numeric string, with a decimal point or comma, to `data_type`."""
    return replace(trim(text), lit(","), lit(".")).try_cast(data_type)


def _parse(text: Column | str, pattern: str, data_type: str) -> Column:
    return when(regexp_like(text, lit(pattern)), to_number(text, data_type))


def has_score(text: Column | str = SCORE) -> Column:
    """Return whether the string is a valid score. Cheaper than parsing it with `score`."""
    return regexp_like(text, lit(_SCORE_PATTERN))


def score(text: Column | str = SCORE, data_type: str = "double") -> Column:
    """Parse a 0-100 score with a decimal point or comma. Values such as '61.5%', '<5' and '4e1' return null."""
    return _parse(text, _SCORE_PATTERN, data_type)


def parse_change(text: Column | str = CHANGE) -> Column:
    """Parse the year-over-year change, returning null if it is not numeric."""
    return _parse(text, _SIGNED_NUMBER_PATTERN, "double")


def parse_direction(text: Column | str = CHANGE) -> Column:
    """Parse the direction of change from a number or a direction label, returning null for anything else."""
    change, label = parse_change(text), fold(text)
    return (
        when(change > 0, RISING)
        .when(change < 0, FALLING)
        .when(change == 0, STEADY)
        .when(label.isin(RISING, FALLING, STEADY), label)
    )


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return `part / total * 100` without rounding, or null when the total is 0."""
    return try_divide(part, total) * 100


def share_exceeds(
    part: Column, total: Column, other_part: Column, other_total: Column
) -> Column:
    """Return whether `part / total` exceeds `other_part / other_total`, using exact decimal cross-multiplication."""
    return (
        part.cast("decimal(19,0)") * other_total
        > other_part.cast("decimal(19,0)") * total
    )


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within `tolerance` of zero with 0 to remove floating-point noise."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to the range [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
